"""DataFrame -> DataFrame operators of the event service."""
