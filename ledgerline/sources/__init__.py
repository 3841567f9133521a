"""Table loaders with declared schemas and the message-log parser."""
