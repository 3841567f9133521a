"""The event jobs on tables read as streams: routing, parsing, and tables of the newest rows."""
