"""Jobs that validate and prepare incoming data."""
