"""Jobs that publish queued messages to a log."""
