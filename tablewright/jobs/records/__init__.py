"""Jobs that load simple records into each table type."""
