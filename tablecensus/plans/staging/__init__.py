"""Jobs that write, validate and load staged JSON."""
