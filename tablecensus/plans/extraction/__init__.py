"""Jobs that set up, describe and stage typed tables."""
