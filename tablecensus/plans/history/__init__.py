"""Jobs that operate on the metadata extraction history."""
