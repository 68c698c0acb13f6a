"""Jobs that profile the contents of tables."""
