"""Jobs that train models on curated catalog metadata."""
