"""Jobs that validate the work list and run it across multiple databases."""
