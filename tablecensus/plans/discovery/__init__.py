"""Data discovery jobs for searching the declared tables and finding relationships between them."""
