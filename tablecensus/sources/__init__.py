"""Data sources and sinks: directories, database connections and JSON files."""
