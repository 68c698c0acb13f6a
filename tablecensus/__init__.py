"""Table metadata extraction, profiling and catalog maintenance on Apache Spark."""

__version__ = "0.1.0"
