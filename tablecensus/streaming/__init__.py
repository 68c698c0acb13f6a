"""Streaming jobs that incrementally update stored tables as rows and documents arrive."""
