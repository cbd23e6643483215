"""Structured Streaming jobs that update stored results as exports arrive."""
