"""Structured Streaming jobs over arriving corpus and log records."""
