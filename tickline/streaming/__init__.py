"""Structured Streaming jobs over the fetch log."""
