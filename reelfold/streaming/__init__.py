"""Structured Streaming queries that incrementally update stored tables from the feeds."""
