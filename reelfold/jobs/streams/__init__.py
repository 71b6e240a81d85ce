"""Streaming jobs that process all available feed data and then stop."""
