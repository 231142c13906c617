"""Structured Streaming jobs over delivered landing lines."""
