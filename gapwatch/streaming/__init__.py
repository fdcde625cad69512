"""Structured Streaming jobs over the granule notification stream."""
