"""Structured Streaming jobs over the logs and the captured pages."""
