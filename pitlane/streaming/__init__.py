"""Structured Streaming jobs over arriving car samples."""
