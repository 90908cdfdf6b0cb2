"""Structured Streaming jobs over message topics and landed files."""
