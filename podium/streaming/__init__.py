"""Structured Streaming jobs over a landing folder of staged feed files."""
