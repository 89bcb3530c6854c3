"""Structured Streaming jobs over landed response files."""
