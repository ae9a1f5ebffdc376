"""Structured Streaming jobs over arriving statistics files."""
