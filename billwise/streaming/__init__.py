"""Structured Streaming jobs over landed rows arriving as streams."""
