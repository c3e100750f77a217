"""Structured Streaming jobs over landed metering responses."""
