"""Structured Streaming jobs over trips and dock events, each with exactly-once output."""
