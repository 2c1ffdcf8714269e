"""Structured Streaming jobs over the supply event log."""
