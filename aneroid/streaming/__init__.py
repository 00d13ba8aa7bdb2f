"""Structured Streaming jobs. Each starts a query and returns it to the caller."""
