"""Structured Streaming jobs over the arriving record log."""
