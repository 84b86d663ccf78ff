"""Structured Streaming jobs that incrementally update stored tables as invoice lines arrive."""
