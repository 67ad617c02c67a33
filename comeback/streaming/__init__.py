"""Structured Streaming jobs that update stored tables as order lines arrive."""
