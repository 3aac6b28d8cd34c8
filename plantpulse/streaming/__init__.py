"""Continuous versions of the metrics jobs (Structured Streaming)."""
