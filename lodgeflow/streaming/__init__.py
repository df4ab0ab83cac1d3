"""Structured Streaming versions of the log and booking jobs."""
