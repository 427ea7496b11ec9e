"""Structured Streaming jobs that incrementally update target tables from the topic."""
