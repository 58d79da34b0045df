"""Structured Streaming jobs that incrementally update features, decisions and metrics."""
