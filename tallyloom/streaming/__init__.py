"""Structured Streaming jobs that incrementally update the batch results with exactly-once semantics."""
