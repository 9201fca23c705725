"""Structured Streaming jobs that incrementally maintain the same results as the batch jobs."""
