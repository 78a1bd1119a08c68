"""Structured Streaming jobs: the same column logic as the batch jobs, run incrementally."""
