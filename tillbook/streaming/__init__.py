"""Structured Streaming versions of the batch jobs, which process sales as they arrive."""
