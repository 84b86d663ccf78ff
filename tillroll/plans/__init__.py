"""Batch jobs that read from storage, run several operators and write to storage."""
