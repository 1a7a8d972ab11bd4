"""Batch jobs that modify the stored tables. Each is safe to rerun after an interruption."""
