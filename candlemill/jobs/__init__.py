"""Idempotent batch jobs that modify the store. Each can be rerun after a failure without creating duplicates."""
