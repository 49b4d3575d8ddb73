"""Batch jobs that read from and write to a store. Each is safe to rerun after a failure."""
