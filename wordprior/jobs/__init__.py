"""Batch jobs that read from and write to storage without overwriting or deleting existing data."""
