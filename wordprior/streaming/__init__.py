"""Structured Streaming jobs that write to versioned folders with exactly-once semantics."""
