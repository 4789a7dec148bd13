"""Structured Streaming operators with exactly-once semantics across restarts."""
