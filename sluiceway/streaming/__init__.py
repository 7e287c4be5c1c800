"""Structured Streaming utilities: checkpoints, idempotent sinks, and stateful processing that retains late data."""
