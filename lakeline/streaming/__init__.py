"""Structured Streaming jobs: log aggregation, stream-maintained counts and states."""
