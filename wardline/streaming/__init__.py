"""Restartable Structured Streaming jobs with idempotent sinks."""
