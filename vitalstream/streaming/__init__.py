"""Structured Streaming jobs: alerts, windows, archive, validation, alert table."""
