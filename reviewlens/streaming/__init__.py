"""Structured Streaming jobs that score review submissions as they arrive."""
