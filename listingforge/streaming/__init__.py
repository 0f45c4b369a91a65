"""Structured Streaming jobs that keep catalogue aggregates current."""
