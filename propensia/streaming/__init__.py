"""Structured Streaming jobs that keep survey targets and household scores current."""
