"""Structured Streaming jobs over the producer feed."""
