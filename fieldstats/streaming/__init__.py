"""Structured Streaming jobs over the observation topic."""
