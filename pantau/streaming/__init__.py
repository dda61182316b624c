"""Structured Streaming jobs over the post topic and the raw lake."""
