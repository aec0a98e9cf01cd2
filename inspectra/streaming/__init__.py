"""Structured Streaming jobs that keep published tables equal to a full rebuild."""
