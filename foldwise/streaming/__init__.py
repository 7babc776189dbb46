"""Structured Streaming jobs that incrementally update passengers, models, votes and accuracy."""
