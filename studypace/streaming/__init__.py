"""Structured Streaming jobs that update tables incrementally as new data arrives."""
