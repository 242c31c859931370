"""Structured Streaming jobs that process the change stream."""
