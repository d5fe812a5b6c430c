"""Structured Streaming versions of the change jobs."""
