"""Structured Streaming jobs that update tables incrementally and resume exactly where they stopped."""
