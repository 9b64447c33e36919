"""Incrementally updated tables: the attempt log, skill mastery and training statistics."""
