"""Readers and writers for typed tables, incoming CSV files, result files and stored tables."""
