"""Prepare text for training language models: extract, filter, deduplicate, score, format and pack it.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns, and null text is always
treated as empty. Operators that add columns overwrite any with the same name and preserve the rest.
Nothing else in the library depends on this package.
"""
