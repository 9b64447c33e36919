"""Expressions for subject tag lists, which are stored as text such as ``[10, 147, 985]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, regexp_extract_all, when

from chalkline.functions.text import is_full_match

NO_SUBJECT = -1

_OPTIONAL_SPACE = r"[ \t]*+"
_INTEGER = r"-?[0-9]{1,18}"
_FRACTION = r"(?:\.[0-9]+)?"
_ITEM = rf"""(?:None|{_INTEGER}{_FRACTION}|'{_INTEGER}'|"{_INTEGER}")"""
# Possessive quantifiers keep matching iterative, so long lists cannot overflow the JVM stack.
_LIST = rf"{_OPTIONAL_SPACE}\[{_OPTIONAL_SPACE}(?:{_ITEM}{_OPTIONAL_SPACE}(?:,{_OPTIONAL_SPACE}|(?=\])))*+\]{_OPTIONAL_SPACE}"


def subject_tags(text: Column) -> Column:
    """Parse a tag list into an ``array<bigint>``, ordered from root to leaf.

    Accepts quoted items, decimal fractions and a trailing comma. Drops ``None`` items and preserves
    duplicates. Null or malformed input yields an empty array.
    """
    tags = regexp_extract_all(text, lit(f"({_INTEGER}){_FRACTION}"), 1)
    return (
        when(is_full_match(text, _LIST), tags).otherwise(array()).cast("array<bigint>")
    )


def fill_missing_subject(subject_id: Column) -> Column:
    """Replace a null subject ID with the sentinel value -1."""
    return coalesce(subject_id, lit(NO_SUBJECT))
