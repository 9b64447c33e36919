"""Column expressions for cleaning and parsing free text entered by students and authors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, regexp_extract, when

# Code points with the Unicode White_Space property.
_WHITESPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODES))
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Number format used for grading and diagnosis: no exponent, thousands separator or fraction bar.
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize(text: Column) -> Column:
    """Trim and lowercase the text, treating null as an empty string."""
    return lower(strip(null_to_empty(text)))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return strip(null_to_empty(text)) == ""


def first_number(text: Column) -> Column:
    """Extract the first number as a double, or null if there is none. ``3/4`` yields 3 and ``1,000`` yields 1."""
    return regexp_extract(text, NUMBER_PATTERN, 0).try_cast("double")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def digits_as_id(text: Column) -> Column:
    """Cast the text to bigint if it consists of only 1 to 18 digits, otherwise return null."""
    return when(is_full_match(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def to_category(code: Column) -> Column:
    """Convert an integer code to a string category label, using ``missing`` for null."""
    return coalesce(code.cast("bigint").cast("string"), lit("missing"))
