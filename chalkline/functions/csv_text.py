"""Column expressions for parsing CSV stored in a string column.

Spark's CSV reader expects the same header across all input files, but each uploaded file has its own. These
expressions split each file inside the JVM instead. All quantifiers are possessive, so matching runs in
linear time with constant stack depth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from chalkline.functions.text import BYTE_ORDER_MARK

_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++'
_FIELD_PATTERN = r'\G((?:[^",]++|"[^"]*+")*+),'


def split_csv_records(text: Column) -> Column:
    """Split CSV text into an array of records, dropping a leading byte-order mark and empty lines outside quotes."""
    return regexp_extract_all(
        regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", ""), lit(_RECORD_PATTERN), 0
    )


def split_csv_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving quotes. A field with an unclosed quote is omitted."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text ends inside a quoted field."""
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
