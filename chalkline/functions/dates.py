"""Column expressions for parsing date strings. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, substring, when, year

from chalkline.functions.text import is_full_match

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5][0-9]"
_ISO_TIMESTAMP = rf"\A({_DATE}T{_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}(?:\.[0-9]{{1,6}})?)(?:Z|([+-]{_HOUR}:{_MINUTE_OR_SECOND}))?\z"


def leading_year(text: Column) -> Column:
    """Return the year if the text starts with a valid ``yyyy-MM-dd`` date, otherwise null."""
    date = substring(text, 1, 10)
    return when(is_full_match(date, _DATE), year(date.try_cast("date")))


def extract_year_month(local_time: Column) -> Column:
    """Extract ``yyyy-MM`` from a local time formatted as ``yyyy-MM-dd HH:mm:ss``."""
    return substring(local_time, 1, 7)


def extract_hour(local_time: Column) -> Column:
    """Extract ``HH`` from a local time. Returns an empty string for a date-only value."""
    return substring(local_time, 12, 2)


def iso_instant(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` string as a timestamp, returning null if it is invalid.

    Accepts up to six fractional-second digits and an optional ``Z`` or ``+HH:mm`` offset. Defaults to UTC.
    """
    as_utc = concat(regexp_extract(text, _ISO_TIMESTAMP, 1), lit("Z")).try_cast(
        "timestamp"
    )
    offset = regexp_extract(text, _ISO_TIMESTAMP, 2)
    return when(offset == "", as_utc).otherwise(
        as_utc - offset.try_cast("interval hour to minute")
    )
