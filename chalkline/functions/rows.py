"""Column expressions that explode one input row into multiple output rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per mapping. Values may be columns or literals."""
    return inline(
        array(
            *(
                struct(*(lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )
