"""Key-sorted Parquet files that support selective lookups without a full scan.

A row's *position* is its key for integer keys, or a hash of the key otherwise. Parquet stores min/max statistics
for each page, so a range predicate on position reads only the pages that overlap those ranges.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, xxhash64
from pyspark.sql.types import IntegralType, LongType, StructField, StructType

from chalkline.operators.lookup import lookup, planned_bytes

_POSITION = "_position"
_PAGE_ROWS = 512
# Maximum number of buckets for the lookup positions, and of ranges those buckets are merged into.
_CELLS, _RANGES = 8192, 256
# Page skipping only helps when the files are this many times larger than the set of lookup keys.
_WORTH_SKIPPING = 32


def write(rows: DataFrame, key: str, path: str) -> None:
    """Write Parquet with small pages, sorted by key position. Skewed keys are split across multiple files."""
    sorted_df = rows.withColumn(_POSITION, _position(rows, key)).orderBy(
        _POSITION, xxhash64(*rows.columns)
    )
    sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)


def read_matching(
    paths: list[str], schema: StructType, key: str, matching: DataFrame
) -> DataFrame:
    """Read the files and semi-join to ``matching`` on all of its columns, which must include ``key``."""
    df = matching.sparkSession.read.schema(
        StructType([*schema, StructField(_POSITION, LongType())])
    ).parquet(*paths)
    if planned_bytes(df) > _WORTH_SKIPPING * planned_bytes(matching):
        df = df.where(
            _build_range_predicate(
                _compute_covering_ranges(
                    matching.select(_position(matching, key).alias(_POSITION)).dropna()
                )
            )
        )
    salted_df = df.withColumn(_POSITION, xxhash64(*schema.names))
    return lookup(
        salted_df,
        matching.distinct(),
        matching.columns,
        "left_semi",
        spread_by=_POSITION,
    ).select(*schema.names)


def _position(rows: DataFrame, key: str) -> Column:
    return (
        col(key) if isinstance(rows.schema[key].dataType, IntegralType) else F.hash(key)
    ).cast("bigint")


def _compute_covering_ranges(positions_df: DataFrame) -> list[tuple[int, int]]:
    """Return ranges covering all positions, split at the widest gaps, or one range if splitting would prune little."""
    position = col(_POSITION).cast("double")
    min_and_span = positions_df.agg(
        array(F.min(position), F.max(position) - F.min(position) + 1)
    ).scalar()
    bucket = floor((position - min_and_span[0]) / min_and_span[1] * _CELLS)
    buckets = (
        positions_df.withColumn("cell", bucket)
        .groupBy("cell")
        .agg(F.min(_POSITION), F.max(_POSITION))
        .collect()
    )
    if not buckets:
        return []
    _, lower_bounds, upper_bounds = np.array(sorted(buckets)).T
    gaps = lower_bounds[1:].astype(float) - upper_bounds[:-1]
    split_indices = np.sort(np.argsort(-gaps)[: _RANGES - 1])
    if 2 * gaps[split_indices].sum() < float(upper_bounds[-1]) - lower_bounds[0]:
        split_indices = split_indices[:0]
    return list(
        zip(
            lower_bounds[[0, *split_indices + 1]].tolist(),
            upper_bounds[[*split_indices, -1]].tolist(),
        )
    )


def _build_range_predicate(ranges: list[tuple[int, int]]) -> str:
    """Build a SQL range predicate as a balanced tree of ORs to limit expression depth."""
    if len(ranges) > 1:
        return f"({_build_range_predicate(ranges[: len(ranges) // 2])} OR {_build_range_predicate(ranges[len(ranges) // 2 :])})"
    return (
        f"({_POSITION} >= {ranges[0][0]}L AND {_POSITION} <= {ranges[0][1]}L)"
        if ranges
        else "false"
    )
