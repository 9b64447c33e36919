"""Rankings, histograms and exact quantiles for any DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    posexplode,
    sort_array,
    struct,
    when,
)

from chalkline.functions.rows import explode_rows
from chalkline.operators.lookup import lookup
from chalkline.operators.ordered import build_ordered_groups
from chalkline.scratch import materialize_and_aggregate


def get_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted ascending by ``order_by``, with a 1-based rank in ``place``.

    Each task keeps only its own top rows, which avoids a global sort. Negate a column to sort it descending.
    """
    sort_key = struct(*(column.alias(f"by_{i}") for i, column in enumerate(order_by)))
    entry = struct(sort_key.alias("key"), struct(*df.columns).alias("row"))
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries.row").alias("index", "row"))
        .select((col("index") + 1).alias("place"), "row.*")
    )


def histogram(
    df: DataFrame, value: Column, upper_edges: Mapping[str, float], count_name: str
) -> DataFrame:
    """Count rows per bin, including empty bins. ``upper_edges`` maps each bin label to its inclusive upper edge."""
    lower_edges = [float("-inf"), *upper_edges.values()]
    counts = [
        count_if((value > low) & (value <= high))
        for low, high in zip(lower_edges, upper_edges.values())
    ]
    bins = (
        {"bin_no": index + 1, "bin_label": label, count_name: col("counts")[index]}
        for index, label in enumerate(upper_edges)
    )
    return df.agg(array(*counts).alias("counts")).select(explode_rows(bins))


def exact_quantiles(
    df: DataFrame, measures: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return one row of exact quantiles, with a ``<measure>_<level name>`` column per measure and level.

    ``df`` must have a ``measure`` column and a non-null double ``value`` column. Quantile p of n values is
    linearly interpolated at position p(n-1). Values are ranked in parallel because Spark's ``percentile``
    collects all distinct values in a single task.
    """
    frequencies, measure_counts = materialize_and_aggregate(
        df.groupBy("measure", "value").count(),
        **{
            measure: F.sum(when(col("measure") == measure, col("count")))
            for measure in measures
        },
    )
    ordered_groups = build_ordered_groups(
        frequencies,
        ["measure"],
        ["value"],
        largest_group=max(count or 0 for count in measure_counts.values()),
    )
    ranked = ordered_groups.totals_before(smaller=col("count")).rows()

    def value_at(measure: str, index: int) -> Column:
        return F.max(
            when((col("measure") == measure) & (col("smaller") <= index), col("value"))
        )

    def interpolate_quantile(measure: str, level: float) -> Column:
        index, fraction = divmod(level * ((measure_counts[measure] or 1) - 1), 1)
        lower = value_at(measure, int(index))
        upper = value_at(measure, int(index) + 1)
        return lower + (upper - lower) * fraction

    return ranked.agg(
        *(
            interpolate_quantile(m, level).alias(f"{m}_{name}")
            for m in measures
            for name, level in levels.items()
        )
    )


def group_medians(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median_<value_col>`` per key, ranking large groups in parallel. Both columns must be non-null."""
    frequencies, stats = materialize_and_aggregate(
        df.groupBy(key_col, value_col).count(), n=F.count("*")
    )
    ordered_groups = build_ordered_groups(
        frequencies, [key_col], [value_col], largest_group=stats["n"]
    )
    group_sizes = frequencies.groupBy(key_col).agg(F.sum("count").alias("size"))
    ranked = ordered_groups.totals_before(smaller=col("count")).rows()
    lower, upper = (
        F.max(when(2 * col("smaller") < col("size") + offset, col(value_col)))
        for offset in (0, 1)
    )
    ranked_with_sizes = lookup(
        ranked, group_sizes, key_col, spread_by=value_col, source=frequencies
    )
    return ranked_with_sizes.groupBy(key_col).agg(
        ((lower + upper) / 2).alias(f"median_{value_col}")
    )
