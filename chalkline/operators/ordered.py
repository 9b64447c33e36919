"""Skew-resistant running totals, row numbers and lags over ordered groups.

A window sorts each group in a single task, which fails when a hot key, such as a guest login or a popular
skill, accounts for a third of a log. This module uses a small sample to range-partition large groups into
slices. The window runs per slice, and each slice is joined to a one-row summary of the preceding slices.
The result matches a regular window regardless of the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_list,
    desc,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    reverse,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from chalkline.functions.numeric import null_to_zero
from chalkline.scratch import materialize
from chalkline.session import get_shuffle_partitions, get_min_slice_rows

# Limits the size of the collected sample and the broadcast slice summaries, regardless of input size.
MAX_SLICES = 16_384

_SLICE = "_slice"
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for window columns over totally ordered groups. Chain methods, then call :meth:`rows`.

    Rows are shuffled and sorted once for all added columns. Create instances with :func:`build_ordered_groups`.
    """

    _rows: DataFrame
    _keys: list[str]
    _order: list[str]
    _is_cut: Column | None = None
    _source: DataFrame | None = None

    def rows(self) -> DataFrame:
        """Return the DataFrame with the added columns, dropping the internal slice and sort columns."""
        return self._rows.drop(_SLICE, *self._order)

    def totals_before(self, **values: Column) -> OrderedGroups:
        """Add a column per keyword with the running sum over the group's preceding rows, or 0 if there are none."""
        return self._accumulate(values, F.sum, _add_offset)

    def maxima_before(self, **values: Column) -> OrderedGroups:
        """Add a column per keyword with the running max over the group's preceding rows, or null if there are none."""
        return self._accumulate(values, F.max, greatest)

    def numbered(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group as a bigint."""
        return self._accumulate(
            {name: lit(1)},
            F.sum,
            lambda inside, carried: _add_offset(inside, carried) + 1,
        )

    def previous(self, value: Column, names: Sequence[str]) -> OrderedGroups:
        """Add lags of ``value``: lag 1 under the first name, lag 2 under the second, and so on."""
        window = self._window()
        lags = {
            name: lag(value, offset).over(window)
            for offset, name in enumerate(names, 1)
        }
        if self._is_cut is None:
            return replace(self, _rows=self._rows.withColumns(lags))
        row_number = F.row_number().over(window)
        columns = {
            name: when(row_number > offset, lags[name]).otherwise(
                get("_tail", offset - row_number)["value"]
            )
            for offset, name in enumerate(names, 1)
        }
        return replace(
            self,
            _rows=self._hand_on(self._tails(value, len(names)))
            .withColumns(columns)
            .drop("_tail"),
        )

    def _accumulate(
        self,
        values: dict[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        preceding_window = self._window().rowsBetween(Window.unboundedPreceding, -1)
        slice_aggs = {
            name: aggregate(value).over(preceding_window)
            for name, value in values.items()
        }
        if self._is_cut is None:
            return replace(
                self,
                _rows=self._rows.withColumns(
                    {n: combine(slice_aggs[n], lit(None)) for n in values}
                ),
            )
        carry_names = {name: f"_carried_{name}" for name in values}
        cumulative_window = self._slices().rowsBetween(Window.unboundedPreceding, 0)
        summaries = (
            self._rows_of_cut_groups()
            .groupBy(*self._keys, _SLICE)
            .agg(
                *(
                    aggregate(value).alias(carry_names[name])
                    for name, value in values.items()
                )
            )
            .withColumn("_group", self._group())
            .withColumns(
                {
                    name: aggregate(name).over(cumulative_window)
                    for name in carry_names.values()
                }
            )
        )
        columns = {
            name: combine(slice_aggs[name], F.col(carry_names[name])) for name in values
        }
        return replace(
            self,
            _rows=self._hand_on(summaries)
            .withColumns(columns)
            .drop(*carry_names.values()),
        )

    def _tails(self, value: Column, length: int) -> DataFrame:
        """Return the group's last ``length`` values as of the end of each slice, latest first."""
        descending_window = Window.partitionBy(*self._keys, _SLICE).orderBy(
            *map(desc, self._order)
        )
        recent_tails = collect_list("_tail").over(
            self._slices().rowsBetween(1 - length, 0)
        )
        return (
            self._rows_of_cut_groups()
            .withColumn("_age", F.row_number().over(descending_window))
            .where(F.col("_age") <= length)
            .groupBy(*self._keys, _SLICE)
            .agg(
                sort_array(collect_list(struct("_age", value.alias("value")))).alias(
                    "_tail"
                )
            )
            .withColumn("_group", self._group())
            .withColumn("_tail", F.slice(flatten(reverse(recent_tails)), 1, length))
        )

    def _rows_of_cut_groups(self) -> DataFrame:
        return (self._rows if self._source is None else self._source).where(
            self._is_cut
        )

    def _hand_on(self, summaries: DataFrame) -> DataFrame:
        """Broadcast join each slice's summary to the rows of the next slice in the same group."""
        shifted = summaries.withColumn(
            "_next_slice", lead(_SLICE).over(self._slices())
        ).drop(*self._keys, _SLICE)
        join_condition = (F.col(_SLICE) == F.col("_next_slice")) & (
            self._group() == F.col("_group")
        )
        return self._rows.join(broadcast(shifted), join_condition, "left").drop(
            "_next_slice", "_group"
        )

    def _group(self) -> Column:
        """Return a null-safe composite group key. Without keys, all sliced rows belong to one group."""
        return struct(*self._keys) if self._keys else F.col(_SLICE) >= 0

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)

    @staticmethod
    def _slices() -> WindowSpec:
        return Window.partitionBy("_group").orderBy(_SLICE)


@dataclass(frozen=True)
class Sample:
    """A sample of about ``size`` rows, used to split a table into ``n_slices`` for any grouping and sort order."""

    rows: DataFrame
    size: int
    n_slices: int

    @classmethod
    def of(cls, table: DataFrame) -> Sample:
        """Count the table and sample rows by a hash of all columns."""
        spark, n_rows = table.sparkSession, table.count()
        n_slices = min(
            n_rows // get_min_slice_rows(spark),
            _SLICES_PER_PARTITION * get_shuffle_partitions(spark),
            MAX_SLICES,
        )
        size = min(n_slices * _SAMPLES_PER_SLICE, n_rows)
        return cls(
            table.where(pmod(xxhash64("*"), lit(max(n_rows, 1))) < size), size, n_slices
        )

    def stored(self) -> Sample:
        """Materialize the sample so that multiple orderings share a single table scan."""
        return replace(self, rows=materialize(self.rows)) if self.n_slices > 1 else self


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    source: DataFrame | None = None,
    largest_group: int | None = None,
    sample: Sample | None = None,
) -> OrderedGroups:
    """Group ``df`` by ``keys``, which may be empty, and sort each group by ``order_by``, ascending.

    The sort key must be unique within a group. The input is counted, sampled and aggregated, so it should
    be cheap to scan. Otherwise, pass a cheaper DataFrame as ``source``, with the same rows and all columns
    needed to compute the added ones. ``largest_group`` is a known upper bound on the group size; if it fits
    in one slice, the extra scans are skipped. To order the same table in several ways, pass each call the
    same materialized ``sample`` containing their grouping and sort columns.
    """
    keys = list(keys)
    sort_keys = {
        f"_by_{index}": F.col(col) if isinstance(col, str) else col
        for index, col in enumerate(order_by)
    }
    position = struct(*keys, *sort_keys)
    group_hash = f"xxhash64(0{''.join(f', `{key}`' for key in keys)})"

    def select_positions(table: DataFrame) -> DataFrame:
        return table.withColumns(sort_keys).select(
            position.alias("position"), expr(group_hash).alias("hash")
        )

    positions, boundaries = select_positions(df if source is None else source), []
    if largest_group is None or largest_group > get_min_slice_rows(df.sparkSession):
        boundaries = _choose_slice_boundaries(
            replace(sample, rows=select_positions(sample.rows))
            if sample
            else Sample.of(positions)
        )

    is_sliced, slice_index = None, lit(0)
    if boundaries or not keys:
        slice_index = _find_slice_index(
            boundaries, position, ArrayType(positions.schema["position"].dataType)
        )
    if boundaries:
        is_sliced = expr(
            f"{group_hash} IN ({', '.join(sorted({f'{boundary.hash}L' for boundary in boundaries}))})"
        )
        slice_index = when(is_sliced, slice_index).otherwise(0)

    def assign_slices(table: DataFrame) -> DataFrame:
        return table.withColumns(sort_keys).withColumn(_SLICE, slice_index)

    return OrderedGroups(
        assign_slices(df),
        keys,
        list(sort_keys),
        is_sliced,
        None if source is None else assign_slices(source),
    )


def _add_offset(inside: Column, carried: Column) -> Column:
    return null_to_zero(inside) + null_to_zero(carried)


def _choose_slice_boundaries(positions: Sample) -> list[Row]:
    """Return the JSON-encoded positions at which new slices start. Groups smaller than a slice are not split."""
    if positions.n_slices <= 1:
        return []
    sample = (
        positions.rows.orderBy("position")
        .limit(2 * positions.size)
        .select("hash", to_json("position").alias("position"))
        .collect()
    )
    step = positions.size // positions.n_slices
    return [
        boundary
        for _, group in groupby(sample, lambda row: row.hash)
        for boundary in list(group)[step::step]
    ]


def _find_slice_index(
    boundaries: list[Row], position: Column, schema: ArrayType
) -> Column:
    """Count the boundaries at or before ``position`` using binary search over a constant array."""
    sorted_boundaries = sort_array(
        from_json(lit(f"[{','.join(row.position for row in boundaries)}]"), schema)
    )
    steps = array(
        *(
            lit(1 << bit)
            for bit in reversed(range(max(len(boundaries).bit_length(), 1)))
        )
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(sorted_boundaries, index + step - 1) <= target, index + step
            ).otherwise(index)

        return F.aggregate(steps, lit(0), advance)

    # Bind the position to a lambda variable so it is evaluated once per row rather than once per step.
    return transform(array(position), binary_search)[0]
