"""Exact-size samples and splits that are independent of input order and partitioning.

Each row gets a seeded hash of its id, and the rows with the smallest hashes are selected. The hash
threshold is found by counting, so the selection itself is a filter with no sort or shuffle.
The id must be a unique integer; ``xxhash64`` maps distinct 64-bit values to distinct hashes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, when, xxhash64

from chalkline.functions.rows import explode_rows
from chalkline.operators.ordered import build_ordered_groups
from chalkline.scratch import materialize_and_aggregate

DEFAULT_SEED = 42

_BITS_PER_PASS = 10
_FEW_ROWS = 1 << _BITS_PER_PASS


def sample_rows(
    rows: DataFrame, id_column: str, sizes: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one uniform sample without replacement per size, tagged with ``sample_size``.

    A size larger than the row count returns all rows. Smaller samples are subsets of larger ones.
    """
    if not sizes or min(sizes) < 1:
        raise ValueError(f"Sample sizes must be positive: {sizes}")
    id_hash = _seeded_hash(id_column, seed)
    selector = _RadixSelector(rows, lit(0), id_hash)
    n_rows = selector.sizes.get(0, 0)
    thresholds = (
        selector.smallest([(0, min(size, n_rows)) for size in sizes])
        if n_rows
        else [0] * len(sizes)
    )
    samples = explode_rows(
        {"sample_size": size, "_drawn": id_hash <= threshold}
        for size, threshold in zip(sizes, thresholds)
    )
    return (
        rows.where(id_hash <= max(thresholds))
        .select(samples, "*")
        .where("_drawn")
        .drop("_drawn")
    )


def stratified_split(
    rows: DataFrame,
    id_column: str,
    label: str,
    test_share: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column: ``test`` for ``test_share`` of the rows, rounded up, and ``train`` for the rest.

    Each class of the 0/1 ``label`` contributes proportionally to the test set, to the nearest row.
    """
    id_hash = _seeded_hash(id_column, seed)
    stratum = (col(label) == 1).cast("int")
    selector = _RadixSelector(rows, stratum, id_hash)
    n_test = _test_size(sum(selector.sizes.values()), test_share)
    quotas = [
        (value, quota)
        for value, quota in _allocate_proportionally(n_test, selector.sizes).items()
        if quota
    ]
    is_test = lit(False)
    for (value, _), threshold in zip(quotas, selector.smallest(quotas)):
        is_test |= (stratum == value) & (id_hash <= threshold)
    return _with_split(rows, is_test)


def group_split(
    rows: DataFrame,
    group_column: str,
    test_share: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column that assigns ``test_share`` of the groups, rounded up, entirely to ``test``.

    Grouping by student ensures that a model is evaluated on students unseen during training.
    """
    group_hash = _seeded_hash(group_column, seed)
    selector = _RadixSelector(rows.select(group_column).distinct(), lit(0), group_hash)
    n_test = _test_size(selector.sizes.get(0, 0), test_share)
    return _with_split(
        rows,
        group_hash <= selector.smallest([(0, n_test)])[0] if n_test else lit(False),
    )


def time_split(
    answers: DataFrame, answer_meta: DataFrame, test_share: float = 0.25
) -> DataFrame:
    """Drop undated answers and add a ``split`` column: ``test`` for the latest ``test_share``, rounded up.

    Answers are ordered by the earliest date in their metadata, then by id. No random sampling is involved.
    """
    dates = answer_meta.dropna(subset=["answer_id", "date_answered"]).groupBy(
        "answer_id"
    )
    dated_answers = answers.join(
        dates.agg(F.min("date_answered").alias("date_answered")), "answer_id"
    )
    dated_answers, metrics = materialize_and_aggregate(dated_answers, n=count("*"))
    ranked = (
        build_ordered_groups(dated_answers, [], ["date_answered", "answer_id"])
        .numbered("place")
        .rows()
    )
    is_test = col("place") > metrics["n"] - _test_size(metrics["n"], test_share)
    return _with_split(ranked, is_test).select(*answers.columns, "split")


def _test_size(n_items: int, test_share: float) -> int:
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1: {test_share}")
    return math.ceil(n_items * Fraction(str(test_share)))


def _with_split(rows: DataFrame, is_test: Column) -> DataFrame:
    return rows.withColumn("split", when(is_test, "test").otherwise("train"))


def _seeded_hash(id_column: str, seed: int) -> Column:
    return xxhash64(lit(seed), col(id_column).cast("bigint"))


def _allocate_proportionally(total: int, sizes: dict[int, int]) -> dict[int, int]:
    """Allocate ``total`` across strata in proportion to ``sizes``, using the largest remainder method."""
    n_rows = sum(sizes.values())
    quotas = {stratum: total * size // n_rows for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(total * sizes[stratum] % n_rows), stratum)
    )
    for stratum in by_remainder[: total - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


@dataclass(frozen=True)
class _RankSearch:
    """Search state: the target has rank ``rank`` among the stratum's ``n_rows`` with ``hash >> shift == prefix``."""

    stratum: int
    rank: int
    prefix: int
    shift: int
    n_rows: int

    @classmethod
    def locate(
        cls, stratum: int, rank: int, shift: int, counts: dict[int, int]
    ) -> _RankSearch:
        """Find the prefix bucket containing ``rank``, given the number of hashes per prefix."""
        for prefix, n_rows in sorted(counts.items()):
            if rank <= n_rows:
                return cls(stratum, rank, prefix, shift, n_rows)
            rank -= n_rows
        raise RuntimeError("The input changed while it was being sampled.")

    @property
    def next_shift(self) -> int:
        return 0 if self.n_rows <= _FEW_ROWS else max(self.shift - _BITS_PER_PASS, 0)

    @property
    def next_prefix(self) -> Column:
        """The row's hash prefix for the next pass, or null if the row is outside the current bucket."""
        in_range = (col("stratum") == self.stratum) & (
            shiftright("draw", self.shift) == self.prefix
        )
        return when(in_range, shiftright("draw", self.next_shift))


class _RadixSelector:
    """Finds order statistics of the hashes by radix select, collecting at most 1,024 counts each per 10-bit pass."""

    def __init__(self, rows: DataFrame, stratum: Column, id_hash: Column):
        self._draws = rows.select(stratum.alias("stratum"), id_hash.alias("draw"))
        self._shift = 64 - _BITS_PER_PASS
        self._counts = self._count(
            self._draws.select(
                "stratum", shiftright("draw", self._shift).alias("prefix")
            )
        )
        self.sizes = {
            stratum: sum(counts.values()) for stratum, counts in self._counts.items()
        }

    def smallest(self, ranks: Sequence[tuple[int, int]]) -> list[int]:
        """Return the stratum's k-th smallest hash for each ``(stratum, k)``."""
        searches = [
            _RankSearch.locate(stratum, rank, self._shift, self._counts[stratum])
            for stratum, rank in ranks
        ]
        while any(search.shift for search in searches):
            prefixes = explode_rows(
                {"search": i, "prefix": search.next_prefix}
                for i, search in enumerate(searches)
            )
            counts = self._count(self._draws.select(prefixes).dropna())
            searches = [
                _RankSearch.locate(s.stratum, s.rank, s.next_shift, counts[i])
                for i, s in enumerate(searches)
            ]
        return [search.prefix for search in searches]

    @staticmethod
    def _count(pairs: DataFrame) -> dict[int, dict[int, int]]:
        counts: dict[int, dict[int, int]] = {}
        for group, prefix, n_rows in pairs.groupBy(*pairs.columns).count().collect():
            counts.setdefault(group, {})[prefix] = n_rows
        return counts
