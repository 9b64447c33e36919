"""Skew-tolerant joins between a fact table and a lookup table keyed by student, question or subject.

Lookup tables grow with the data, so they cannot always be broadcast. A single hot key, such as a shared login or
warm-up question, may account for a third of the facts, which a plain shuffle join would send to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from chalkline.operators.bloom import BloomFilter
from chalkline.scratch import materialize
from chalkline.session import (
    get_auto_broadcast_threshold,
    get_broadcast_threshold,
    get_shuffle_partitions,
)

_SAMPLE_FRACTION = 0.01
_SALTS_PER_PARTITION = 8
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    source: DataFrame | None = None,
    frequency: str | None = None,
    store_facts: bool = False,
    stored: bool = False,
    few_match: bool = False,
    as_set: bool = False,
) -> DataFrame:
    """Perform ``facts.join(table, keys, how)``, handling skewed join keys in ``facts``.

    If the table's estimated size is within Spark's auto-broadcast threshold, a plain join is used. Otherwise the
    table is materialized (unless ``stored`` says it already is) and measured. It is broadcast if it fits within
    ``spark.chalkline.broadcastBytes``; if not, the hot keys are salted.

    ``spread_by`` names a column that varies among fact rows with the same key, such as a row id. Salts are
    hashed from it, so a retried task sends every row to the same partition.

    Detecting hot keys requires a second scan of the facts. If that is expensive, pass a cheaper DataFrame with
    the same hot keys as ``source``, or set ``frequency`` to a column of the table that holds each key's fact
    count. If neither is available, set ``store_facts`` to materialize the facts.

    Set ``few_match`` when fact rows are wide (such as text) and mostly unmatched. A Bloom filter within the same
    broadcast limit then keeps unmatched rows out of the shuffle. Join types that return them scan the facts twice.

    Set ``as_set`` if duplicate fact rows do not matter. They are then dropped if the facts must be shuffled,
    and kept if the table is broadcast.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"A lookup is one of {_JOIN_TYPES}, not {how!r}")
    spark = facts.sparkSession
    keys = [keys] if isinstance(keys, str) else list(keys)
    if planned_bytes(table) <= get_auto_broadcast_threshold(spark):
        return facts.join(table, keys, how)
    table = table if stored else materialize(table)
    if (
        table.agg(F.sum(_estimate_row_bytes(table.schema))).collect()[0][0] or 0
    ) <= get_broadcast_threshold(spark):
        return facts.join(broadcast(table), keys, how)
    if as_set:
        facts = facts.distinct()
    if store_facts:
        facts = materialize(facts)
    salts = (
        SaltCounts.counted(table, keys, frequency)
        if frequency
        else SaltCounts.of(facts if source is None else source, keys)
    )
    facts, unmatched = (
        _split_by_bloom_filter(facts, table, keys) if few_match else (facts, None)
    )
    joined = (
        salts.one_each(facts, spread_by)
        .join(salts.all_each(table), [*keys, salts.column], how)
        .drop(salts.column)
    )
    if unmatched is None or how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


@dataclass(frozen=True)
class SaltCounts:
    """The hot keys of a fact table and their salt counts. There are fewer than eight hot keys per shuffle partition.

    Jobs that join the same facts repeatedly can compute this once, then join on the keys and :attr:`column`.
    """

    keys: list[str]
    frequent: DataFrame

    @classmethod
    def of(cls, facts: DataFrame, keys: list[str]) -> SaltCounts:
        """Allocate salts to each key in proportion to its frequency in a sample of ``facts``."""
        return cls.counted(
            facts.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count(),
            keys,
            "count",
        )

    @classmethod
    def counted(
        cls, key_counts: DataFrame, keys: list[str], frequency: str
    ) -> SaltCounts:
        """Allocate salts in proportion to the ``frequency`` column of ``key_counts``, which has one row per key."""
        n_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(key_counts.sparkSession)
        key_fraction = col(frequency) / key_counts.agg(F.sum(frequency)).scalar()
        salt_counts = key_counts.select(
            *keys, ceil(key_fraction * n_salts).alias("_salts")
        )
        return cls(keys, materialize(salt_counts.where(col("_salts") > 1)))

    @property
    def column(self) -> str:
        """The name of the salt column."""
        return "_".join(["_salt", *self.keys])

    def one_each(self, facts: DataFrame, spread_by: str) -> DataFrame:
        """Assign each fact row one of its key's salts. Null keys never match, so those rows can go to any partition."""
        row_hash = xxhash64(spread_by)
        has_null_key = array_contains(array(*map(isnull, self.keys)), True)
        return self._salted(
            facts,
            when(has_null_key, row_hash).otherwise(
                pmod(row_hash, coalesce("_salts", lit(1)))
            ),
        )

    def all_each(self, table: DataFrame) -> DataFrame:
        """Replicate each lookup table row once for each of its key's salts."""
        return self._salted(
            table, explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(self.frequent), self.keys, "left")
            .withColumn(self.column, salt)
            .drop("_salts")
        )


def planned_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")`` and used for automatic broadcasts."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _split_by_bloom_filter(
    facts: DataFrame, table: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split facts into possible matches and definite non-matches, or return ``(facts, None)`` if no filter fits."""
    # Hashes depend on the data type, so cast the keys to the common type that a union of both sides resolves to.
    common_schema = facts.select(*keys).unionByName(table.select(*keys)).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    )
    bloom = BloomFilter.of(table, key_hash, get_broadcast_threshold(facts.sparkSession))
    return bloom.split(facts, key_hash) if bloom else (facts, None)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in a hash table: 8 bytes per column, 16 bytes of overhead, plus variable-length values."""
    size = lit(8 * (len(schema) + 2)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += coalesce(octet_length(field.name), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(
                f"A lookup table holds no nested columns, but {field.name} is {field.dataType}"
            )
    return size
