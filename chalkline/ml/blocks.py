"""Store training rows as compact NumPy blocks for iterative model fitting.

Each pass is one Spark job in which tasks aggregate their blocks, and only the aggregates reach the driver. The blocks
are an RDD, so a pass needs no query planning and can delete its shuffle files as soon as it finishes.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, IntegerType, StructType

from chalkline.scratch import stored
from chalkline.workers import prepare_workers, settle_worker

BLOCK_ROWS = 1 << 16

_BLOCKS_PER_TASK = 64
_FIXED_POINT_SCALE = float(1 << 20)
_MAX_COLLECTED_VALUES = 1 << 22
_N_SLICES = 16
_ITEM_SCHEMA = StructType().add("key", IntegerType()).add("value", BinaryType())

Block = dict[str, np.ndarray]
Items = Iterable[tuple[int, Any]]


@dataclass(frozen=True)
class Blocks:
    """Cached blocks, distributed across ``n_tasks`` partitions of up to roughly 64 blocks each."""

    table: RDD[Block]
    n_tasks: int

    def total(self, map_fn: Callable[[Block], np.ndarray], size: int) -> np.ndarray:
        """Sum ``map_fn(block)``, an array of roughly ``size`` elements, over all blocks.

        Fixed-point addition makes the result independent of how the blocks are partitioned.
        """

        def sum_partition(blocks: Iterator[Block]) -> Items:
            sums = sum(
                np.rint(map_fn(block) * _FIXED_POINT_SCALE).astype(np.int64)
                for block in blocks
            )
            return (
                enumerate(np.array_split(sums, _N_SLICES if is_large else 1))
                if np.ndim(sums)
                else ()
            )

        is_large = size * self.n_tasks > _MAX_COLLECTED_VALUES
        if is_large:
            slices = self.reduce_by_key(
                sum_partition, lambda _, partial_sums: sum(partial_sums)
            )
            return (
                np.concatenate([slices[index] for index in sorted(slices)])
                / _FIXED_POINT_SCALE
            )
        return (
            sum(sums for _, sums in self._emitted(sum_partition).collect())
            / _FIXED_POINT_SCALE
        )

    def reduce_by_key(
        self,
        map_fn: Callable[[Iterator[Block]], Items],
        reduce_fn: Callable[[int, Iterator[Any]], Any],
    ) -> dict[int, Any]:
        """Shuffle the key-value pairs ``map_fn`` emits per partition, and collect ``reduce_fn(key, values)`` per key."""
        groups = self._emitted(map_fn).groupByKey(self.n_tasks, partitionFunc=int)
        reduced = groups.map(
            lambda group: (group[0], reduce_fn(group[0], iter(group[1])))
        )
        results = reduced.collectAsMap()
        # Without explicit cleanup, shuffle files from every pass accumulate until the driver runs garbage collection.
        reduced.cleanShuffleDependencies(blocking=True)
        return results

    def mapped(
        self, map_fn: Callable[[Block], Block]
    ) -> AbstractContextManager[Blocks]:
        """Apply ``map_fn`` to each block and cache the result for the duration of a ``with`` statement."""
        return _cache_blocks(self.table.map(map_fn), self.n_tasks)

    def _emitted(self, map_fn: Callable[[Iterator[Block]], Items]) -> RDD:
        def map_partition(blocks: Iterator[Block]) -> Items:
            settle_worker()
            return map_fn(blocks)

        return self.table.mapPartitions(map_partition)


@contextmanager
def in_blocks(
    rows: DataFrame,
    n_rows: int,
    label: str,
    columns: Sequence[Column | str],
    pack: Callable[[list[np.ndarray]], Block],
) -> Iterator[Blocks]:
    """Convert all rows to blocks, each holding the 0/1 ``labels`` and the arrays ``pack`` builds from ``columns``.

    The blocks are written to shared storage, so recovering from executor loss only requires rereading them.
    """
    spark = rows.sparkSession
    prepare_workers(spark)

    def pack_block(table: pa.Table) -> Block:
        labels, *features = (column.to_numpy() for column in table.columns)
        if not np.isin(labels, (0, 1)).all() or not all(
            np.isfinite(feature).all() for feature in features
        ):
            raise ValueError(
                "Every train row needs a label of 0 or 1 and finite features."
            )
        return {"labels": labels.astype(np.uint8), **pack(features)}

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_items(
            enumerate(
                map(pack_block, _rebatch_to_block_size(batches)),
                TaskContext.get().partitionId(),
            )
        )

    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = math.ceil(n_rows / BLOCK_ROWS)
    n_tasks = min(
        n_blocks, n_cores * math.ceil(n_blocks / (n_cores * _BLOCKS_PER_TASK))
    )
    with stored(
        rows.select(label, *columns).mapInArrow(pack_partition, _ITEM_SCHEMA),
        compression="zstd",
    ) as table:
        repartitioned = table.repartitionById(n_tasks, col("key")).rdd
        with _cache_blocks(
            repartitioned.map(lambda row: pickle.loads(row.value)), n_tasks
        ) as blocks:
            # count() populates the cache, after which the shuffle files are no longer needed.
            blocks.table.count()
            repartitioned.cleanShuffleDependencies(blocking=True)
            yield blocks


@contextmanager
def _cache_blocks(table: RDD[Block], n_tasks: int) -> Iterator[Blocks]:
    # With the default storage level, Spark would decompress every block on every pass.
    table.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield Blocks(table, n_tasks)
    finally:
        table.unpersist()


def _rebatch_to_block_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= BLOCK_ROWS:
            yield table[:BLOCK_ROWS]
            table = table[BLOCK_ROWS:]
        buffered = table.to_batches()
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _serialize_items(items: Items) -> Iterator[pa.RecordBatch]:
    for key, value in items:
        yield pa.record_batch(
            {
                "key": pa.array([key], pa.int32()),
                "value": pa.array([pickle.dumps(value)], "binary"),
            }
        )
