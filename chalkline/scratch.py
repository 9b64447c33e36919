"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from chalkline.concurrency import run_concurrently
from chalkline.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")
_folders_by_table: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If unset, only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    with _setup_lock:
        root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if root is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
                )
            root = TemporaryFolder(
                spark, f"file:{tempfile.gettempdir()}", "chalkline"
            ).path
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when the enclosing :func:`scratch_scope` or the application exits."""
    return _create_temp_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they do not accumulate in long-running jobs."""
    created_folders: list[TemporaryFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to Parquet and read it back using ``spark``, which defaults to the DataFrame's session.

    This truncates the lineage, enables downstream column pruning, and gives the optimizer accurate size statistics.
    ``options`` are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    folder = _create_temp_folder(spark, "table")
    rows.write.options(**options).parquet(f"{folder.path}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _folders_by_table[table] = folder
    return table


def release(table: DataFrame) -> None:
    """Delete the files backing a table returned by :func:`materialize`. Call once it is no longer needed."""
    _folders_by_table.pop(table).remove()


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    with scratch_scope():
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(materialize, table) for table in tables]
    )


def materialize_and_aggregate(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the table along with a dict of the named aggregates.

    An ``Observation`` would avoid the second job, but in Spark 4.1 it makes the session unserializable,
    which breaks scoring for any MLlib model with a training summary.
    """
    table = materialize(rows)
    return (
        table,
        table.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .collect()[0]
        .asDict(),
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint.

    Unlike :func:`materialize`, this preserves partitions and the row order within them.
    """
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist it on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def stored(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the backing files on exit."""
    table = materialize(rows, **options)
    try:
        yield table
    finally:
        release(table)


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_root(spark), label)
    _scope.get([]).append(folder)
    return folder
