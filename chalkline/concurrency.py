"""Parallelism helpers: run independent actions concurrently and repartition inputs with too few partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run actions in threads that inherit the caller's job group and scratch scope, and return results in order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def repartition_small_scan(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a scan with few partitions before expensive per-row work. Larger scans are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, id_col)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
