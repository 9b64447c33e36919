"""SparkSession builders and configuration helpers."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.chalkline.broadcastBytes"
SLICE_ROWS_KEY = "spark.chalkline.sliceRows"

_RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# On small inputs, runtime is dominated by code compilation and stages with low parallelism.
_LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "1m",
}
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("chalkline").config(
        map={**_RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(
    cores: int, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local SparkSession with one shuffle partition per core."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    return build_session(
        f"local[{cores}]", {**_LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(
    spark: SparkSession, task_bytes: int, input_bytes: int
) -> Iterator[None]:
    """Temporarily limit scan and shuffle partitions to about ``task_bytes`` for an input of ``input_bytes``."""
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        key: str(min(task_bytes, _parse_bytes(spark.conf.get(key))))
        for key in size_keys
    }
    settings["spark.sql.shuffle.partitions"] = str(
        max(get_shuffle_partitions(spark), input_bytes // task_bytes)
    )
    with changed_settings(spark, settings):
        yield


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_auto_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, at which Spark automatically broadcasts a join side."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which the library broadcasts a lookup table."""
    return _parse_bytes(spark.conf.get(BROADCAST_BYTES_KEY, "64m"))


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per slice when splitting a large ordered group."""
    return int(spark.conf.get(SLICE_ROWS_KEY, "25000"))


def _parse_bytes(text: str) -> int:
    match = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", text.strip().lower())
    if match is None:
        raise ValueError(f"Not a size in bytes: {text!r}")
    return int(match[1]) * 1024 ** _SIZE_UNITS.index(match[2])
