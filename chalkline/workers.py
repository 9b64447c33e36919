"""Configure a Spark session to run the library's code in Python workers."""

from __future__ import annotations

import gc
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_REUSED_BYTES = 16 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to executors and cap Arrow batches at 8 MB unless a limit is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _distribute_library(spark.sparkContext)


@cache
def settle_worker() -> None:
    """Tune garbage collection and memory allocation for many short tasks, once per Python worker.

    A full garbage collection follows every task, and freezing lets it skip the imported modules. Allocating and
    freeing one large buffer makes the allocator reuse memory for smaller arrays instead of mapping new pages.
    """
    gc.collect()
    gc.freeze()
    bytes(_REUSED_BYTES)


@cache
def _distribute_library(context: SparkContext) -> None:
    """Zip the library's source and send it to the executors once, so it does not need to be installed there."""
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        archive_id = uuid.uuid4().hex
        archive_path = Path(
            SparkFiles.getRootDirectory(),
            f"_{archive_id}",
            f"{package_dir.name}_{archive_id}.zip",
        )
        archive_path.parent.mkdir()
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for source_path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(source_path.relative_to(package_dir.parent)),
                    source_path.read_bytes(),
                )
        context.addPyFile(archive_path.as_uri())
