"""Incremental Parquet tables with exactly-once batch writes.

Each batch is written to its own directory and committed by adding a marker file next to its data.
Partial writes are therefore invisible to readers, retrying a committed batch is a no-op, and existing
files are never modified or deleted. Each table assumes a single writer at a time.

Two optimisations keep per-batch cost from growing with the table. Tiered compaction limits the directories a reader
opens: every eighth batch also compacts the last eight into one directory under ``merged``, every 64th the last 64,
and so on. Files are also sorted by the lookup key so that Parquet can skip pages with no matching keys.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import IntegerType, StructField, StructType

from chalkline.sources.filesystem import create_marker, list_folders_with_marker
from chalkline.sources.schemas import require_columns
from chalkline.stores import sorted_files

VERSION = "version"
INITIAL_BATCH = "initial"

_COMMIT_MARKER = "_COMMITTED"
_FAN_IN = 8

_logger = logging.getLogger(__name__)


class BatchLog:
    """An append-only table that supports efficient lookups on the optional ``sorted_by`` column."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = _to_struct_type(schema)
        self.sorted_by = sorted_by
        self._known: list[str] = []

    def batches(self, batch_id: str | int | None = None) -> list[str]:
        """List committed batches as ``<version>.<batch id>.<attempt>``, oldest first, optionally filtered by ID."""
        # Committed batches are immutable, so cache the listing and only check for newer versions.
        names = self._known or list_folders_with_marker(
            self.spark, f"{self.folder}/*", _COMMIT_MARKER
        )
        while new_names := list_folders_with_marker(
            self.spark, f"{self.folder}/{len(names):010d}.*", _COMMIT_MARKER
        ):
            names = names + new_names
        self._known = names
        return [
            name
            for name in names
            if batch_id is None or name.split(".")[1] == str(batch_id)
        ]

    def version(self) -> int:
        """Return the 0-based version of the latest batch, or -1 if the table has no batches."""
        return len(self.batches()) - 1

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self.batches())

    def skips(self, batch_id: str | int) -> bool:
        """Return whether the batch is already committed. If so, log a warning in case new data reused its ID."""
        if is_committed := bool(self.batches(batch_id)):
            _logger.warning(
                "Batch %s is in %s already and is skipped.", batch_id, self.folder
            )
        return is_committed

    def append(self, batch_id: str | int, rows: DataFrame) -> bool:
        """Commit the rows as one batch. Return True if written, or False if the batch ID is already committed."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", str(batch_id)):
            raise ValueError(
                f"A batch id holds only letters, digits, '_' and '-': {batch_id!r}"
            )
        if self.skips(batch_id):
            return False
        version = self.version() + 1
        batch_name = f"{version:010d}.{batch_id}.{uuid.uuid4().hex}"
        self._write(self._conformed(rows), f"{self.folder}/{batch_name}")
        if _compaction_span(version) > 1:
            paths = [
                *self._live_paths(since=version - _compaction_span(version) + 1),
                f"{self.folder}/{batch_name}",
            ]
            self._write(
                self._merged(self._scan(paths)), f"{self.folder}/merged/{batch_name}"
            )
        create_marker(self.spark, f"{self.folder}/{batch_name}/{_COMMIT_MARKER}")
        return True

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined to ``matching``, a cheap-to-compute DataFrame with ``sorted_by``."""
        return self._scan(self._live_paths(), matching)

    def read_batch(self, batch_id: str | int) -> DataFrame:
        """Read a single batch."""
        return self._scan([f"{self.folder}/{name}" for name in self.batches(batch_id)])

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Conform the rows to the table schema. Missing columns raise an error instead of being filled with null."""
        require_columns(rows.columns, self.schema.names, f"A batch for {self.folder}")
        return rows.to(self.schema)

    def _live_paths(self, since: int = 0) -> list[str]:
        """Return the minimal list of directories covering versions from ``since`` onwards, oldest first."""
        names, paths = self.batches(), []
        version = len(names) - 1
        while version >= since:
            paths.append(
                f"{self.folder}/{'merged/' if _compaction_span(version) > 1 else ''}{names[version]}"
            )
            version -= _compaction_span(version)
        return paths[::-1]

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.sorted_by:
            sorted_files.write(rows, self.sorted_by, path)
        else:
            rows.write.parquet(path)

    def _scan(self, paths: list[str], matching: DataFrame | None = None) -> DataFrame:
        if matching is None or not paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return sorted_files.read_matching(paths, self.schema, self.sorted_by, matching)


class KeyedTable(BatchLog):
    """A merge-on-read table with one row per key, sorted by the first key column. Upserts write only changed rows.

    Each row stores the ``version`` of the batch that wrote it, and reads return the latest row for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(
            spark,
            folder,
            StructType([*_to_struct_type(schema), StructField(VERSION, IntegerType())]),
            keys[0],
        )
        self.keys = list(keys)

    def upsert(self, batch_id: str | int, rows: DataFrame) -> bool:
        """Upsert rows, which must be unique by key. Return True if written, or False if already committed."""
        return self.append(batch_id, rows.withColumn(VERSION, lit(self.version() + 1)))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read current rows, optionally filtered by ``matching``, a cheap-to-compute DataFrame with the first key."""
        paths = self._live_paths()
        if len(paths) <= 1:
            return self._scan(paths, matching)
        if matching is not None:
            return self._merged(self._scan(paths, matching))
        # When few keys have changed, Spark broadcasts them and avoids shuffling the base batch.
        base_df = self._scan(paths[:1])
        changes_df = self._merged(self._scan(paths[1:]))
        return (
            base_df.join(changes_df, self.keys, "left_anti")
            .unionByName(changes_df)
            .select(*base_df.columns)
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.keys).orderBy(desc(VERSION))
        return (
            rows.withColumn("_age", row_number().over(version_window))
            .where(col("_age") == 1)
            .drop("_age")
        )


def _compaction_span(version: int) -> int:
    """Return the number of batches compacted at a version. The first batch, often a backfill, is never rewritten."""
    return (
        _FAN_IN * _compaction_span(version // _FAN_IN)
        if version and version % _FAN_IN == 0
        else 1
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
