"""File operations for Hadoop-compatible filesystems that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


class TemporaryFolder:
    """A uniquely named temporary directory under ``parent``. An instance can only delete the directory it created."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._filesystem, self._location = _resolve_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def list_folders_with_marker(
    spark: SparkSession, pattern: str, marker: str
) -> list[str]:
    """Return the sorted names of directories that match the glob pattern and contain the ``marker`` file."""
    fs, marker_glob = _resolve_path(spark, f"{pattern}/{marker}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(marker_glob) or []
    )
