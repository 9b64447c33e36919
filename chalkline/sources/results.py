"""Write results for users and downstream tools as CSV, JSON or Parquet under one output directory."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from chalkline.sources.filesystem import create_marker, exists

# Escape quotes by doubling them and preserve surrounding whitespace, as spreadsheets and CSV libraries expect.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as per-model metrics, without a Python worker."""
    parsed = from_json(
        lit(json.dumps(list(rows))),
        ArrayType(StructType.fromDDL(schema)),
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


@dataclass(frozen=True)
class ResultFolder:
    """Writes each result in parallel to its own subdirectory. Table writers return a DataFrame backed by the output.

    A rerun overwrites the previous result with the same name. A hidden marker next to each subdirectory records
    that this library wrote it. An existing path without a marker raises an error and is left untouched.
    """

    folder: str

    def path(self, name: str) -> str:
        """Return the output path for a result."""
        if not name.isidentifier():
            raise ValueError(f"A result's name is a plain word, not a path: {name!r}")
        return f"{self.folder}/{name}"

    def claim(self, spark: SparkSession, name: str) -> str:
        """Reserve and return the output path, which must be unused or contain a previous result."""
        path = self.path(name)
        marker_path = f"{self.folder}/.{name}.result"
        if not exists(spark, marker_path):
            if exists(spark, path):
                raise FileExistsError(
                    f"{path} exists and is not an earlier result, so it is not replaced."
                )
            create_marker(spark, marker_path)
        return path

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV with a header, preserving embedded commas, quotes and line breaks."""
        df.write.mode("overwrite").options(**CSV_DIALECT).csv(
            self.claim(df.sparkSession, name)
        )
        return (
            df.sparkSession.read.schema(df.schema)
            .options(**CSV_DIALECT, multiLine=True)
            .csv(self.path(name))
        )

    def json(self, name: str, df: DataFrame) -> DataFrame:
        """Write JSON Lines, including null fields."""
        df.write.mode("overwrite").json(
            self.claim(df.sparkSession, name), ignoreNullFields=False
        )
        return df.sparkSession.read.schema(df.schema).json(self.path(name))

    def parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Write Parquet. Use this for results whose size scales with the input logs."""
        df.write.mode("overwrite").parquet(self.claim(df.sparkSession, name))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))

    def document(self, spark: SparkSession, name: str, content: dict) -> None:
        """Write a small dict of settings or fitted parameters as a single JSON object."""
        json_df = spark.range(1, numPartitions=1).select(lit(json.dumps(content)))
        json_df.write.mode("overwrite").text(self.claim(spark, name))

    def read_document(self, spark: SparkSession, name: str) -> dict:
        """Read a JSON object written by :meth:`document`."""
        return json.loads(spark.read.text(self.path(name)).first()[0])
