"""Read a directory of Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chalkline.sources import schemas
from chalkline.sources.filesystem import exists

TABLE_SCHEMAS = {
    "answers": schemas.ANSWERS,
    "test_answers": schemas.TEST_ANSWERS,
    "answer_meta": schemas.ANSWER_META,
    "question_meta": schemas.QUESTION_META,
    "subject_meta": schemas.SUBJECT_META,
    "student_meta": schemas.STUDENT_META,
    "question_bank": schemas.QUESTION_BANK,
    "interactions": schemas.INTERACTIONS,
    "submissions": schemas.SUBMISSIONS,
    "practice_actions": schemas.PRACTICE_ACTIONS,
    "interaction_files": schemas.INTERACTION_FILES,
}


@dataclass(frozen=True)
class TableReader:
    """Reads tables from a directory using their declared schemas: ``TableReader(spark, folder)["answers"]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def checked(self, name: str, required: Sequence[str]) -> DataFrame:
        """Validate required columns, then read the table. An explicit schema would read missing columns as null."""
        schemas.require_columns(
            self.spark.read.parquet(self.path(name)).columns, required, self.path(name)
        )
        return self[name]
