"""Persisted training statistics, updated incrementally from newly labelled answers without rereading the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chalkline.operators.answers import sum_totals
from chalkline.operators.priors import TRAIN_STATS_SCHEMA, train_stats
from chalkline.scratch import materialize
from chalkline.stores.batches import VERSION, KeyedTable

_KEY_COLUMNS = ["key_id", "key_type"]


class TrainStatsTable:
    """Stores attempt and correct-answer counts per student, question and leaf subject, plus global totals."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark, folder, f"{TRAIN_STATS_SCHEMA}, added_attempts bigint", _KEY_COLUMNS
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._table.exists()

    def add_answers(
        self, batch_id: str | int, answers_df: DataFrame, question_meta_df: DataFrame
    ) -> None:
        """Add a batch of labelled answers to the totals idempotently, upserting only the affected keys."""
        if self._table.skips(batch_id):
            return
        totals_df = train_stats(answers_df, question_meta_df).withColumn(
            "added_attempts", col("attempts")
        )
        if self._table.exists():
            batch_totals_df = materialize(totals_df)
            totals_df = (
                self._table.read(matching=batch_totals_df.select(*_KEY_COLUMNS))
                .drop("added_attempts")
                .unionByName(batch_totals_df, allowMissingColumns=True)
                .groupBy(*_KEY_COLUMNS)
                .agg(*sum_totals(), F.sum("added_attempts").alias("added_attempts"))
            )
        self._table.upsert(batch_id, totals_df)

    def read(self) -> DataFrame:
        """Read the current totals. ``added_attempts`` counts the attempts added by the latest batch."""
        added_attempts = when(
            col(VERSION) == self._table.version(), col("added_attempts")
        ).otherwise(0)
        return (
            self._table.read()
            .withColumn("added_attempts", added_attempts)
            .drop(VERSION)
        )
