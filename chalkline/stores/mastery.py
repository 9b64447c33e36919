"""The persisted mastery table, updated incrementally without rereading historical attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from chalkline.operators.mastery import (
    PAIR,
    STATE_SCHEMA,
    mastery_from_state,
    mastery_state,
    merged_state,
)
from chalkline.stores.batches import VERSION, KeyedTable

_SCORES_SCHEMA = "accuracy double, recent_accuracy double, avg_hint_used double, mastery double, status string"
_STATE_ONLY_COLUMNS = ("correct", "hints", "recent")


class MasteryTable:
    """Stores one row per student and skill, with scores and the compact aggregation state they are derived from."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark, folder, f"{STATE_SCHEMA}, {_SCORES_SCHEMA}, change_type string", PAIR
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._table.exists()

    def add_attempts(
        self, batch_id: str | int, attempts_df: DataFrame, series: int | None = 0
    ) -> None:
        """Merge a batch idempotently, upserting only affected student-skill pairs. Attempts may arrive out of order.

        Timestamp ties are broken by ``series``, which identifies the sequence ``seq`` belongs to, then by ``seq``.
        If ``series`` is None, the batch forms its own series and sorts after all earlier batches on ties.
        """
        if self._table.skips(batch_id):
            return
        version = self._table.version() + 1
        state_df = mastery_state(
            attempts_df, batch=version if series is None else series
        )
        if version == 0:
            state_df = state_df.withColumn("change_type", lit("inserted"))
        else:
            change_type = when(count(VERSION) > 0, "updated").otherwise("inserted")
            state_df = (
                self._table.read(matching=attempts_df.select(*PAIR))
                .unionByName(state_df, allowMissingColumns=True)
                .groupBy(*PAIR)
                .agg(*merged_state(), change_type.alias("change_type"))
            )
        self._table.upsert(
            batch_id, mastery_from_state(state_df, *_STATE_ONLY_COLUMNS, "change_type")
        )

    def read(self, students_df: DataFrame | None = None) -> DataFrame:
        """Read current scores, optionally filtered by student. ``change_type`` reflects the latest batch."""
        is_latest_batch = col(VERSION) == self._table.version()
        return (
            self._table.read(
                matching=(
                    None if students_df is None else students_df.select("student_id")
                )
            )
            .withColumn(
                "change_type",
                when(is_latest_batch, col("change_type")).otherwise("kept"),
            )
            .drop(*_STATE_ONLY_COLUMNS, VERSION)
        )
