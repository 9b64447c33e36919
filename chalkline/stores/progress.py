"""Persisted mastery, seen questions and next-question recommendations, updated for the students in each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.concurrency import run_concurrently
from chalkline.operators.mastery import weakest_skill
from chalkline.operators.recommend import RankedBank, recommend_next
from chalkline.scratch import materialize
from chalkline.stores.batches import VERSION, BatchLog, KeyedTable
from chalkline.stores.mastery import MasteryTable

_SEEN_KEY_COLUMNS = ["student_id", "question_id"]
_STANDING_SCHEMA = (
    "student_id string, attempts bigint, weakest_skill string, weakest_mastery double, tier int, question_id string, "
    "skill_id string, random_question_id string"
)


class StudentProgress:
    """Manages three tables in one directory. The final write commits the batch, so interrupted updates can resume."""

    def __init__(self, spark: SparkSession, folder: str, bank_df: DataFrame):
        self.mastery = MasteryTable(spark, f"{folder}/mastery")
        self._bank = RankedBank.of(bank_df)
        self._seen = BatchLog(
            spark,
            f"{folder}/seen",
            "student_id string, question_id string",
            "student_id",
        )
        self._standing = KeyedTable(
            spark, f"{folder}/next_question", _STANDING_SCHEMA, ["student_id"]
        )

    def exists(self) -> bool:
        """Return whether any batch has been fully committed."""
        return self._standing.exists()

    def update(
        self,
        batch_id: str | int,
        attempts_df: DataFrame,
        roster: DataFrame,
        series: int = 0,
    ) -> None:
        """Apply a batch of attempts idempotently and refresh recommendations for the students in ``roster``.

        ``roster`` must include every student in ``attempts_df``. Both DataFrames are evaluated multiple times.
        See :meth:`MasteryTable.add_attempts` for ``series``.
        """
        if self._standing.skips(batch_id):
            return
        students_df = roster.select("student_id")

        def update_mastery() -> DataFrame:
            self.mastery.add_attempts(batch_id, attempts_df, series)
            return materialize(
                self.mastery.read(students_df).select(
                    "student_id", "skill_id", "attempts", "mastery"
                )
            )

        def update_seen() -> DataFrame:
            existing_df = self._seen.read(matching=students_df)
            incoming_df = attempts_df.select(*_SEEN_KEY_COLUMNS)
            self._seen.append(
                batch_id,
                incoming_df.distinct().join(
                    existing_df, _SEEN_KEY_COLUMNS, "left_anti"
                ),
            )
            return existing_df.unionByName(incoming_df)

        mastery_df, seen_df = run_concurrently(
            attempts_df.sparkSession, [update_mastery, update_seen]
        )
        totals_df = mastery_df.groupBy("student_id").agg(
            F.sum("attempts").alias("attempts"), *weakest_skill()
        )
        recommendations_df = recommend_next(
            mastery_df, seen_df, self._bank, students_df
        )
        self._standing.upsert(
            batch_id,
            recommendations_df.join(totals_df, "student_id", "left").fillna(
                {"attempts": 0}
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per student with their attempt count, weakest skill and next question."""
        return self._standing.read().drop(VERSION)
