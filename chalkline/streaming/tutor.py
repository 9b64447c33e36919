"""Streaming jobs for the tutor: grading, mastery, next questions, hint levels and the end-to-end tutoring loop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from chalkline.concurrency import run_concurrently
from chalkline.functions.numeric import null_to_zero
from chalkline.functions.text import is_blank
from chalkline.generators import TextGenerator
from chalkline.operators.feedback import tutor_turns
from chalkline.operators.grading import (
    ABSOLUTE_TOLERANCE,
    UNKNOWN_QUESTION,
    to_attempts,
    grade,
)
from chalkline.operators.lookup import lookup
from chalkline.operators.sessions import classify_actions
from chalkline.scratch import materialize, scratch_scope
from chalkline.sources import schemas
from chalkline.stores.attempts import AttemptLog
from chalkline.stores.batches import INITIAL_BATCH, BatchLog, KeyedTable
from chalkline.stores.mastery import MasteryTable
from chalkline.stores.progress import StudentProgress
from chalkline.streaming.base import StreamingJob, deduplicate_against_log


class GradingStream(StreamingJob):
    """Grades incoming submissions and logs each exactly once, no matter how late a duplicate arrives.

    Blank submissions are dropped, and submissions for unknown questions are quarantined.
    """

    input_schema = schemas.SUBMISSIONS

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        bank_df: DataFrame,
        tolerance: float = ABSOLUTE_TOLERANCE,
    ):
        super().__init__(spark, base_dir)
        self._bank, self._tolerance = bank_df, tolerance
        schema = f"{schemas.SUBMISSIONS.toDDL()}, grading string, skill_id string, correct int"
        self._graded = BatchLog(spark, f"{base_dir}/graded", schema, "submission_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(~is_blank(col("student_answer")))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_against_log(batch_df, self._graded)
        self._graded.append(
            batch_id,
            grade(new_df, self._bank, "submission_id", tolerance=self._tolerance),
        )

    def result(self) -> DataFrame:
        return to_attempts(self._graded.read())

    def set_aside(self) -> DataFrame:
        """Return the submissions quarantined for referencing an unknown question."""
        return (
            self._graded.read()
            .where(col("grading") == UNKNOWN_QUESTION)
            .select(*schemas.SUBMISSIONS.names)
        )


class MasteryStream(StreamingJob):
    """Updates mastery incrementally, with fixed-size state per student and skill. Arrival order does not matter."""

    input_schema = schemas.INTERACTIONS

    def __init__(self, spark: SparkSession, base_dir: str, min_attempts: int = 1):
        super().__init__(spark, base_dir)
        self._mastery = MasteryTable(spark, f"{base_dir}/mastery")
        self._min_attempts = min_attempts

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("question_id", "student_answer")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._mastery.add_attempts(batch_id, batch_df)

    def result(self) -> DataFrame:
        return (
            self._mastery.read()
            .where(col("attempts") >= self._min_attempts)
            .drop("change_type")
        )


class NextQuestionStream(StreamingJob):
    """Recomputes the next question for each student in a batch from their stored mastery and question history."""

    input_schema = schemas.INTERACTIONS

    def __init__(self, spark: SparkSession, base_dir: str, bank_df: DataFrame):
        super().__init__(spark, base_dir)
        self._progress = StudentProgress(spark, base_dir, bank_df)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("student_answer")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._progress.update(batch_id, batch_df, roster=batch_df)

    def result(self) -> DataFrame:
        return self._progress.read().drop("weakest_skill", "weakest_mastery")


class TutorLoopStream(StreamingJob):
    """Responds to each incoming submission, logs it, updates mastery and selects the student's next question.

    Responses are written first, and the other tables are updated from the stored responses. An interrupted
    batch therefore replays with the same grades and does not call the generator again for stored responses.
    """

    input_schema = schemas.SUBMISSIONS
    _RESPONSE = (
        "skill_id string, correct int, misconception_label string, confidence double, feedback string, "
        "used_llm boolean, model string"
    )

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        bank_df: DataFrame,
        tolerance: float = ABSOLUTE_TOLERANCE,
        history: DataFrame | None = None,
        generator: TextGenerator | None = None,
    ):
        """Bootstrap from the attempts in ``history``, which are ignored if ``base_dir`` already holds state."""
        super().__init__(spark, base_dir)
        self._bank = bank_df
        self._tolerance = tolerance
        self._generator = generator
        schema = f"{schemas.SUBMISSIONS.toDDL()}, {self._RESPONSE}"
        self.responses = BatchLog(
            spark, f"{base_dir}/responses", schema, "submission_id"
        )
        self.log = AttemptLog(spark, f"{base_dir}/attempts")
        self.progress = StudentProgress(spark, base_dir, bank_df)
        if history is not None and not (
            self.progress.exists() or self.responses.exists()
        ):
            with scratch_scope():
                self.log.append(INITIAL_BATCH, history)
                self.progress.update(
                    INITIAL_BATCH, self.log.read(), roster=self.log.read()
                )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.responses.skips(batch_id):
            new_df = deduplicate_against_log(batch_df, self.responses)
            keep_cols = ("skill_id", "student_answer", "submitted_at")
            turns_df = tutor_turns(
                new_df,
                self._bank,
                self._generator,
                tolerance=self._tolerance,
                keep=keep_cols,
            )
            self.responses.append(batch_id, turns_df)
        attempts_df = to_attempts(self.responses.read_batch(batch_id))
        # Break timestamp ties by submission id, not log sequence number, so results do not depend on batch boundaries.
        sequenced_df = attempts_df.withColumnRenamed("submission_id", "seq")
        updates = [
            lambda: self.log.append_in_order(
                batch_id, attempts_df, [unix_micros("attempted_at"), "submission_id"]
            ),
            lambda: self.progress.update(
                batch_id, sequenced_df, roster=batch_df, series=1
            ),
        ]
        run_concurrently(self.spark, updates)

    def result(self) -> DataFrame:
        """Return one row per student with response and attempt counts, latest misconception and next question."""
        incorrect_sort_key = when(
            col("correct") == 0, struct("submitted_at", "submission_id")
        )
        agg_exprs = [
            count("*").alias("turns"),
            count("correct").alias("new_attempts"),
            max_by("misconception_label", incorrect_sort_key).alias(
                "last_misconception"
            ),
        ]
        response_stats_df = self.responses.read().groupBy("student_id").agg(*agg_exprs)
        students_df = self.progress.read().join(response_stats_df, "student_id", "left")
        return students_df.select(
            "student_id",
            null_to_zero("turns").alias("turns"),
            null_to_zero("new_attempts").alias("new_attempts"),
            col("attempts").alias("total_attempts"),
            "last_misconception",
            "weakest_skill",
            "weakest_mastery",
            "tier",
            col("question_id").alias("next_question_id"),
        )


class HintLevelStream(StreamingJob):
    """Maintains the hint level of each practice session, ordering late actions by event time.

    A late reset can fall between any two hints, so a counter is not enough and the hints after a session's last
    reset are retained. They are stored as log rows because an array would grow unbounded in a long-running session.
    """

    input_schema = schemas.PRACTICE_ACTIONS
    _HINT_SCHEMA = "action_id bigint, session_id string, acted_at timestamp"
    _SESSION_SCHEMA = "session_id string, n_actions bigint, hint_level int, last_reset struct<reset_at: timestamp, reset_id: bigint>"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        bank_df: DataFrame,
        tolerance: float = ABSOLUTE_TOLERANCE,
    ):
        super().__init__(spark, base_dir)
        self._bank, self._tolerance = bank_df, tolerance
        action_schema = f"{self._HINT_SCHEMA}, is_hint boolean, is_reset boolean"
        self._actions = BatchLog(
            spark, f"{base_dir}/actions", action_schema, "action_id"
        )
        self._hints = BatchLog(
            spark, f"{base_dir}/hints", self._HINT_SCHEMA, "session_id"
        )
        self._sessions = KeyedTable(
            spark, f"{base_dir}/sessions", self._SESSION_SCHEMA, ["session_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("student_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._sessions.skips(batch_id):
            return
        new_df = deduplicate_against_log(batch_df, self._actions)
        self._actions.append(
            batch_id,
            classify_actions(new_df, self._bank, self._tolerance, drop_copies=False),
        )
        actions_df = self._actions.read_batch(batch_id)
        session_ids_df = actions_df.select("session_id")
        event_sort_key = struct(
            col("acted_at").alias("reset_at"), col("action_id").alias("reset_id")
        )
        updates_df = actions_df.select(
            "session_id",
            lit(1).alias("n_actions"),
            when(col("is_reset"), event_sort_key).alias("last_reset"),
        )
        lookups = [
            lambda: self._sessions.read(session_ids_df),
            lambda: self._hints.read(session_ids_df),
        ]
        stored_sessions_df, stored_hints_df = run_concurrently(self.spark, lookups)
        sessions_df = materialize(
            stored_sessions_df.unionByName(updates_df, allowMissingColumns=True)
            .groupBy("session_id")
            .agg(
                F.sum("n_actions").alias("n_actions"),
                F.max("last_reset").alias("last_reset"),
            )
        )

        def filter_active_hints(hints_df: DataFrame) -> DataFrame:
            resets_df = sessions_df.select("session_id", "last_reset.*")
            joined_df = lookup(
                hints_df,
                resets_df,
                "session_id",
                "inner",
                spread_by="action_id",
                stored=True,
            )
            return joined_df.where(
                isnull("reset_id") | (event_sort_key > struct("reset_at", "reset_id"))
            )

        if self._hints.append(
            batch_id, filter_active_hints(actions_df.where("is_hint"))
        ):
            stored_hints_df = stored_hints_df.unionByName(
                self._hints.read_batch(batch_id)
            )
        hint_counts_df = (
            filter_active_hints(stored_hints_df).groupBy("session_id").count()
        )
        level = (null_to_zero("count") + 1).cast("int")
        self._sessions.upsert(
            batch_id,
            sessions_df.join(hint_counts_df, "session_id", "left").withColumn(
                "hint_level", level
            ),
        )

    def result(self) -> DataFrame:
        return self._sessions.read().select("session_id", "n_actions", "hint_level")
