"""Replay user actions from practice sessions.

A session's hint level starts at 1 and each ``hint`` increments it. It resets to 1 after ``next`` or a
correct ``submit``. Blank submissions, incorrect submissions and all other actions leave it unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros, when

from chalkline.functions.numeric import null_to_zero
from chalkline.functions.text import is_blank
from chalkline.operators.grading import ABSOLUTE_TOLERANCE, grade
from chalkline.operators.ordered import build_ordered_groups
from chalkline.scratch import materialize


def action_order() -> list[Column]:
    """Return the sort keys for a session's actions: timestamp, then action id."""
    return [unix_micros("acted_at"), col("action_id")]


def classify_actions(
    actions: DataFrame,
    bank: DataFrame,
    tolerance: float = ABSOLUTE_TOLERANCE,
    drop_copies: bool = True,
) -> DataFrame:
    """Add ``is_attempt``, ``is_hint`` and ``is_reset`` to each action, and the skill and grade to the attempts."""
    action_type = col("action_type")
    is_attempt = (action_type == "submit") & ~is_blank(col("student_answer"))
    flagged = actions.withColumn("is_attempt", is_attempt)
    graded = grade(
        flagged, bank, "action_id", tolerance=tolerance, drop_copies=drop_copies
    )
    correct = when(col("is_attempt"), col("correct"))
    return graded.select(
        *actions.columns,
        "skill_id",
        correct.alias("correct"),
        "is_attempt",
        (action_type == "hint").alias("is_hint"),
        ((action_type == "next") | correct.eqNullSafe(1)).alias("is_reset"),
    )


def replay_attempts(
    actions: DataFrame, bank: DataFrame, tolerance: float = ABSOLUTE_TOLERANCE
) -> DataFrame:
    """Return one row per distinct, non-blank submission, with its grade and the hint level at submission time."""
    events = materialize(
        classify_actions(actions, bank, tolerance).where(
            "is_attempt or is_hint or is_reset"
        )
    )
    hint_used = (col("hints") - null_to_zero("hints_at_reset")).cast("int")
    return (
        build_ordered_groups(events, ["session_id"], action_order())
        .totals_before(hints=col("is_hint").cast("int"))
        .maxima_before(hints_at_reset=when(col("is_reset"), col("hints")))
        .rows()
        .where("is_attempt")
        .withColumns({"hint_level": hint_used + 1, "hint_used": hint_used})
        .select(*actions.columns, "skill_id", "correct", "hint_level", "hint_used")
    )


def hint_levels(actions: DataFrame, bank: DataFrame) -> DataFrame:
    """Return the ids, hint level and grade of every attempt from :func:`replay_attempts`."""
    return replay_attempts(actions, bank).select(
        "action_id",
        "session_id",
        "student_id",
        "question_id",
        "hint_level",
        "hint_used",
        "correct",
    )
