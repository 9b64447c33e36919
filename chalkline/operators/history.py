"""Compute attempt sequences and prior-attempt features from the tutor's log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    unix_micros,
)

from chalkline.functions.numeric import null_to_zero, safe_divide
from chalkline.operators.ordered import Sample, build_ordered_groups

HISTORY_FEATURES = (
    "prior_attempts",
    "student_prior_accuracy",
    "skill_prior_accuracy",
    "question_prior_accuracy",
    "hint_used_prev",
)
DEFAULT_ACCURACY = 0.5

_MAX_TIMESTAMP_MICROS = 2**63 - 1


def attempt_time() -> Column:
    """Return ``attempted_at`` in microseconds, mapping nulls to the maximum value so they sort last."""
    return coalesce(unix_micros("attempted_at"), lit(_MAX_TIMESTAMP_MICROS))


def time_order() -> list[Column]:
    """Return the sort keys for attempts: timestamp, then log sequence number."""
    return [attempt_time(), col("seq")]


def attempt_trend(interactions: DataFrame) -> DataFrame:
    """Number each student's attempts from 1 in time order, across skills."""
    numbered_attempts = (
        build_ordered_groups(interactions, ["student_id"], time_order())
        .numbered("attempt_number")
        .rows()
    )
    return numbered_attempts.select(
        "seq", "student_id", "skill_id", "attempt_number", "correct"
    )


def learning_curves(interactions: DataFrame) -> DataFrame:
    """Compute accuracy and hint usage per skill, bucketed by the student's attempt number for that skill.

    Buckets double in width: 1, 2 to 3, 4 to 7 and so on.
    """
    numbered_attempts = (
        build_ordered_groups(interactions, ["student_id", "skill_id"], time_order())
        .numbered("try_no")
        .rows()
    )
    bucket_start = F.pow(2.0, length(F.bin("try_no")) - 1).cast("bigint")
    return numbered_attempts.groupBy(
        "skill_id",
        bucket_start.alias("first_try"),
        (2 * bucket_start - 1).alias("last_try"),
    ).agg(
        count_if(col("try_no") == bucket_start).alias("students"),
        count("*").alias("attempts"),
        avg("correct").alias("accuracy"),
        avg("hint_used").alias("avg_hint_used"),
    )


def history_features(interactions: DataFrame, by_time: bool = False) -> DataFrame:
    """Compute the prior accuracy of each attempt's student, skill and question.

    By default the log is ordered by student and then time, so skill and question accuracy include all attempts
    by students who sort earlier, even future attempts. Set ``by_time`` to order chronologically and avoid this
    temporal leakage. Accuracy defaults to 0.5 when there are no prior attempts.
    """
    cross_student_order = (
        time_order() if by_time else [col("student_id"), *time_order()]
    )
    count_exprs = {"earlier": lit(1), "earlier_correct": col("correct")}
    prior_accuracy = safe_divide(
        col("earlier_correct"), col("earlier"), DEFAULT_ACCURACY
    )
    sample = Sample.of(
        interactions.select(
            "seq", "student_id", "skill_id", "question_id", "attempted_at"
        )
    ).stored()
    features = (
        build_ordered_groups(interactions, ["student_id"], time_order(), sample=sample)
        .totals_before(**count_exprs)
        .previous(col("hint_used"), ["hint_used_prev"])
        .rows()
        .withColumns(
            {
                "prior_attempts": col("earlier"),
                "student_prior_accuracy": prior_accuracy,
                "hint_used_prev": null_to_zero("hint_used_prev").cast("double"),
            }
        )
    )
    for entity in ("skill", "question"):
        groups = build_ordered_groups(
            features,
            [f"{entity}_id"],
            cross_student_order,
            source=interactions,
            sample=sample,
        )
        features = (
            groups.totals_before(**count_exprs)
            .rows()
            .withColumn(f"{entity}_prior_accuracy", prior_accuracy)
        )
    return features.select(
        "seq", "student_id", "question_id", "skill_id", "correct", *HISTORY_FEATURES
    )
