"""Aggregate quiz answers by teaching group and by self-reported student confidence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    min_by,
    struct,
    when,
)

from chalkline.operators.answers import accuracy, aggregate_answer_totals
from chalkline.operators.distribution import group_medians
from chalkline.operators.lookup import lookup

CONFIDENCE_THRESHOLD = 75


def build_gradebook(answers: DataFrame, answer_meta: DataFrame) -> DataFrame:
    """Compute ``attempts``, ``correct``, ``score`` and ``expected_correct`` per teaching group, quiz and student.

    ``expected_correct`` sums each answered question's accuracy over the whole log. Each answer is assigned to
    the group and quiz of its earliest metadata row. Answers without metadata are dropped.
    """
    question_accuracy = aggregate_answer_totals(answers, "question_id").select(
        "question_id", accuracy().alias("ease")
    )
    enriched_answers = lookup(
        answers, question_accuracy, "question_id", "inner", spread_by="answer_id"
    )
    return (
        enriched_answers.join(
            _get_earliest_metadata(answer_meta, "group_id", "quiz_id"), "answer_id"
        )
        .groupBy("group_id", "quiz_id", "user_id")
        .agg(
            count("*").alias("attempts"),
            F.sum("is_correct").alias("correct"),
            avg("is_correct").alias("score"),
            F.sum("ease").alias("expected_correct"),
        )
    )


def group_results(gradebook: DataFrame) -> DataFrame:
    """Compare each group's actual and expected accuracy, given a materialized :func:`build_gradebook` result."""
    attempts = F.sum("attempts")
    totals = gradebook.groupBy("group_id").agg(
        count_distinct("user_id").alias("students"),
        count_distinct("quiz_id").alias("quizzes"),
        attempts.alias("attempts"),
        (F.sum("correct") / attempts).alias("accuracy"),
        (F.sum("expected_correct") / attempts).alias("expected_accuracy"),
    )
    return totals.join(
        group_medians(gradebook, "group_id", "score"), "group_id"
    ).select(
        "group_id",
        "students",
        "quizzes",
        "attempts",
        "accuracy",
        "median_score",
        "expected_accuracy",
    )


def confident_errors(
    answers: DataFrame,
    answer_meta: DataFrame,
    min_confidence: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Compare reported confidence with results per question, to distinguish misconceptions from guesses.

    Each answer uses its earliest recorded confidence between 0 and 100, and is dropped if it has none.
    ``confident_option`` is the most frequent option among high-confidence errors; ties go to the lowest option.
    """
    confidence = col("confidence")
    is_correct = col("is_correct") == 1
    rated_answers = answers.join(
        _get_earliest_metadata(
            answer_meta.where(confidence.between(0, 100)), "confidence"
        ),
        "answer_id",
    )
    option_totals = rated_answers.groupBy(
        "question_id", "is_correct", "answer_value"
    ).agg(
        count("*").alias("n"),
        F.sum(confidence).alias("confidence"),
        count_if(~is_correct & (confidence >= min_confidence)).alias("errors"),
    )

    def mean_confidence(condition: Column) -> Column:
        return F.sum(when(condition, confidence)) / F.sum(when(condition, col("n")))

    option_sort_key = when(col("errors") > 0, struct(-col("errors"), "answer_value"))
    return option_totals.groupBy("question_id").agg(
        F.sum("n").alias("rated_answers"),
        (F.sum(col("n") * col("is_correct")) / F.sum("n")).alias("accuracy"),
        mean_confidence(is_correct).alias("confidence_when_right"),
        mean_confidence(~is_correct).alias("confidence_when_wrong"),
        F.sum("errors").alias("confident_errors"),
        min_by("answer_value", option_sort_key).cast("int").alias("confident_option"),
    )


def _get_earliest_metadata(answer_meta: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each answer's first metadata row, ordered by date (nulls last), then by ``columns``."""
    earliest = F.min(struct(isnull("date_answered"), "date_answered", *columns)).alias(
        "first"
    )
    per_answer = (
        answer_meta.dropna(subset="answer_id").groupBy("answer_id").agg(earliest)
    )
    return per_answer.select("answer_id", *(f"first.{column}" for column in columns))
