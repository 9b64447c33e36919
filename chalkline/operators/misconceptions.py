"""Identify the most likely misconception behind an incorrect answer to a question.

The rules depend only on the question, so they are evaluated once per question bank row rather than per answer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    lower,
    regexp_count,
    struct,
    when,
)

from chalkline.functions.text import NUMBER_PATTERN, null_to_empty
from chalkline.operators.grading import deduplicate_questions
from chalkline.operators.history import time_order
from chalkline.operators.lookup import lookup
from chalkline.operators.ordered import build_ordered_groups

DIAGNOSIS_COLUMNS = ("misconception_label", "confidence", "explanation")


@dataclass(frozen=True)
class MisconceptionRule:
    """A misconception and the predicate that detects it from the lowercased question text and skill id."""

    label: str
    confidence: float
    explanation: str
    applies: Callable[[Column, Column], Column]


# Misconception labels with their confidence scores and keywords, in order of precedence.
RULES = (
    MisconceptionRule(
        "possible_denominator_error",
        0.75,
        "The total was probably divided by a count other than the number of values.",
        lambda text, skill: (text.contains("mean") | text.contains("average"))
        & (regexp_count(text, lit(NUMBER_PATTERN)) >= 2),
    ),
    MisconceptionRule(
        "possible_fraction_operation_error",
        0.65,
        "The tops and bottoms of the fractions were probably combined by a rule that does not hold.",
        lambda text, skill: skill.contains("fraction") | text.contains("/"),
    ),
    MisconceptionRule(
        "possible_inverse_operation_error",
        0.60,
        "A step was probably undone with the wrong operation, or on one side of the equation only.",
        lambda text, skill: skill.contains("equation") | text.contains("solve for x"),
    ),
    MisconceptionRule(
        "possible_probability_reasoning_error",
        0.60,
        "The wanted outcomes were probably not set against all the outcomes that can happen.",
        lambda text, skill: skill.contains("probability")
        | text.contains("probability"),
    ),
    MisconceptionRule(
        "unknown_misconception",
        0.30,
        "The question points to no particular slip, so a hint about the underlying idea fits best.",
        lambda text, skill: lit(True),
    ),
)


def with_misconceptions(
    bank: DataFrame, rules: Sequence[MisconceptionRule] = RULES
) -> DataFrame:
    """Add the label, confidence and explanation of the first matching rule to each question bank row."""
    text, skill = col("_text"), col("_skill")
    diagnoses = [
        when(
            rule.applies(text, skill),
            struct(
                lit(rule.label).alias("misconception_label"),
                lit(rule.confidence).alias("confidence"),
                lit(rule.explanation).alias("explanation"),
            ),
        )
        for rule in rules
    ]
    return (
        bank.withColumns(
            {
                "_text": lower(null_to_empty(col("question_text"))),
                "_skill": lower("skill_id"),
            }
        )
        .withColumn("_diagnosis", coalesce(*diagnoses))
        .select(*bank.columns, "_diagnosis.*")
    )


def tag_misconceptions(
    bank: DataFrame, rules: Sequence[MisconceptionRule] = RULES
) -> DataFrame:
    """Return the diagnosis for every question bank row, including rows with duplicate question ids."""
    return with_misconceptions(bank, rules).select(
        "bank_pos", "question_id", *DIAGNOSIS_COLUMNS
    )


def misconception_profile(interactions: DataFrame, bank: DataFrame) -> DataFrame:
    """Aggregate incorrect attempts at bank questions by student and misconception: counts, hint usage and share."""
    labels = with_misconceptions(deduplicate_questions(bank)).select(
        "question_id", "misconception_label"
    )
    # Each window partition has one row per label, regardless of the student's attempt count.
    total_wrong_attempts = F.sum("wrong_attempts").over(
        Window.partitionBy("student_id")
    )
    return (
        lookup(
            interactions.where(col("correct") == 0),
            labels,
            "question_id",
            "inner",
            spread_by="seq",
        )
        .groupBy("student_id", "misconception_label")
        .agg(
            count("*").alias("wrong_attempts"),
            count_distinct("question_id").alias("n_questions"),
            avg("hint_used").alias("avg_hint_used"),
        )
        .withColumn("share_of_wrong", col("wrong_attempts") / total_wrong_attempts)
    )


def retry_outcomes(
    interactions: DataFrame, bank: DataFrame, max_hint_level: int = 4
) -> DataFrame:
    """Aggregate retry outcomes of incorrect attempts at bank questions by misconception and hint level.

    A retry is the student's next attempt at the same question, with no time limit. Hint levels are capped
    at ``max_hint_level``.
    """
    labels = with_misconceptions(deduplicate_questions(bank)).select(
        "question_id", "misconception_label"
    )
    latest_first = build_ordered_groups(
        interactions, ["student_id", "question_id"], [*map(bitwise_not, time_order())]
    )
    correct = col("correct")
    wrong_attempts = (
        latest_first.previous(correct, ["retry"])
        .maxima_before(best_later=correct)
        .rows()
        .where(correct == 0)
    )
    hint_level = least("hint_used", lit(max_hint_level - 1)) + 1
    return (
        lookup(
            wrong_attempts,
            labels,
            "question_id",
            "inner",
            spread_by="seq",
            source=interactions,
        )
        .groupBy("misconception_label", hint_level.alias("hint_level"))
        .agg(
            count("*").alias("wrong_attempts"),
            count_distinct("student_id").alias("students"),
            count("retry").alias("retried"),
            count_if(col("best_later") == 1).alias("solved_later"),
            avg("retry").alias("retry_accuracy"),
        )
    )
