"""Grade typed answers against the question bank, with built-in expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    row_number,
    translate,
    when,
)

from chalkline.functions.text import first_number, is_blank, normalize
from chalkline.operators.lookup import lookup

NUMERIC = "numeric"
MULTIPLE_CHOICE = "multiple_choice"
TEXT = "text"
UNKNOWN_QUESTION = "unknown_question"

# A numeric answer is right within the larger of these two tolerances.
ABSOLUTE_TOLERANCE = 0.01
RELATIVE_TOLERANCE = 1e-9


def deduplicate_questions(bank: DataFrame) -> DataFrame:
    """One bank row per question id: the first, where an id was entered more than once."""
    bank_order = Window.partitionBy("question_id").orderBy("bank_pos")
    return (
        bank.withColumn("copy", row_number().over(bank_order))
        .where(col("copy") == 1)
        .drop("copy")
    )


def grade(
    answers: DataFrame,
    bank: DataFrame,
    row_id: str,
    bank_columns: Sequence[str] = ("skill_id",),
    tolerance: float = ABSOLUTE_TOLERANCE,
    drop_copies: bool = False,
) -> DataFrame:
    """Grade each row's ``student_answer`` against its ``question_id``; with ``drop_copies``, equal rows once.

    Adds ``grading`` (the rule used), ``student_number`` and ``key_number`` (numeric questions only),
    ``correct`` (1 or 0) and the ``bank_columns``. An unknown question leaves all but ``grading`` null.

    * Numeric: the first number on each side, within the tolerance. ``3/4`` therefore reads as 3.
    * Multiple choice: the stripped, lowercased sides are equal once every ``.`` and ``)`` is deleted.
    * Any other type: the stripped, lowercased sides are equal.
    """
    answer_type = normalize(col("answer_type"))
    rule = when(answer_type.isin(NUMERIC, MULTIPLE_CHOICE), answer_type).otherwise(TEXT)
    keys = (
        deduplicate_questions(bank)
        .withColumn("grading", rule)
        .select(
            "question_id",
            "grading",
            *bank_columns,
            _parse_numeric_answer(col("answer")).alias("key_number"),
            _normalize_text_answer(col("answer")).alias("key_text"),
        )
    )
    is_right = when(
        col("grading") == NUMERIC,
        _is_close(col("student_number"), col("key_number"), tolerance),
    ).otherwise(col("student_text") == col("key_text"))
    typed = col("student_answer")
    return (
        lookup(
            answers.distinct() if drop_copies else answers,
            keys,
            "question_id",
            spread_by=row_id,
            source=answers,
        )
        .withColumns(
            {
                "student_number": _parse_numeric_answer(typed),
                "student_text": _normalize_text_answer(typed),
            }
        )
        .withColumns(
            {
                "correct": is_right.cast("int"),
                "grading": coalesce("grading", lit(UNKNOWN_QUESTION)),
            }
        )
    )


def with_grades(
    submissions: DataFrame,
    bank: DataFrame,
    bank_columns: Sequence[str] = ("skill_id",),
    tolerance: float = ABSOLUTE_TOLERANCE,
) -> DataFrame:
    """The non-blank submissions, each once however often it was delivered, with the columns of :func:`grade`."""
    answered = submissions.where(~is_blank(col("student_answer")))
    return grade(
        answered, bank, "submission_id", bank_columns, tolerance, drop_copies=True
    )


def grade_submissions(
    submissions: DataFrame, bank: DataFrame, tolerance: float = ABSOLUTE_TOLERANCE
) -> DataFrame:
    """One grade per distinct, non-blank submission. See :func:`grade`."""
    return with_grades(submissions, bank, tolerance=tolerance).select(
        "submission_id",
        "student_id",
        "question_id",
        "grading",
        "skill_id",
        "student_number",
        "key_number",
        "correct",
    )


def explain_grades(submissions: DataFrame, bank: DataFrame) -> DataFrame:
    """For each grade, the two values that were compared and why it came out as it did, to settle appeals."""
    is_numeric = col("grading") == NUMERIC
    reason = (
        when(isnull("correct"), UNKNOWN_QUESTION)
        .when(is_numeric & isnull("key_number"), "no_number_in_key")
        .when(is_numeric & isnull("student_number"), "no_number_in_answer")
        .when(
            is_numeric,
            when(col("correct") == 1, "within_tolerance").otherwise(
                "outside_tolerance"
            ),
        )
        .otherwise(when(col("correct") == 1, "same_text").otherwise("different_text"))
    )
    return with_grades(submissions, bank, bank_columns=()).select(
        "submission_id",
        "question_id",
        "grading",
        "student_number",
        "key_number",
        "student_text",
        "key_text",
        "correct",
        reason.alias("reason"),
    )


def to_attempts(graded: DataFrame) -> DataFrame:
    """The submissions that got a grade from :func:`grade`, in the shape of the attempt log."""
    return graded.where(isnotnull("correct")).select(
        "submission_id",
        "student_id",
        "question_id",
        "skill_id",
        "student_answer",
        "correct",
        (col("hint_level") - 1).alias("hint_used"),
        col("submitted_at").alias("attempted_at"),
    )


def regrade_log(interactions: DataFrame, bank: DataFrame) -> DataFrame:
    """The logged, non-blank attempts to which today's bank gives another grade."""
    logged = interactions.where(~is_blank(col("student_answer"))).withColumnRenamed(
        "correct", "logged_correct"
    )
    return (
        grade(logged, bank, "seq", bank_columns=())
        .where(col("correct") != col("logged_correct"))
        .select(
            "seq",
            "student_id",
            "question_id",
            "logged_correct",
            col("correct").alias("regraded_correct"),
        )
    )


def _parse_numeric_answer(answer: Column) -> Column:
    return when(col("grading") == NUMERIC, first_number(answer))


def _normalize_text_answer(answer: Column) -> Column:
    rule, text = col("grading"), normalize(answer)
    return when(rule == MULTIPLE_CHOICE, translate(text, ".)", "")).when(
        rule == TEXT, text
    )


def _is_close(left: Column, right: Column, tolerance: float) -> Column:
    """False if either is missing. A run of digits too long for a double is infinite, and close only to another."""
    gap = F.abs(left - right)
    allowed = greatest(
        lit(tolerance), RELATIVE_TOLERANCE * greatest(F.abs(left), F.abs(right))
    )
    return coalesce(
        (left == right) | ((gap <= allowed) & (gap < float("inf"))), lit(False)
    )
