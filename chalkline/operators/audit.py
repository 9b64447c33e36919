"""Data quality checks to run on an answer log before modeling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from chalkline.functions.numeric import null_to_zero
from chalkline.functions.rows import explode_rows


def audit_answer_log(
    answers: DataFrame,
    test_answers: DataFrame,
    question_meta: DataFrame,
    student_meta: DataFrame,
    answer_meta: DataFrame,
) -> DataFrame:
    """Count answers with label mismatches, conflicting answer keys, missing or duplicate metadata, or test set overlap.

    Both sides of each join are first reduced to one row per join key to avoid skew.
    """
    n_rows = col("n_rows")
    n_unmatched = when(isnull("matches"), n_rows)
    is_label_mismatch = (col("is_correct") == 1) != (
        col("answer_value") == col("correct_answer")
    )
    questions_df = answers.groupBy("question_id").agg(
        count("*").alias("n_rows"),
        count_if(is_label_mismatch).alias("contradictions"),
        (F.min("correct_answer") != F.max("correct_answer")).alias("key_changes"),
    )
    students_df = answers.groupBy("user_id").agg(count("*").alias("n_rows"))
    pairs_df = answers.groupBy("user_id", "question_id").agg(count("*").alias("n_rows"))
    reports = [
        _build_audit_report(
            _with_match_counts(questions_df, question_meta, "question_id"),
            label_mismatch=col("contradictions"),
            key_conflict=when(col("key_changes"), n_rows),
            no_question_meta=n_unmatched,
        ),
        _build_audit_report(
            _with_match_counts(students_df, student_meta, "user_id"),
            no_student_meta=n_unmatched,
        ),
        _build_audit_report(
            _with_match_counts(
                answers.select("answer_id", lit(1).alias("n_rows")),
                answer_meta,
                "answer_id",
            ),
            no_answer_meta=n_unmatched,
            repeated_answer_meta=when(col("matches") > 1, n_rows),
        ),
        _build_audit_report(
            _with_match_counts(pairs_df, test_answers, "user_id", "question_id"),
            pair_in_test=when(col("matches") > 0, n_rows),
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def _with_match_counts(df: DataFrame, reference_df: DataFrame, *keys: str) -> DataFrame:
    """Add ``matches``, the number of rows in ``reference_df`` with the same join key, or null if there are none."""
    return df.join(
        reference_df.groupBy(*keys).agg(count("*").alias("matches")), list(keys), "left"
    )


def _build_audit_report(df: DataFrame, **checks: Column) -> DataFrame:
    totals_df = df.agg(
        null_to_zero(F.sum("n_rows")).alias("n_rows"),
        *(
            null_to_zero(F.sum(n_flagged)).alias(name)
            for name, n_flagged in checks.items()
        ),
    )
    return totals_df.select(
        explode_rows(
            {"check_name": name, "n_checked": col("n_rows"), "n_flagged": col(name)}
            for name in checks
        )
    )
