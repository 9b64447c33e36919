"""Baseline predictions from historical accuracy, used to benchmark learned models and check for bias and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, try_divide, when

from chalkline.functions.rows import explode_rows
from chalkline.functions.text import to_category
from chalkline.ml.metrics import brier_score, roc_auc
from chalkline.operators.answers import aggregate_answer_totals
from chalkline.operators.lookup import lookup
from chalkline.operators.metadata import answer_months
from chalkline.operators.ordered import build_ordered_groups
from chalkline.scratch import materialize, materialize_and_aggregate


def baseline_predictions(answers: DataFrame, test_answers: DataFrame) -> DataFrame:
    """Score each test answer with three baselines: student training accuracy, question training accuracy and their blend."""
    rates = {
        "student": col("student_rate"),
        "question": col("question_rate"),
        "blend": _blend_rates(),
    }
    models = explode_rows(
        {"model": name, "probability": rate} for name, rate in rates.items()
    )
    return _with_prediction(
        _with_accuracy_rates(answers, test_answers).select(
            "answer_id", "is_correct", models
        )
    )


def cohort_prediction_quality(
    answers: DataFrame, test_answers: DataFrame, student_meta: DataFrame
) -> DataFrame:
    """Compute the blended baseline's calibration and AUC by gender, funding status, and known versus new students."""
    demographics = student_meta.select("user_id", "gender", "premium_pupil")
    test_rows = _with_accuracy_rates(answers, test_answers)
    test_rows = lookup(
        test_rows, demographics, "user_id", spread_by="answer_id", source=test_answers
    )
    cohorts = {
        "gender": to_category(col("gender")),
        "premium_pupil": to_category(col("premium_pupil")),
        "history": when(col("is_known_student"), "known").otherwise("new"),
    }
    scored = materialize(
        test_rows.withColumns(cohorts).select(
            "is_correct", _blend_rates().alias("probability"), *cohorts
        )
    )
    memberships = explode_rows(
        {"dimension": dimension, "cohort": col(dimension)} for dimension in cohorts
    )
    predictions = _with_prediction(
        scored.select(memberships, "is_correct", "probability")
    )
    group_keys = ["dimension", "cohort"]
    calibration = predictions.groupBy(*group_keys).agg(
        count("*").alias("n_test"),
        avg("is_correct").alias("share_correct"),
        avg("probability").alias("mean_probability"),
        brier_score().alias("brier_score"),
    )
    return calibration.join(
        roc_auc(predictions, group_keys).select(*group_keys, "auc"), group_keys
    )


def monthly_backtest(answers: DataFrame, answer_meta: DataFrame) -> DataFrame:
    """Evaluate the blended baseline on each month after the first, using rates from strictly earlier months."""
    dated_answers = materialize(
        answers.join(answer_months(answer_meta), "answer_id").drop(
            "correct_answer", "answer_value"
        )
    )
    monthly_totals, stats = materialize_and_aggregate(
        aggregate_answer_totals(dated_answers, "answer_month"), n_months=count("*")
    )

    def compute_prior_rates(totals: DataFrame, *keys: str) -> DataFrame:
        return (
            build_ordered_groups(
                totals, keys, ["answer_month"], largest_group=stats["n_months"]
            )
            .totals_before(earlier=col("attempts"), earlier_correct=col("correct"))
            .rows()
            .where(col("earlier") > 0)
            .select(
                *keys,
                "answer_month",
                try_divide("earlier_correct", "earlier").alias("rate"),
            )
        )

    overall_rates = compute_prior_rates(monthly_totals).withColumnRenamed(
        "rate", "overall_rate"
    )
    rows = lookup(
        dated_answers, overall_rates, "answer_month", "inner", spread_by="answer_id"
    )
    for entity, key in (("student", "user_id"), ("question", "question_id")):
        rates = compute_prior_rates(
            aggregate_answer_totals(dated_answers, key, "answer_month"), key
        )
        rows = (
            lookup(
                rows,
                rates,
                [key, "answer_month"],
                spread_by="answer_id",
                source=dated_answers,
            )
            .withColumns(
                {
                    f"{entity}_rate": coalesce("rate", "overall_rate"),
                    f"knows_{entity}": isnotnull("rate"),
                }
            )
            .drop("rate")
        )
    return (
        _with_prediction(rows.withColumn("probability", _blend_rates()))
        .groupBy("answer_month")
        .agg(
            count("*").alias("n_answers"),
            avg((col("prediction") == col("is_correct")).cast("int")).alias("accuracy"),
            brier_score().alias("brier_score"),
            avg(col("knows_student").cast("int")).alias("known_user_share"),
            avg(col("knows_question").cast("int")).alias("known_question_share"),
        )
    )


def _with_accuracy_rates(answers: DataFrame, test_answers: DataFrame) -> DataFrame:
    """Add student and question training accuracy to each test row, falling back to overall accuracy for unseen ids."""
    overall_rate = answers.agg(avg("is_correct")).scalar()
    rows = test_answers
    for rate_column, key in (
        ("student_rate", "user_id"),
        ("question_rate", "question_id"),
    ):
        rates = answers.groupBy(key).agg(avg("is_correct").alias(rate_column))
        rows = lookup(rows, rates, key, spread_by="answer_id", source=test_answers)
    return rows.withColumns(
        {
            "is_known_student": isnotnull("student_rate"),
            "student_rate": coalesce("student_rate", overall_rate),
            "question_rate": coalesce("question_rate", overall_rate),
        }
    )


def _blend_rates() -> Column:
    return (col("student_rate") + col("question_rate")) / 2


def _with_prediction(rows: DataFrame) -> DataFrame:
    probability = col("probability")
    return rows.withColumns(
        {"score": probability, "prediction": (probability > 0.5).cast("int")}
    )
