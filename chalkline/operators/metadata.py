"""Profile student and answer metadata: missing values, cohorts and activity over time."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from chalkline.functions.dates import extract_hour, leading_year, extract_year_month
from chalkline.functions.numeric import null_to_zero
from chalkline.functions.rows import explode_rows
from chalkline.functions.text import to_category
from chalkline.operators.answers import accuracy, sum_totals


def student_features(student_meta: DataFrame) -> DataFrame:
    """Return each student's gender, funding status and birth year, with 0/1 missing-value indicators."""
    return student_meta.withColumn(
        "birth_year", leading_year(col("date_of_birth"))
    ).select(
        "user_id",
        "gender",
        "premium_pupil",
        "birth_year",
        isnull("birth_year").cast("int").alias("birth_year_missing"),
        isnull("premium_pupil").cast("int").alias("premium_missing"),
    )


def enrich_students(students: DataFrame, student_meta: DataFrame) -> DataFrame:
    """Add gender, funding status and birth year to a per-student table. Students without metadata get nulls."""
    demographics = student_features(student_meta).select(
        "user_id", "gender", "premium_pupil", "birth_year"
    )
    return students.join(demographics, "user_id", "left")


def cohort_accuracy(student_totals: DataFrame, student_meta: DataFrame) -> DataFrame:
    """Aggregate student totals separately by gender, funding status and birth year.

    An unknown gender or funding status goes in the ``missing`` cohort; unknown birth years are excluded.
    """
    cohorts = [
        {"dimension": "gender", "cohort": to_category(col("gender"))},
        {"dimension": "premium_pupil", "cohort": to_category(col("premium_pupil"))},
        {"dimension": "birth_year", "cohort": col("birth_year").cast("string")},
    ]
    return (
        enrich_students(student_totals, student_meta)
        .select(explode_rows(cohorts), "attempts", "correct")
        .where(col("cohort").isNotNull())
        .groupBy("dimension", "cohort")
        .agg(count("*").alias("students"), *sum_totals())
        .withColumn("accuracy", accuracy())
    )


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count and null fraction of every column, in a single pass over each table."""

    def count_nulls(table_name: str, table: DataFrame) -> DataFrame:
        counts = table.agg(
            count("*").alias("n_rows"),
            array(*map(count, table.columns)).alias("filled"),
        )
        column_stats = (
            {
                "source_table": table_name,
                "field": column,
                "missing_count": col("n_rows") - col("filled")[index],
            }
            for index, column in enumerate(table.columns)
        )
        return counts.select(explode_rows(column_stats), "n_rows")

    null_counts = reduce(
        DataFrame.unionByName,
        (count_nulls(name, table) for name, table in tables.items()),
    )
    return null_counts.withColumn(
        "missing_share", try_divide("missing_count", "n_rows")
    ).drop("n_rows")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, non-null count and exact distinct count of every column in the given tables.

    Each column is scanned and aggregated separately, so the tables should use a columnar format. In a combined
    aggregation, every distinct value would also carry a slot and a counter for each of the other columns.
    """

    def profile_column(table_name: str, column: str) -> DataFrame:
        value_counts = tables[table_name].groupBy(col(column).alias("value")).count()
        return value_counts.agg(
            lit(table_name).alias("source_table"),
            lit(column).alias("field"),
            null_to_zero(F.sum("count")).alias("n_rows"),
            null_to_zero(F.sum(when(isnotnull("value"), col("count")))).alias(
                "n_filled"
            ),
            count("value").alias("n_distinct"),
        )

    return reduce(
        DataFrame.unionByName,
        (
            profile_column(name, column)
            for name in tables
            for column in tables[name].columns
        ),
    )


def answer_time_profile(answer_meta: DataFrame) -> DataFrame:
    """Compute the answer count and date range overall, per month and per hour of day.

    Dates are local times and are handled as strings, so time zone conversion cannot shift the hour.
    """
    date = col("date_answered")
    month_hour_stats = answer_meta.groupBy(
        extract_year_month(date).alias("month"), extract_hour(date).alias("hour")
    ).agg(
        count("*").alias("n_answers"),
        F.min(date).alias("date_min"),
        F.max(date).alias("date_max"),
    )
    agg_exprs = [
        null_to_zero(F.sum("n_answers")).alias("n_answers"),
        F.min("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"),
    ]
    grains = explode_rows(
        {"grain": grain, "bucket": col(grain)} for grain in ("month", "hour")
    )
    buckets = (
        month_hour_stats.select(grains, "*")
        .where(col("bucket").isNotNull())
        .groupBy("grain", "bucket")
        .agg(*agg_exprs)
    )
    return month_hour_stats.agg(
        lit("all").alias("grain"), lit("all").alias("bucket"), *agg_exprs
    ).unionByName(buckets)


def answer_activity(answer_meta: DataFrame) -> DataFrame:
    """Count dated answers per month and hour of day. The input may be a streaming DataFrame."""
    date = col("date_answered")
    return (
        answer_meta.where(date.isNotNull())
        .groupBy(
            extract_year_month(date).alias("answer_month"),
            extract_hour(date).alias("answer_hour"),
        )
        .agg(count("*").alias("n_answers"))
    )


def answer_months(answer_meta: DataFrame) -> DataFrame:
    """Return one row per dated answer with its earliest month, deduplicating repeated metadata rows."""
    return (
        answer_meta.where(
            col("answer_id").isNotNull() & col("date_answered").isNotNull()
        )
        .groupBy("answer_id")
        .agg(F.min(extract_year_month(col("date_answered"))).alias("answer_month"))
    )
