"""Profile the multiple-choice answer log by student, question, option and distractor.

Rows are not deduplicated, and ``is_correct`` is the source of truth even when it contradicts the selected
option and the answer key. The question and option profiles accept the output of
:func:`aggregate_option_totals` in place of the log, so they can share a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    min_by,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from chalkline.functions.numeric import null_to_zero, safe_divide
from chalkline.functions.rows import explode_rows
from chalkline.operators.distribution import exact_quantiles, histogram, get_top_n
from chalkline.operators.lookup import lookup
from chalkline.scratch import materialize_and_aggregate

# Histogram bins: label and inclusive upper edge.
ATTEMPT_BINS = {
    "1-10": 10,
    "11-25": 25,
    "26-50": 50,
    "51-100": 100,
    "101-200": 200,
    "201-500": 500,
    "501-1000": 1000,
    "1000+": float("inf"),
}
ACCURACY_BINS = {f"{10 * i - 10}-{10 * i}%": i / 10 for i in range(1, 11)}

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_DISTRIBUTION_MEASURES = ("student_attempt", "question_attempt", "question_accuracy")


def aggregate_answer_totals(answers: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate ``attempts`` and ``correct`` by ``keys``, from raw answers or finer-grained totals."""
    if "is_correct" not in answers.columns:
        return answers.groupBy(*keys).agg(*sum_totals())
    return answers.groupBy(*keys).agg(
        count("*").alias("attempts"), F.sum("is_correct").alias("correct")
    )


def aggregate_option_totals(answers: DataFrame) -> DataFrame:
    """Aggregate totals by question, answer key and selected option, giving at most 16 rows per question."""
    return aggregate_answer_totals(
        answers, "question_id", "correct_answer", "answer_value"
    )


def sum_totals() -> list[Column]:
    """Return aggregate expressions that roll up finer-grained ``attempts`` and ``correct`` totals."""
    return [F.sum("attempts").alias("attempts"), F.sum("correct").alias("correct")]


def accuracy() -> Column:
    """Return ``correct / attempts``, or null if there are no attempts."""
    return try_divide("correct", "attempts")


def student_stats(answers: DataFrame) -> DataFrame:
    """Compute attempts, correct answers and accuracy per student."""
    return aggregate_answer_totals(answers, "user_id").withColumn(
        "accuracy", accuracy()
    )


def question_stats(answers: DataFrame) -> DataFrame:
    """Compute attempts, correct and wrong answers, accuracy and difficulty per answered question."""
    return aggregate_answer_totals(answers, "question_id").withColumns(
        {
            "wrong": col("attempts") - col("correct"),
            "accuracy": accuracy(),
            "difficulty": 1.0 - accuracy(),
        }
    )


def answer_summary(answers: DataFrame) -> DataFrame:
    """Summarize how often each option is selected, is the correct answer, and is selected in a wrong answer."""
    attempts = col("attempts")
    wrong = col("attempts") - col("correct")
    option_rows = [
        {
            "answer_value": col("answer_value").cast("int"),
            "picked": attempts,
            "is_key": 0,
            "picked_wrongly": wrong,
        },
        {
            "answer_value": col("correct_answer").cast("int"),
            "picked": 0,
            "is_key": attempts,
            "picked_wrongly": 0,
        },
    ]
    options_df = (
        aggregate_answer_totals(answers, "correct_answer", "answer_value")
        .select(explode_rows(option_rows))
        .groupBy("answer_value")
        .agg(
            F.sum("picked").alias("selected_count"),
            F.sum("is_key").alias("correct_answer_count"),
            F.sum("picked_wrongly").alias("wrong_selected_count"),
        )
    )
    # A question has four options, so the collected list has at most four entries.
    with_totals_df = options_df.agg(
        sort_array(collect_list(struct("*"))).alias("options"),
        F.sum("selected_count").alias("n_rows"),
        F.sum("wrong_selected_count").alias("n_wrong"),
    ).select(inline("options"), "n_rows", "n_wrong")
    return with_totals_df.select(
        *options_df.columns,
        safe_divide(col("selected_count"), col("n_rows")).alias("selected_share"),
        safe_divide(col("wrong_selected_count"), col("n_wrong")).alias(
            "wrong_selected_share"
        ),
    )


def option_confusion(answers: DataFrame) -> DataFrame:
    """Count the answers for each observed pair of correct and selected option."""
    option_cols = [
        col(name).cast("int").alias(name) for name in ("correct_answer", "answer_value")
    ]
    return (
        aggregate_answer_totals(answers, *option_cols)
        .drop("correct")
        .withColumnRenamed("attempts", "n_answers")
    )


def top_distractor(answers: DataFrame) -> DataFrame:
    """Return each question's most frequent wrong answer and its share of the wrong answers.

    Ties go to the lowest option. Questions with no wrong answers are omitted.
    """
    wrong = col("attempts") - col("correct")
    top_option = min_by("answer_value", struct(-wrong, "answer_value"))
    return (
        aggregate_answer_totals(answers, "question_id", "answer_value")
        .groupBy("question_id")
        .agg(
            top_option.cast("int").alias("answer_value"),
            F.max(wrong).alias("wrong_count"),
            *sum_totals(),
        )
        .where(wrong > 0)
        .select(
            "question_id",
            "answer_value",
            "wrong_count",
            wrong.alias("wrong"),
            "attempts",
            accuracy().alias("accuracy"),
            try_divide("wrong_count", wrong).alias("top_wrong_share_of_wrong"),
        )
    )


def top_wrong_patterns(distractors: DataFrame, limit: int = 10) -> DataFrame:
    """Return the rows of :func:`top_distractor` with the highest ``wrong_count``."""
    patterns_df = distractors.select(
        "question_id",
        "answer_value",
        "wrong_count",
        "top_wrong_share_of_wrong",
        "accuracy",
    )
    return get_top_n(
        patterns_df,
        [-col("wrong_count"), -col("top_wrong_share_of_wrong"), col("question_id")],
        limit,
    )


def hardest_questions(
    questions: DataFrame, min_attempts: int = 100, limit: int = 10
) -> DataFrame:
    """Return the lowest-accuracy rows of :func:`question_stats` with at least ``min_attempts`` attempts."""
    eligible_df = questions.where(col("attempts") >= min_attempts).drop(
        "correct", "wrong"
    )
    return get_top_n(
        eligible_df, [col("accuracy"), -col("attempts"), col("question_id")], limit
    )


def question_discrimination(answers: DataFrame) -> DataFrame:
    """Compute item discrimination: how well each question separates strong students from weak ones.

    ``discrimination`` is the item-rest correlation between answering the question correctly and the student's
    accuracy on all other questions. A negative value often indicates a wrong answer key. Answers from students with
    no other question are excluded from ``compared``, and the value is null if either variable has zero variance.
    """
    students_df = aggregate_answer_totals(answers, "user_id").toDF(
        "user_id", "all_attempts", "all_correct"
    )
    pairs_df = aggregate_answer_totals(answers, "user_id", "question_id")
    rest_score = try_divide(
        col("all_correct") - col("correct"), col("all_attempts") - col("attempts")
    )
    joined_df = lookup(
        pairs_df, students_df, "user_id", spread_by="question_id", source=answers
    )
    # Students with the same result on a question have equal weight, so each such group reduces to its moments.
    moments_df = (
        joined_df.withColumn("rest", rest_score)
        .dropna(subset="rest")
        .groupBy("question_id", "attempts", "correct")
        .agg(
            *(
                agg_fn("rest").alias(agg_fn.__name__)
                for agg_fn in (count, avg, var_pop, F.min, F.max)
            )
        )
        .withColumns(
            {name: col(name) * col("count") for name in ("attempts", "correct")}
        )
    )
    weight = col("attempts")
    correct = col("correct")
    window = Window.partitionBy("question_id")
    deviations = {
        "rest_gap": col("avg")
        - F.sum(weight * col("avg")).over(window) / F.sum(weight).over(window),
        "result_gap": correct / weight
        - F.sum(correct).over(window) / F.sum(weight).over(window),
    }
    n_compared = F.sum(weight)
    p_correct = F.sum(correct) / F.sum(weight)
    covariance = F.sum(weight * col("rest_gap") * col("result_gap")) / n_compared
    rest_variance = F.sum(weight * (col("var_pop") + col("rest_gap") ** 2)) / n_compared
    correlation = try_divide(
        covariance, sqrt(rest_variance * p_correct * (1 - p_correct))
    )
    return (
        moments_df.withColumns(deviations)
        .groupBy("question_id")
        .agg(
            n_compared.alias("compared"),
            p_correct.alias("accuracy"),
            when(F.min("min") < F.max("max"), correlation).alias("discrimination"),
        )
    )


def student_attempt_bins(students: DataFrame) -> DataFrame:
    """Build a histogram of :func:`student_stats` by attempts."""
    return histogram(students, col("attempts"), ATTEMPT_BINS, "n_students")


def question_accuracy_bins(questions: DataFrame) -> DataFrame:
    """Build a histogram of :func:`question_stats` by accuracy."""
    return histogram(questions, col("accuracy"), ACCURACY_BINS, "n_questions")


def dataset_summary(students: DataFrame, questions: DataFrame) -> DataFrame:
    """Summarize the student and question stats in one row of exact metrics: counts, accuracy and quartiles."""
    question_accuracy = _measure_value("question_accuracy")
    size_aggs = _size_aggregates()
    tail_aggs = {
        "questions_below_30_accuracy_share": avg(
            (question_accuracy < 0.30).cast("int")
        ),
        "questions_above_70_accuracy_share": avg(
            (question_accuracy > 0.70).cast("int")
        ),
    }
    measures_df, metrics = materialize_and_aggregate(
        _unpivot_measures(students, questions), **size_aggs, **tail_aggs
    )
    return exact_quantiles(measures_df, _DISTRIBUTION_MEASURES, QUARTILES).select(
        *(lit(metrics[name]).cast("bigint").alias(name) for name in size_aggs),
        try_divide(lit(metrics["n_correct"]), lit(metrics["n_rows"])).alias(
            "overall_accuracy"
        ),
        "*",
        *(lit(metrics[name]).cast("double").alias(name) for name in tail_aggs),
    )


def approx_dataset_summary(
    students: DataFrame, questions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute the main metrics of :func:`dataset_summary` in a single job, with quartiles from mergeable sketches.

    The quartiles already require one row per student and per question, so the distinct counts are exact.
    """
    quantiles = list(QUARTILES.values())
    precision = int(1 / rank_error)
    metrics_df = _unpivot_measures(students, questions).agg(
        *(expr.alias(name) for name, expr in _size_aggregates().items()),
        *(
            percentile_approx(_measure_value(measure), quantiles, precision).alias(
                measure
            )
            for measure in _DISTRIBUTION_MEASURES
        ),
    )
    return metrics_df.select(
        "n_rows",
        "n_correct",
        try_divide("n_correct", "n_rows").alias("overall_accuracy"),
        "n_students",
        "n_questions",
        *(
            col(m)[index].alias(f"{m}_{name}")
            for m in _DISTRIBUTION_MEASURES
            for index, name in enumerate(QUARTILES)
        ),
    )


def _unpivot_measures(students: DataFrame, questions: DataFrame) -> DataFrame:
    """Unpivot to ``measure`` and ``value`` rows, one per student and two per question, keeping each entity's totals."""
    attempts = col("attempts").cast("double")
    student_measures = [{"measure": "student_attempt", "value": attempts}]
    question_measures = [
        {"measure": "question_attempt", "value": attempts},
        {"measure": "question_accuracy", "value": accuracy()},
    ]
    return students.select(
        explode_rows(student_measures), "attempts", "correct"
    ).unionByName(
        questions.select(explode_rows(question_measures), "attempts", "correct")
    )


def _measure_value(measure: str) -> Column:
    return when(col("measure") == measure, col("value"))


def _size_aggregates() -> dict[str, Column]:
    is_student = col("measure") == "student_attempt"
    return {
        "n_rows": null_to_zero(F.sum(when(is_student, col("attempts")))),
        "n_students": count(_measure_value("student_attempt")),
        "n_questions": count(_measure_value("question_attempt")),
        "n_correct": null_to_zero(F.sum(when(is_student, col("correct")))),
    }
