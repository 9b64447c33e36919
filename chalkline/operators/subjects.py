"""Subject-level answer metrics.

Subjects are attributes of questions, so answers are pre-aggregated by question where possible, and
only those aggregates are joined to the tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    size,
    try_element_at,
    when,
)

from chalkline.functions.tags import NO_SUBJECT, fill_missing_subject, subject_tags
from chalkline.functions.text import digits_as_id
from chalkline.operators.answers import (
    accuracy,
    aggregate_answer_totals,
    aggregate_option_totals,
    sum_totals,
    top_distractor,
)
from chalkline.operators.distribution import get_top_n
from chalkline.operators.lookup import lookup
from chalkline.operators.metadata import answer_months
from chalkline.operators.ordered import build_ordered_groups
from chalkline.scratch import materialize, materialize_and_aggregate

# 2^14 sketch registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def question_subjects(question_meta: DataFrame) -> DataFrame:
    """Explode each question's tags into rows, numbered from 1 in list order. Duplicate tags are preserved."""
    tags = question_meta.select(
        "question_id", posexplode(subject_tags(col("subject_ids")))
    )
    return tags.select(
        "question_id", (col("pos") + 1).alias("tag_no"), col("col").alias("subject_id")
    )


def question_features(question_meta: DataFrame) -> DataFrame:
    """Return each question's tag count, second tag (subject area) and last tag (leaf); missing tags are -1."""
    return question_meta.withColumn("tags", subject_tags(col("subject_ids"))).select(
        "question_id",
        size("tags").alias("subject_count"),
        fill_missing_subject(try_element_at("tags", lit(2))).alias("level1_subject_id"),
        fill_missing_subject(try_element_at("tags", lit(-1))).alias("leaf_subject_id"),
    )


def with_leaf_subject(questions: DataFrame, question_meta: DataFrame) -> DataFrame:
    """Add ``leaf_subject_id`` to a table with one row per question, using -1 if tags or metadata are missing."""
    leaf_subjects = question_features(question_meta).select(
        "question_id", "leaf_subject_id"
    )
    return questions.join(leaf_subjects, "question_id", "left").fillna(
        {"leaf_subject_id": NO_SUBJECT}
    )


def cast_subject_parent_ids(subject_meta: DataFrame) -> DataFrame:
    """Cast ``parent_id`` to a number; non-numeric strings such as ``NULL`` become null."""
    return subject_meta.withColumn(
        "parent_id", digits_as_id(col("parent_id").cast("string"))
    )


def subject_stats(
    questions: DataFrame, question_meta: DataFrame, subject_meta: DataFrame
) -> DataFrame:
    """Roll up question totals by subject tag. A tag listed twice counts the question's answers twice."""
    return (
        question_subjects(question_meta)
        .join(questions.select("question_id", "attempts", "correct"), "question_id")
        .groupBy("subject_id")
        .agg(count_distinct("question_id").alias("n_questions"), *sum_totals())
        .withColumns({"accuracy": accuracy(), "difficulty": 1.0 - accuracy()})
        .join(cast_subject_parent_ids(subject_meta), "subject_id", "left")
    )


def subject_rankings(
    subjects: DataFrame, min_attempts: int = 1000, top_n: int = 10
) -> DataFrame:
    """Return the hardest and easiest subjects from :func:`subject_stats` with at least ``min_attempts`` attempts."""
    label = coalesce("subject_name", col("subject_id").cast("string")).alias(
        "subject_label"
    )
    eligible_subjects = subjects.where(col("attempts") >= min_attempts).select(
        "subject_id", label, "subject_level", "n_questions", "attempts", "accuracy"
    )

    def build_ranking(name: str, direction: float) -> DataFrame:
        sort_keys = [direction * col("accuracy"), -col("attempts"), col("subject_id")]
        return get_top_n(eligible_subjects, sort_keys, top_n).select(
            lit(name).alias("ranking"), "*"
        )

    return build_ranking("hardest", 1.0).unionByName(build_ranking("easiest", -1.0))


def question_subject_counts(
    questions: DataFrame, question_meta: DataFrame
) -> DataFrame:
    """Return each answered question's tag count (null if metadata is missing), attempts and accuracy."""
    joined = questions.join(question_features(question_meta), "question_id", "left")
    return joined.select("question_id", "subject_count", "attempts", "accuracy")


def student_subject_weakness(answers: DataFrame, question_meta: DataFrame) -> DataFrame:
    """Rank each student's leaf subjects by ascending accuracy and add each subject's accuracy across all students."""
    leaf_subjects = (
        question_features(question_meta)
        .where(col("subject_count") > 0)
        .select("question_id", "leaf_subject_id")
    )
    tagged_answers = lookup(
        answers, leaf_subjects, "question_id", "inner", spread_by="answer_id"
    )
    student_totals = aggregate_answer_totals(
        tagged_answers, "user_id", "leaf_subject_id"
    ).withColumn("accuracy", accuracy())
    subject_accuracy, metrics = materialize_and_aggregate(
        aggregate_answer_totals(answers, "question_id")
        .join(leaf_subjects, "question_id")
        .groupBy("leaf_subject_id")
        .agg((F.sum("correct") / F.sum("attempts")).alias("subject_accuracy")),
        n_subjects=count("*"),
    )
    sort_keys = [col("accuracy"), -col("attempts"), col("leaf_subject_id")]
    ranked = (
        build_ordered_groups(
            student_totals, ["user_id"], sort_keys, largest_group=metrics["n_subjects"]
        )
        .numbered("place")
        .rows()
    )
    return lookup(
        ranked,
        subject_accuracy,
        "leaf_subject_id",
        spread_by="user_id",
        store_facts=True,
    ).select(
        "user_id",
        "leaf_subject_id",
        "attempts",
        "accuracy",
        "subject_accuracy",
        col("place").cast("int").alias("weakness_rank"),
    )


def monthly_subject_accuracy(
    answers: DataFrame, answer_meta: DataFrame, question_meta: DataFrame
) -> DataFrame:
    """Aggregate attempts, distinct students and accuracy by month (``unknown`` if undated) and subject area."""
    subject_areas = question_features(question_meta).select(
        "question_id", "level1_subject_id"
    )
    return (
        lookup(answers, subject_areas, "question_id", spread_by="answer_id")
        .join(answer_months(answer_meta), "answer_id", "left")
        .fillna({"answer_month": "unknown", "level1_subject_id": NO_SUBJECT})
        .groupBy("answer_month", "level1_subject_id")
        .agg(
            count("*").alias("attempts"),
            count_distinct("user_id").alias("students"),
            avg("is_correct").alias("accuracy"),
        )
    )


def stable_misconceptions(
    answers: DataFrame,
    question_meta: DataFrame,
    subject_meta: DataFrame,
    min_attempts: int = 100,
) -> DataFrame:
    """Count questions with a dominant distractor, and the students who selected one, per leaf subject.

    A dominant distractor (``trap`` in the output) accounts for more than half of a question's incorrect answers.
    Questions with fewer than ``min_attempts`` attempts and subjects with no dominant distractor are excluded.
    """
    option_totals = materialize(aggregate_option_totals(answers))
    dominant_distractors = top_distractor(option_totals).where(
        2 * col("wrong_count") > col("wrong")
    )
    eligible_questions = materialize(
        with_leaf_subject(
            aggregate_answer_totals(option_totals, "question_id"), question_meta
        )
        .where(col("attempts") >= min_attempts)
        .join(
            dominant_distractors.select("question_id", "answer_value", "wrong_count"),
            "question_id",
            "left",
        )
    )
    distractor_lookup = eligible_questions.select(
        "question_id", "answer_value", "leaf_subject_id"
    ).dropna()
    wrong_answers = answers.where(col("is_correct") == 0)
    student_counts = (
        lookup(
            wrong_answers,
            distractor_lookup,
            ["question_id", "answer_value"],
            "inner",
            spread_by="answer_id",
        )
        .groupBy("leaf_subject_id")
        .agg(count_distinct("user_id").alias("students"))
    )
    subject_names = subject_meta.select(
        col("subject_id").alias("leaf_subject_id"), "subject_name"
    )
    return (
        eligible_questions.groupBy("leaf_subject_id")
        .agg(
            count("*").alias("judged_questions"),
            count("answer_value").alias("trap_questions"),
            F.sum("wrong_count").alias("trap_answers"),
        )
        .join(student_counts, "leaf_subject_id")
        .join(subject_names, "leaf_subject_id", "left")
        .select(
            "leaf_subject_id",
            "subject_name",
            "judged_questions",
            "trap_questions",
            "trap_answers",
            "students",
        )
    )


def approx_subject_reach(answers: DataFrame, question_meta: DataFrame) -> DataFrame:
    """Estimate the distinct students per subject, both in total and with at least one incorrect answer.

    HyperLogLog sketches are built per question and merged per tag, which avoids joining the full log or
    exploding it by tag.
    """
    user_id_if_wrong = when(col("is_correct") == 0, col("user_id"))
    sketches = answers.groupBy("question_id").agg(
        count("*").alias("n_answers"),
        hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("students"),
        hll_sketch_agg(user_id_if_wrong, _HLL_LG_CONFIG_K).alias(
            "students_with_errors"
        ),
    )
    return (
        sketches.join(question_meta, "question_id")
        .withColumn(
            "subject_id", explode(array_distinct(subject_tags(col("subject_ids"))))
        )
        .groupBy("subject_id")
        .agg(
            F.sum("n_answers").alias("n_answers"),
            *(
                hll_sketch_estimate(hll_union_agg(c)).alias(c)
                for c in ("students", "students_with_errors")
            ),
        )
    )
