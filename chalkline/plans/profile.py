"""Queries that profile the quiz answer log: students, questions, options, subjects and metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.jobs import profile as profile_job
from chalkline.operators import answers, audit, classes, hierarchy, metadata, subjects
from chalkline.scratch import create_scratch_folder
from chalkline.sources.tables import TableReader


def profile_answer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profile tables and the summary, and return a manifest of the outputs."""
    return profile_job.profile_answer_log(
        spark, data_dir, create_scratch_folder(spark, "profile")
    )


def audit_answer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the answers that fail each pre-modelling data quality check."""
    tables = TableReader(spark, data_dir)
    table_names = (
        "answers",
        "test_answers",
        "question_meta",
        "student_meta",
        "answer_meta",
    )
    return audit.audit_answer_log(**{name: tables[name] for name in table_names})


def student_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempt count and accuracy per student."""
    return answers.student_stats(TableReader(spark, data_dir)["answers"])


def question_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempt count, accuracy and difficulty per answered question."""
    return answers.question_stats(TableReader(spark, data_dir)["answers"])


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16 exact summary statistics for the answer log."""
    return answers.dataset_summary(
        student_stats(spark, data_dir), question_stats(spark, data_dir)
    )


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main summary statistics for the answer log, using approximate quartiles."""
    return answers.approx_dataset_summary(
        student_stats(spark, data_dir), question_stats(spark, data_dir)
    )


def answer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of selected options, overall and among incorrect answers."""
    return answers.answer_summary(TableReader(spark, data_dir)["answers"])


def option_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of selected versus correct options."""
    return answers.option_confusion(TableReader(spark, data_dir)["answers"])


def top_distractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently selected incorrect option for each question."""
    return answers.top_distractor(TableReader(spark, data_dir)["answers"])


def top_wrong_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent of the per-question top distractors."""
    return answers.top_wrong_patterns(top_distractor(spark, data_dir))


def hardest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hardest questions with at least 100 answers."""
    return answers.hardest_questions(question_stats(spark, data_dir))


def question_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item discrimination: how well each question separates high- and low-performing students."""
    return answers.question_discrimination(TableReader(spark, data_dir)["answers"])


def student_attempt_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of students by attempt count."""
    return answers.student_attempt_bins(student_stats(spark, data_dir))


def question_accuracy_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of questions by accuracy."""
    return answers.question_accuracy_bins(question_stats(spark, data_dir))


def question_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the question-to-subject mapping table from the tag lists."""
    return subjects.question_subjects(TableReader(spark, data_dir)["question_meta"])


def question_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag count, attempt count and accuracy per answered question."""
    return subjects.question_subject_counts(
        question_stats(spark, data_dir), TableReader(spark, data_dir)["question_meta"]
    )


def subject_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempt count, accuracy and difficulty per subject."""
    tables = TableReader(spark, data_dir)
    return subjects.subject_stats(
        question_stats(spark, data_dir), tables["question_meta"], tables["subject_meta"]
    )


def subject_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hardest and ten easiest subjects with at least 1,000 answers."""
    return subjects.subject_rankings(subject_stats(spark, data_dir))


def subject_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up results through the subject hierarchy so each subject includes its descendants."""
    tables = TableReader(spark, data_dir)
    question_stats_df = question_stats(spark, data_dir)
    return hierarchy.subject_tree_rollup(
        question_stats_df, tables["question_meta"], tables["subject_meta"]
    )


def approx_subject_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student counts per subject, overall and among incorrect answers."""
    tables = TableReader(spark, data_dir)
    return subjects.approx_subject_reach(tables["answers"], tables["question_meta"])


def student_subject_weakness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each student's subjects from weakest to strongest."""
    tables = TableReader(spark, data_dir)
    return subjects.student_subject_weakness(tables["answers"], tables["question_meta"])


def monthly_subject_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly activity and accuracy per subject area."""
    tables = TableReader(spark, data_dir)
    return subjects.monthly_subject_accuracy(
        tables["answers"], tables["answer_meta"], tables["question_meta"]
    )


def stable_misconceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects where incorrect answers concentrate on a single distractor per question."""
    tables = TableReader(spark, data_dir)
    return subjects.stable_misconceptions(
        tables["answers"], tables["question_meta"], tables["subject_meta"]
    )


def metadata_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each student and answer metadata column."""
    tables = TableReader(spark, data_dir)
    return metadata.profile_nulls(
        {name: tables[name] for name in ("student_meta", "answer_meta")}
    )


def enrich_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each student's attempt count and accuracy with their demographics."""
    return metadata.enrich_students(
        student_stats(spark, data_dir), TableReader(spark, data_dir)["student_meta"]
    )


def cohort_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by gender, funding status and birth year."""
    return metadata.cohort_accuracy(
        student_stats(spark, data_dir), TableReader(spark, data_dir)["student_meta"]
    )


def answer_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile answer timestamps overall, by month and by hour of day."""
    return metadata.answer_time_profile(TableReader(spark, data_dir)["answer_meta"])


def class_gradebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gradebook and return each class's actual result and the result expected from its questions."""
    return profile_job.class_gradebook(
        spark, data_dir, create_scratch_folder(spark, "gradebook")
    )


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare students' self-reported confidence with their results for each question."""
    tables = TableReader(spark, data_dir)
    return classes.confident_errors(tables["answers"], tables["answer_meta"])
