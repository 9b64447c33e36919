"""Profile an answer log and its metadata."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from chalkline.concurrency import run_concurrently
from chalkline.operators import answers as log
from chalkline.operators import classes, metadata, subjects
from chalkline.scratch import materialize_all, scratch_scope
from chalkline.sources.results import ResultFolder
from chalkline.sources.tables import TableReader


@scratch_scope()
def profile_answer_log(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write fifteen profile tables as CSV and the summary as JSON, replacing earlier ones.

    The log is scanned twice, once by student and once by question, and every table follows from those
    totals. Returns each output's name, format and number of rows, counted in the written files.
    """
    tables = TableReader(spark, input_dir)
    results = ResultFolder(output_dir)
    answers = tables["answers"]
    question_meta = tables["question_meta"]
    student_meta = tables["student_meta"]
    answer_meta = tables["answer_meta"]
    students, options = materialize_all(
        log.student_stats(answers), log.aggregate_option_totals(answers)
    )
    questions, distractors = materialize_all(
        log.question_stats(options), log.top_distractor(options)
    )
    subject_stats = subjects.subject_stats(
        questions, question_meta, tables["subject_meta"]
    )
    csv_tables = {
        "student_stats": students.orderBy(
            desc("attempts"), desc("accuracy"), "user_id"
        ),
        "question_stats": questions.orderBy(
            desc("difficulty"), desc("attempts"), "question_id"
        ),
        "answer_summary": log.answer_summary(options),
        "option_confusion": log.option_confusion(options).orderBy(
            "correct_answer", "answer_value"
        ),
        "top_distractor": distractors.orderBy(
            desc("wrong_count"), desc("top_wrong_share_of_wrong"), "question_id"
        ),
        "student_attempt_bins": log.student_attempt_bins(students),
        "question_accuracy_bins": log.question_accuracy_bins(questions),
        "subject_stats": subject_stats.orderBy(
            desc("difficulty"), desc("attempts"), "subject_id"
        ),
        "question_subject_counts": subjects.question_subject_counts(
            questions, question_meta
        ),
        "metadata_missingness": metadata.profile_nulls(
            {"student_meta": student_meta, "answer_meta": answer_meta}
        ),
        "cohort_accuracy": metadata.cohort_accuracy(students, student_meta).orderBy(
            "dimension", "cohort"
        ),
        "answer_time_profile": metadata.answer_time_profile(answer_meta).orderBy(
            "grain", "bucket"
        ),
        "hardest_questions": log.hardest_questions(questions),
        "subject_rankings": subjects.subject_rankings(subject_stats),
        "top_wrong_patterns": log.top_wrong_patterns(distractors),
    }

    def write(
        name: str, writer: Callable[[str, DataFrame], DataFrame], rows: DataFrame
    ) -> DataFrame:
        return writer(name, rows).agg(
            lit(name).alias("output_name"),
            lit(writer.__name__).alias("file_format"),
            count("*").alias("n_rows"),
        )

    writes = [
        lambda: write(
            "dataset_summary", results.json, log.dataset_summary(students, questions)
        ),
        *(partial(write, name, results.csv, rows) for name, rows in csv_tables.items()),
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, writes))


@scratch_scope()
def class_gradebook(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write every student's quiz scores by teaching group, and compare each group with what its questions predict.

    Writes ``gradebook`` as Parquet and ``group_results`` as CSV, and returns the latter.
    """
    tables = TableReader(spark, input_dir)
    results = ResultFolder(output_dir)
    scores = results.parquet(
        "gradebook", classes.build_gradebook(tables["answers"], tables["answer_meta"])
    )
    return results.csv("group_results", classes.group_results(scores))
