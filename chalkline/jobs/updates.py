"""Incremental jobs that apply one batch to a stored table. Each is idempotent and creates the table if needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chalkline.concurrency import run_concurrently
from chalkline.functions.numeric import null_to_zero
from chalkline.operators.activity import student_history
from chalkline.operators.grading import ABSOLUTE_TOLERANCE, to_attempts, with_grades
from chalkline.operators.mastery import skill_mastery, weakest_skill
from chalkline.operators.recommend import RankedBank, recommend_next
from chalkline.operators.sessions import action_order, replay_attempts
from chalkline.scratch import materialize, scratch_scope
from chalkline.sources import schemas
from chalkline.sources.csv_files import BANK_COLUMNS
from chalkline.sources.results import ResultFolder
from chalkline.sources.tables import TableReader
from chalkline.sources.uploads import get_valid_records, parse_uploads
from chalkline.stores.attempts import AttemptLog
from chalkline.stores.batches import INITIAL_BATCH
from chalkline.stores.mastery import MasteryTable
from chalkline.stores.train_stats import TrainStatsTable


@scratch_scope()
def append_uploads(
    spark: SparkSession, input_dir: str, store_dir: str, batch_id: str
) -> DataFrame:
    """Append valid records from the uploaded exports to the stored attempt log, in upload order.

    A new log is initialized from the ``interactions`` table, if present. Returns the full log.
    """
    tables = TableReader(spark, input_dir)
    log = AttemptLog(spark, store_dir)
    if not log.exists() and "interactions" in tables:
        log.append(INITIAL_BATCH, tables["interactions"])
    log.append_in_order(
        batch_id,
        get_valid_records(parse_uploads(tables["interaction_files"])),
        ["file_id", "record_no"],
    )
    return log.read()


@scratch_scope()
def upsert_mastery(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    batch_id: str,
    tolerance: float = ABSOLUTE_TOLERANCE,
) -> DataFrame:
    """Grade pending submissions and upsert the results into the stored mastery table.

    A new table is initialized from the ``interactions`` table. Returns the full table.
    """
    tables = TableReader(spark, input_dir)
    mastery_table = MasteryTable(spark, store_dir)
    if not mastery_table.exists():
        mastery_table.add_attempts(INITIAL_BATCH, tables["interactions"])
    graded = to_attempts(
        with_grades(tables["submissions"], tables["question_bank"], tolerance=tolerance)
    )
    attempts = materialize(
        graded.drop("student_answer").withColumnRenamed("submission_id", "seq")
    )
    mastery_table.add_attempts(batch_id, attempts, series=None)
    return mastery_table.read()


@scratch_scope()
def merge_train_stats(
    spark: SparkSession, input_dir: str, store_dir: str, batch_id: str
) -> DataFrame:
    """Merge the labelled test log into the stored training statistics.

    A new table is initialized from the ``answers`` table, which is otherwise not required. Returns
    the full table.
    """
    tables = TableReader(spark, input_dir)
    stats_table = TrainStatsTable(spark, store_dir)
    if not stats_table.exists():
        stats_table.add_answers(
            INITIAL_BATCH, tables["answers"], tables["question_meta"]
        )
    stats_table.add_answers(batch_id, tables["test_answers"], tables["question_meta"])
    return stats_table.read()


@scratch_scope()
def practice_loop(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    batch_id: str,
    output_dir: str,
    tolerance: float = ABSOLUTE_TOLERANCE,
) -> DataFrame:
    """Replay the practice sessions, log their graded attempts, and recommend each student's next question.

    Writes and returns ``next_questions``, with one row per student who has any practice action: new and total
    attempt counts, weakest skill, and next question, which is null if only the random fallback remains.
    """
    tables = TableReader(spark, input_dir)
    log = AttemptLog(spark, store_dir)
    actions = tables["practice_actions"]
    bank = tables.checked("question_bank", ["bank_pos", *BANK_COLUMNS])

    def append_attempts() -> None:
        if not log.exists():
            log.append(
                INITIAL_BATCH,
                tables.checked("interactions", schemas.INTERACTIONS.names),
            )
        if not log.skips(batch_id):
            graded = replay_attempts(actions, bank, tolerance).dropna(subset="correct")
            log.append_in_order(
                batch_id,
                graded.withColumn("attempted_at", col("acted_at")),
                action_order(),
            )

    _, ranked_bank, student_ids = run_concurrently(
        spark,
        [
            append_attempts,
            lambda: RankedBank.of(bank),
            lambda: materialize(actions.select("student_id").distinct()),
        ],
    )
    history = materialize(
        student_history(log.read().drop("student_answer"), student_ids)
    )
    mastery = materialize(
        skill_mastery(history).select("student_id", "skill_id", "attempts", "mastery")
    )
    new_attempt_counts = (
        log.read_batch(batch_id)
        .groupBy("student_id")
        .agg(count("*").alias("new_attempts"))
    )
    mastery_summary = mastery.groupBy("student_id").agg(
        F.sum("attempts").alias("total_attempts"), *weakest_skill()
    )
    next_questions = (
        recommend_next(mastery, history, ranked_bank, student_ids)
        .join(new_attempt_counts, "student_id", "left")
        .join(mastery_summary, "student_id", "left")
        .select(
            "student_id",
            null_to_zero("new_attempts").alias("new_attempts"),
            null_to_zero("total_attempts").alias("total_attempts"),
            "weakest_skill",
            "weakest_mastery",
            "tier",
            col("question_id").alias("next_question_id"),
        )
    )
    return ResultFolder(output_dir).parquet("next_questions", next_questions)
