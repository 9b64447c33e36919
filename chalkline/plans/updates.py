"""Queries that ingest uploads and apply an incremental batch to a newly created stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.jobs import ingest, updates
from chalkline.scratch import create_scratch_folder
from chalkline.sources import uploads
from chalkline.sources.tables import TableReader


def load_interaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded files and return the valid records; invalid records and rejected files are written separately."""
    return ingest.load_uploads(spark, data_dir, create_scratch_folder(spark, "uploads"))


def validate_interaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded file can be loaded, along with its invalid record count."""
    return uploads.build_file_report(
        uploads.parse_uploads(TableReader(spark, data_dir)["interaction_files"])
    )


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid uploaded records with their validation errors so the sender can correct them."""
    return uploads.get_invalid_records(
        uploads.parse_uploads(TableReader(spark, data_dir)["interaction_files"])
    )


def append_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append uploaded attempts to the stored attempt log and return the updated log."""
    return updates.append_uploads(
        spark, data_dir, create_scratch_folder(spark, "attempts"), batch_id="uploads"
    )


def upsert_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert results from pending submissions into the stored mastery table and return the updated table."""
    return updates.upsert_mastery(
        spark, data_dir, create_scratch_folder(spark, "mastery"), batch_id="submissions"
    )


def merge_train_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the test set into the stored training totals and return the updated totals."""
    return updates.merge_train_stats(
        spark, data_dir, create_scratch_folder(spark, "totals"), batch_id="test_answers"
    )


def practice_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log practice sessions and return each participating student's progress and next question."""
    store_dir = create_scratch_folder(spark, "attempts")
    output_dir = create_scratch_folder(spark, "practice")
    return updates.practice_loop(spark, data_dir, store_dir, "practice", output_dir)
