"""Ingest source and uploaded CSV files as typed Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chalkline.concurrency import run_concurrently
from chalkline.operators.lookup import planned_bytes
from chalkline.operators.metadata import profile_columns
from chalkline.scratch import materialize, scratch_scope
from chalkline.session import small_tasks
from chalkline.sources import csv_files, uploads
from chalkline.sources.results import ResultFolder, create_small_table
from chalkline.sources.tables import TABLE_SCHEMAS, TableReader

CSV_READERS = {
    "answers": csv_files.read_answers,
    "test_answers": csv_files.read_test_answers,
    "answer_meta": csv_files.read_answer_meta,
    "question_meta": csv_files.read_question_meta,
    "subject_meta": csv_files.read_subject_meta,
    "student_meta": csv_files.read_student_meta,
    "question_bank": csv_files.read_question_bank,
    "interactions": csv_files.read_interactions,
}
# A distinct-count task holds every distinct value it reads in memory, at many times the compressed size.
_COUNTED_BYTES_PER_TASK = 8 * 1024**2


@scratch_scope()
def import_csv(
    spark: SparkSession, table: str, csv_path: str, output_dir: str
) -> DataFrame:
    """Import a source CSV file as a named Parquet table that the other jobs can read.

    Fails without overwriting if the table already exists. Returns the new table.
    """
    if table not in CSV_READERS:
        raise ValueError(
            f"No CSV loader for {table!r}; there are {', '.join(CSV_READERS)}"
        )
    df = CSV_READERS[table](spark, csv_path)
    tables = TableReader(spark, output_dir)
    schema_casts = {
        f.name: col(f.name).cast(f.dataType)
        for f in TABLE_SCHEMAS[table]
        if f.name in df.columns
    }
    df.withColumns(schema_casts).write.parquet(tables.path(table))
    return tables[table]


@scratch_scope()
def load_metadata_files(
    spark: SparkSession, csv_paths: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Convert metadata CSV files, keyed by table name, to typed Parquet and return a profile of each column."""
    results = ResultFolder(output_dir)

    def load_table(table: str) -> DataFrame:
        return results.parquet(table, CSV_READERS[table](spark, csv_paths[table]))

    loaded_dfs = run_concurrently(
        spark, [partial(load_table, table) for table in csv_paths]
    )
    with small_tasks(
        spark, _COUNTED_BYTES_PER_TASK, max(map(planned_bytes, loaded_dfs))
    ):
        profile_df = profile_columns(dict(zip(csv_paths, loaded_dfs)))
        return create_small_table(
            spark,
            [row.asDict() for row in profile_df.collect()],
            profile_df.schema.toDDL(),
        )


@scratch_scope()
def load_uploads(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Parse the uploaded exports once and split them into valid records, invalid records and a file report.

    Writes valid records to ``attempts`` and invalid records to ``quarantine``. ``file_report`` lists
    the missing columns of each rejected file. Returns the valid records.
    """
    results = ResultFolder(output_dir)
    records = materialize(
        uploads.parse_uploads(TableReader(spark, input_dir)["interaction_files"])
    )
    writes = [
        lambda: results.parquet("attempts", uploads.get_valid_records(records)),
        lambda: results.parquet("quarantine", uploads.get_invalid_records(records)),
        lambda: results.csv("file_report", uploads.build_file_report(records)),
    ]
    return run_concurrently(spark, writes)[0]
