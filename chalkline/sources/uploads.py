"""Parse and validate uploaded CSV exports of attempts, stored one file per row in ``csv_text``.

Columns are matched by exact name, so files may reorder them or add extras. A file missing a required column
is rejected entirely, and invalid records are quarantined. Neither affects other files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from chalkline.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    has_unclosed_quote,
    unquote,
)
from chalkline.functions.dates import iso_instant
from chalkline.functions.numeric import null_to_zero
from chalkline.functions.text import is_full_match

UPLOAD_COLUMNS = (
    "student_id",
    "question_id",
    "skill_id",
    "student_answer",
    "correct",
    "hint_used",
    "timestamp",
)
_ID_COLUMNS = UPLOAD_COLUMNS[:3]
_BLOCK_RECORDS = 2000


def parse_uploads(files_df: DataFrame) -> DataFrame:
    """Return one row per CSV record, with string values and the first validation error, if any, in ``problem``.

    A rejected file, or one with no records, yields a single row with a null ``record_no``. The result is
    the input to the other public functions in this module.
    """
    lines = transform(
        "block",
        lambda line: struct(line.alias("text"), split_csv_fields(line).alias("fields")),
    )
    is_complete = (size("line.fields") == col("n_columns")) & ~has_unclosed_quote(
        col("line.text")
    )
    return (
        _split_into_record_blocks(files_df)
        .select("*", posexplode_outer(lines).alias("index", "line"))
        .select(
            "file_id",
            "file_name",
            nullif("missing_columns", lit("")).alias("missing_columns"),
            (col("block_no") * _BLOCK_RECORDS + col("index") + 1)
            .cast("bigint")
            .alias("record_no"),
            col("line.text").alias("record_text"),
            is_complete.alias("is_complete"),
            *(
                unquote(get("line.fields", _header_position(name) - 1)).alias(name)
                for name in UPLOAD_COLUMNS
            ),
        )
        .withColumn("problem", when(isnotnull("record_no"), _first_validation_error()))
        .withColumn("record_text", when(isnotnull("problem"), col("record_text")))
        .drop("is_complete")
    )


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return valid records as typed log rows. Strings are preserved; empty answers and bad timestamps become null."""
    return records_df.where(_is_valid_record()).select(
        "file_id",
        "record_no",
        *_ID_COLUMNS,
        nullif("student_answer", lit("")).alias("student_answer"),
        col("correct").try_cast("int").alias("correct"),
        col("hint_used").try_cast("int").alias("hint_used"),
        iso_instant(col("timestamp")).alias("attempted_at"),
    )


def get_invalid_records(records_df: DataFrame) -> DataFrame:
    """Return quarantined records with their source file, record number, validation error and raw text."""
    return records_df.where(isnotnull("problem")).select(
        "file_id", "file_name", "record_no", "problem", "record_text"
    )


def build_file_report(records_df: DataFrame) -> DataFrame:
    """Report each file's status, missing columns, and counts of valid, invalid and null-timestamp records."""
    return (
        records_df.groupBy("file_id", "file_name", "missing_columns")
        .agg(
            count_if(_is_valid_record()).alias("n_loaded"),
            count("problem").alias("n_bad"),
            count_if(_is_valid_record() & iso_instant(col("timestamp")).isNull()).alias(
                "n_without_time"
            ),
        )
        .withColumn(
            "status", when(isnull("missing_columns"), "accepted").otherwise("refused")
        )
        .select(
            "file_id",
            "file_name",
            "status",
            "missing_columns",
            "n_loaded",
            "n_bad",
            "n_without_time",
        )
    )


def _split_into_record_blocks(files_df: DataFrame) -> DataFrame:
    """Parse each file's header and repartition its records in blocks so large files are processed in parallel."""
    positions = array(
        *(
            null_to_zero(array_position("header", name)).cast("int")
            for name in UPLOAD_COLUMNS
        )
    )
    missing_cols = concat_ws(
        ",", *(when(_header_position(name) == 0, name) for name in UPLOAD_COLUMNS)
    )
    block_starts = sequence(
        lit(2), greatest(size("records"), lit(2)), lit(_BLOCK_RECORDS)
    )
    blocks = transform(
        block_starts, lambda start: F.slice("records", start, _BLOCK_RECORDS)
    )
    return (
        files_df.withColumn("records", split_csv_records(col("csv_text")))
        .withColumn("header", transform(split_csv_fields(get("records", 0)), unquote))
        .withColumns({"places": positions, "n_columns": size("header")})
        .withColumn("missing_columns", missing_cols)
        .select(
            "*",
            posexplode_outer(when(col("missing_columns") == "", blocks)).alias(
                "block_no", "block"
            ),
        )
        .drop("csv_text", "records", "header")
        .repartition("file_id", "block_no")
    )


def _header_position(col_name: str) -> Column:
    """Return the 1-based position of a required column in the file's header, or 0 if it is missing."""
    return col("places")[UPLOAD_COLUMNS.index(col_name)]


def _first_validation_error() -> Column:
    return (
        when(~col("is_complete"), "wrong_field_count")
        .when(lit("").isin(*map(col, _ID_COLUMNS)), "empty_id")
        .when(~col("correct").isin("0", "1"), "unreadable_correct")
        .when(~is_full_match(col("hint_used"), "[0-9]{1,9}"), "unreadable_hint_used")
    )


def _is_valid_record() -> Column:
    return isnotnull("record_no") & isnull("problem")
