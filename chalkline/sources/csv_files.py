"""Load source CSV files using the declared schemas.

Spark applies a CSV schema by position, so each loader reads the header first and orders the declared types
to match. A path may be a single file or a directory of files with the same header; mismatched headers
raise an error. A leading byte-order mark is stripped, and empty fields are read as null.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    input_file_block_start,
    input_file_name,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chalkline.functions.csv_text import has_unclosed_quote
from chalkline.functions.dates import iso_instant
from chalkline.operators.ordered import build_ordered_groups
from chalkline.operators.subjects import cast_subject_parent_ids
from chalkline.scratch import materialize
from chalkline.sources import schemas
from chalkline.sources.results import CSV_DIALECT

BANK_COLUMNS = (
    "question_id",
    "skill_id",
    "question_text",
    "answer",
    "answer_type",
    "difficulty",
)

# Mappings from the quiz source files' headers to column names.
LOG_HEADERS = {
    "QuestionId": "question_id",
    "UserId": "user_id",
    "AnswerId": "answer_id",
    "IsCorrect": "is_correct",
    "CorrectAnswer": "correct_answer",
    "AnswerValue": "answer_value",
}
QUESTION_META_HEADERS = {"QuestionId": "question_id", "SubjectId": "subject_ids"}
SUBJECT_META_HEADERS = {
    "SubjectId": "subject_id",
    "Name": "subject_name",
    "ParentId": "parent_id",
    "Level": "subject_level",
}
STUDENT_META_HEADERS = {
    "UserId": "user_id",
    "Gender": "gender",
    "DateOfBirth": "date_of_birth",
    "PremiumPupil": "premium_pupil",
}
ANSWER_META_HEADERS = {
    "AnswerId": "answer_id",
    "DateAnswered": "date_answered",
    "Confidence": "confidence",
    "GroupId": "group_id",
    "QuizId": "quiz_id",
    "SchemeOfWorkId": "scheme_of_work_id",
}


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """Read the training log. Files are splittable across tasks; an empty or non-integer field fails the job."""
    return _read_integer_log(spark, path, schemas.ANSWERS)


def read_test_answers(spark: SparkSession, path: str) -> DataFrame:
    """Read the test log, which has no answer option columns, with the same rules as :func:`read_answers`."""
    return _read_integer_log(spark, path, schemas.TEST_ANSWERS)


def read_answer_logs(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Union the training and test logs, labelled by ``split``. Both answer option columns are null for test rows."""
    train_df = read_answers(spark, train_path).select(lit("train").alias("split"), "*")
    test_df = read_test_answers(spark, test_path).select(
        lit("test").alias("split"), "*"
    )
    return train_df.unionByName(test_df, allowMissingColumns=True)


def read_question_meta(spark: SparkSession, path: str) -> DataFrame:
    """Read question metadata, leaving the subject ID lists unparsed."""
    return _read_metadata(spark, path, schemas.QUESTION_META, QUESTION_META_HEADERS)


def read_subject_meta(spark: SparkSession, path: str) -> DataFrame:
    """Read the subject hierarchy with a numeric ``parent_id``; ``NULL`` and other non-numeric values become null."""
    return cast_subject_parent_ids(
        _read_metadata(spark, path, schemas.SUBJECT_META, SUBJECT_META_HEADERS)
    )


def read_student_meta(spark: SparkSession, path: str) -> DataFrame:
    """Read student demographics, leaving the date of birth unparsed."""
    return _read_metadata(spark, path, schemas.STUDENT_META, STUDENT_META_HEADERS)


def read_answer_meta(spark: SparkSession, path: str) -> DataFrame:
    """Read answer metadata, leaving the answer date unparsed."""
    return _read_metadata(spark, path, schemas.ANSWER_META, ANSWER_META_HEADERS)


def read_question_bank(spark: SparkSession, path: str) -> DataFrame:
    """Read the tutor's question bank, with IDs and answers as strings to preserve values like ``007`` and ``0.50``.

    Extra columns are preserved. If ``bank_pos`` is missing, it is derived from row order.
    """
    df = _read_lenient_csv(
        spark, path, schemas.QUESTION_BANK, BANK_COLUMNS, {}, placed=True
    )
    return _conform_to_schema(_with_row_order(df, "bank_pos"), schemas.QUESTION_BANK)


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the tutor's attempt log, parsing ``timestamp`` into ``attempted_at`` (null if unparseable).

    Extra columns are preserved. If ``seq`` is missing, it is derived from row order.
    """
    required = [name for name in schemas.INTERACTIONS.names if name != "seq"]
    df = _read_lenient_csv(
        spark,
        path,
        schemas.INTERACTIONS,
        required,
        {"timestamp": "attempted_at"},
        placed=True,
    )
    df = df.withColumns(
        {name: _require_non_null(name, path) for name in ("correct", "hint_used")}
    )
    return _conform_to_schema(_with_row_order(df, "seq"), schemas.INTERACTIONS)


def _read_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Iterable[str],
    header_map: Mapping[str, str],
    files: list[str] | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Read ``files`` (default: all of ``path``), matching columns to ``schema`` by name. Other columns are strings.

    Passing ``line_sep`` enables multiline records. An explicit separator preserves line breaks in quoted fields.
    """
    options = {**CSV_DIALECT, "enforceSchema": False, "mode": "FAILFAST"}
    headers = spark.read.options(**options).csv(files or path).columns
    if line_sep:
        options |= {"multiLine": True, "lineSep": line_sep}
        # Headers can be multiline too, but Spark can only infer those from a path without glob characters.
        if unescaped_files := [file for file in files if "\\" not in file]:
            headers = spark.read.options(**options).csv(unescaped_files[0]).columns
    names = [header_map.get(header, header) for header in headers]
    schemas.require_columns(names, required, path)
    types = {field.name: field.dataType for field in schema}
    csv_schema = StructType(
        [
            StructField(header, types.get(name, StringType()))
            for header, name in zip(headers, names)
        ]
    )
    return (
        spark.read.schema(csv_schema).options(**options).csv(files or path).toDF(*names)
    )


def _read_integer_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = _read_by_name(spark, path, schema, schema.names, LOG_HEADERS)
    return df.select(
        *(_require_non_null(name, path).alias(name) for name in schema.names)
    )


def _read_metadata(
    spark: SparkSession, path: str, schema: StructType, header_map: Mapping[str, str]
) -> DataFrame:
    return _read_lenient_csv(spark, path, schema, schema.names, header_map).select(
        *schema.names
    )


def _read_lenient_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Iterable[str],
    header_map: Mapping[str, str],
    placed: bool = False,
) -> DataFrame:
    """Read hand-edited or exported CSV files, allowing multiline fields and integers formatted like ``3.0``."""
    groups = _group_files_by_line_ending(spark, path) or {None: None}
    dfs = [
        _read_by_name(spark, path, StructType(), required, header_map, files, sep)
        for sep, files in groups.items()
    ]
    if any(df.columns != dfs[0].columns for df in dfs):
        raise ValueError(f"{path}: the files' headers differ")
    raw_df = reduce(
        DataFrame.union,
        (df.withColumns(_file_position_columns()) if placed else df for df in dfs),
    )
    return raw_df.withColumns(
        {
            field.name: _cast_or_raise(field, path)
            for field in schema
            if field.name in raw_df.columns
        }
    )


def _group_files_by_line_ending(
    spark: SparkSession, path: str
) -> dict[str | None, list[str]]:
    """Group files with multiline records by their header's line ending, and all other files under None.

    Only files with multiline records are unsplittable and must each be read by a single task.
    """
    groups: dict[str | None, list[str]] = {}
    for uri, line_sep in _detect_line_endings(spark, path).collect():
        groups.setdefault(line_sep, []).append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
        )
    return groups


def _detect_line_endings(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its header's line ending, or null if it has no multiline records."""
    line = col("value")
    lines_df = spark.read.text(path, lineSep="\n").withColumns(_file_position_columns())
    # Aggregate only booleans and numbers: a string or struct would force a sort-based aggregation over all lines.
    header_has_cr = min_by(line.endswith("\r"), when(col("_block") == 0, col("_row")))
    line_sep = when(header_has_cr, "\r\n").otherwise("\n")
    return lines_df.groupBy("_file").agg(
        when(bool_or(has_unclosed_quote(line)), line_sep)
    )


def _file_position_columns() -> dict[str, Column]:
    return {
        "_file": input_file_name(),
        "_block": input_file_block_start(),
        "_row": monotonically_increasing_id(),
    }


def _cast_or_raise(field: StructField, path: str) -> Column:
    raw_value = col(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value
    if isinstance(field.dataType, TimestampType):
        return iso_instant(replace(raw_value, lit(" "), lit("T")))
    number = raw_value.try_cast(field.dataType)
    if isinstance(field.dataType, IntegralType):
        number = coalesce(
            number, regexp_replace(raw_value, r"\.0+\z", "").try_cast(field.dataType)
        )
    error_message = concat(
        lit(f"{path}: {field.name} is not a {field.dataType.simpleString()}: "),
        raw_value,
    )
    return when(raw_value.isNotNull(), coalesce(number, raise_error(error_message)))


def _require_non_null(col_name: str, path: str) -> Column:
    return coalesce(col_name, raise_error(f"{path}: {col_name} is empty in some row"))


def _with_row_order(df: DataFrame, col_name: str) -> DataFrame:
    """Add a 1-based row number ordered by file name and position in the file, unless ``col_name`` already exists."""
    position_cols = list(_file_position_columns())
    if col_name not in df.columns:
        df = (
            build_ordered_groups(materialize(df), [], position_cols)
            .numbered(col_name)
            .rows()
        )
    return df.drop(*position_cols)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    extra_fields = [field for field in df.schema if field.name not in schema.names]
    return df.to(
        StructType(
            [*(field for field in schema if field.name in df.columns), *extra_fields]
        )
    )
