"""Tests that upload parsing matches Python's standard CSV reader."""

import csv
import io
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import spark_partition_id

from chalkline.functions.text import BYTE_ORDER_MARK
from chalkline.jobs.ingest import load_uploads
from chalkline.jobs.updates import append_uploads
from chalkline.plans import updates
from chalkline.session import changed_settings
from chalkline.sources import schemas
from chalkline.sources.uploads import (
    UPLOAD_COLUMNS,
    get_invalid_records,
    get_valid_records,
    parse_uploads,
)
from tests.helpers import create_df, sort_rows, to_sorted_tuples

HEADER = ",".join(UPLOAD_COLUMNS)


def parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?", text
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def parse_record(header, record):
    if len(record) != len(header):
        return None
    *ids, answer, correct, hints, timestamp = (
        record[header.index(name)] for name in UPLOAD_COLUMNS
    )
    if all(ids) and correct in ("0", "1") and re.fullmatch("[0-9]{1,9}", hints):
        return (
            *ids,
            answer or None,
            int(correct),
            int(hints),
            parse_timestamp(timestamp),
        )
    return None


def read_with_python(files_df):
    valid_records = []
    invalid_records = []
    report = []
    for file_id, name, text in to_sorted_tuples(files_df):
        reader = csv.reader(io.StringIO(text.removeprefix(BYTE_ORDER_MARK), newline=""))
        header, *records = [row for row in reader if row] or [[]]
        missing_columns = ",".join(
            column for column in UPLOAD_COLUMNS if column not in header
        )
        parsed_rows = (
            []
            if missing_columns
            else [parse_record(header, record) for record in records]
        )
        loaded_rows = [
            (file_id, record_no, *row)
            for record_no, row in enumerate(parsed_rows, 1)
            if row
        ]
        valid_records += loaded_rows
        invalid_records += [
            (file_id, record_no)
            for record_no, row in enumerate(parsed_rows, 1)
            if not row
        ]
        counts = (
            len(loaded_rows),
            parsed_rows.count(None),
            sum(row[-1] is None for row in loaded_rows),
        )
        report.append(
            (
                file_id,
                name,
                "refused" if missing_columns else "accepted",
                missing_columns or None,
                *counts,
            )
        )
    return {"good": valid_records, "bad": invalid_records, "report": report}


@pytest.fixture(scope="module")
def expected(awkward):
    records = read_with_python(awkward["interaction_files"])
    assert len(records["good"]) > 50 and len(records["bad"]) > 50
    return records


def test_load_uploads_quarantines_invalid_records_and_reports_files(
    spark, awkward_dir, expected, tmp_path
):
    assert (
        to_sorted_tuples(load_uploads(spark, awkward_dir, str(tmp_path)))
        == expected["good"]
    )
    assert (
        to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/quarantine"), ["file_id", "record_no"]
        )
        == expected["bad"]
    )
    assert spark.read.csv(f"{tmp_path}/file_report", header=True).count() == len(
        expected["report"]
    )


def test_validation_reports_every_file(spark, awkward_dir, expected):
    assert (
        to_sorted_tuples(updates.validate_interaction_files(spark, awkward_dir))
        == expected["report"]
    )
    assert (
        to_sorted_tuples(
            updates.quarantined_records(spark, awkward_dir), ["file_id", "record_no"]
        )
        == expected["bad"]
    )


@pytest.mark.usefixtures("as_if_huge")
def test_append_uploads_assigns_sequence_numbers_idempotently(
    spark, awkward, expected, tmp_path
):
    existing_rows = to_sorted_tuples(awkward["interactions"])
    new_rows = [
        (seq, *row[2:])
        for seq, row in enumerate(expected["good"], existing_rows[-1][0] + 1)
    ]
    for _ in range(2):
        assert to_sorted_tuples(
            append_uploads(spark, awkward.folder, str(tmp_path), "monday")
        ) == sort_rows(existing_rows + new_rows)


def test_invalid_records_include_raw_text_and_rejection_reason(spark):
    # Synthetic records, deliberately malformed.
    expected_reasons = {
        "a,b": "wrong_field_count",
        "a,,c,d,1,0,": "empty_id",
        "a,b,c,d,yes,0,": "unreadable_correct",
        "a,b,c,d,1,many,": "unreadable_hint_used",
        'a,b,c,d,1,0,,"never closed': "wrong_field_count",
    }
    files_df = create_df(
        spark,
        [(1, "f.csv", "\n".join([HEADER, *expected_reasons]))],
        schemas.INTERACTION_FILES,
    )
    assert (
        dict(
            to_sorted_tuples(
                get_invalid_records(parse_uploads(files_df)), ["record_text", "problem"]
            )
        )
        == expected_reasons
    )


def test_large_file_is_split_across_partitions_and_preserves_record_numbers(spark):
    text = "\n".join(
        [HEADER, *(f"a,b,c,d,1,{record_no}," for record_no in range(1, 20_002))]
    )
    valid_df = get_valid_records(
        parse_uploads(create_df(spark, [(1, "f.csv", text)], schemas.INTERACTION_FILES))
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_pdf = valid_df.select(
            "record_no", "hint_used", spark_partition_id().alias("task")
        ).toPandas()
    assert (
        len(result_pdf) == 20_001
        and (result_pdf.record_no == result_pdf.hint_used).all()
    )
    assert result_pdf.task.nunique() > 1


def test_long_field_with_escaped_quotes_is_parsed_intact(spark):
    answer = 'x"\n,' * 50_000
    text = HEADER + '\na,b,c,"' + answer.replace('"', '""') + '",1,0,\n'
    files_df = create_df(spark, [(1, "f.csv", text)], schemas.INTERACTION_FILES)
    assert get_valid_records(parse_uploads(files_df)).first().student_answer == answer
