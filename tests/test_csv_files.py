"""Tests that CSV ingestion maps columns by name, preserves values and never silently nulls a field. All files are synthetic."""

import re
from datetime import datetime, timezone

import pytest

from chalkline.functions.text import BYTE_ORDER_MARK
from chalkline.jobs.ingest import import_csv, load_metadata_files
from chalkline.operators.metadata import profile_columns
from chalkline.session import changed_settings, get_shuffle_partitions, small_tasks
from chalkline.sources import csv_files, schemas
from chalkline.sources.results import ResultFolder
from tests.helpers import create_df, get_physical_plan, to_sorted_tuples

BANK_HEADER = ",".join(csv_files.BANK_COLUMNS)


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(text, name="delivered.csv"):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write_csv


def test_answer_logs_map_columns_by_name_and_preserve_64_bit_ids(spark, csv_file):
    train_path = csv_file(
        f"AnswerValue,UserId,IsCorrect,AnswerId,QuestionId,CorrectAnswer\n3,2,0,{2**62},1,4\n"
    )
    test_path = csv_file("QuestionId,UserId,AnswerId,IsCorrect\n5,6,7,1\n", "test.csv")
    assert to_sorted_tuples(
        csv_files.read_answer_logs(spark, train_path, test_path)
    ) == [
        ("test", 7, 5, 6, 1, None, None),
        ("train", 2**62, 1, 2, 0, 4, 3),
    ]


@pytest.mark.parametrize("record", ["1,,3,1", "1,two,3,1", "1,2.5,3,1", "1,2,3"])
def test_malformed_answer_log_record_raises(spark, csv_file, record):
    answers_df = csv_files.read_test_answers(
        spark, csv_file(f"QuestionId,UserId,AnswerId,IsCorrect\n{record}\n")
    )
    with pytest.raises(Exception, match="is empty|MALFORMED_RECORD|FAILED_READ_FILE"):
        answers_df.collect()


@pytest.mark.parametrize(
    "texts",
    [
        [
            "007",
            "0.50",
            "NULL",
            " padded\t",
            'a "b", c',
            "back\\slash\\",
            '\\"',
            "#1",
            "\N{GRINNING FACE}",
            '""',
            None,
        ],
        [
            "two\nlines",
            "two\r\nlines",
            "two\rlines",
            "\n",
            " ",
            '"\n"',
            "ends in \\",
            '""',
            None,
        ],
    ],
)
def test_question_bank_text_round_trips_through_csv(spark, tmp_path, texts):
    rows = [
        (pos, f"0{pos}", "skill", text, text, text, pos or None, text)
        for pos, text in enumerate(texts)
    ]
    bank_df = create_df(spark, rows, schemas.QUESTION_BANK)
    folder = ResultFolder(str(tmp_path))
    folder.csv("bank", bank_df.select(*reversed(bank_df.columns)))
    assert (
        to_sorted_tuples(csv_files.read_question_bank(spark, folder.path("bank")))
        == rows
    )


def test_error_lists_all_missing_columns(spark, csv_file):
    with pytest.raises(schemas.MissingColumnsError) as exc_info:
        csv_files.read_question_bank(
            spark, csv_file("question_id,question_text,answer_type,difficulty\n")
        )
    assert exc_info.value.missing == ["skill_id", "answer"]


def test_numbers_rows_in_file_order_and_preserves_extra_columns(spark, csv_file):
    path = csv_file(
        f"{BANK_HEADER},author\n"
        + "".join(f"q{n},s,text,1,numeric,2.0,kim\n" for n in range(1, 301))
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        bank_df = csv_files.read_question_bank(spark, path)
    actual = to_sorted_tuples(
        bank_df, ["bank_pos", "question_id", "difficulty", "author"]
    )
    assert actual == [(n, f"q{n}", 2, "kim") for n in range(1, 301)]


def test_import_csv_creates_table_and_rejects_overwrite(spark, csv_file, tmp_path):
    path = csv_file(
        "student_id,question_id,skill_id,student_answer,correct,hint_used,timestamp\n"
        "007,q1,s,0.50,1,0,2025-01-02 03:04:05\n"
        "007,q2,s,,0,2,yesterday\n"
    )
    assert to_sorted_tuples(
        import_csv(spark, "interactions", path, f"{tmp_path}/tables")
    ) == [
        (
            1,
            "007",
            "q1",
            "s",
            "0.50",
            1,
            0,
            datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc),
        ),
        (2, "007", "q2", "s", None, 0, 2, None),
    ]
    with pytest.raises(Exception, match="already exists"):
        import_csv(spark, "interactions", path, f"{tmp_path}/tables")


def test_metadata_load_strips_bom_and_parses_null_literals(spark, csv_file, tmp_path):
    csv_by_table = {
        "subject_meta": "SubjectId,Name,ParentId,Level\n3,NULL,NULL,0\n4,Sums,3,1\n",
        "student_meta": 'user_id,gender,date_of_birth,premium_pupil\n1,2,"?\n?",1.0\n',
    }
    paths = {
        table: csv_file(BYTE_ORDER_MARK + text, f"{table}.csv")
        for table, text in csv_by_table.items()
    }
    profile_df = load_metadata_files(spark, paths, f"{tmp_path}/typed")
    assert ("subject_meta", "parent_id", 2, 1, 1) in to_sorted_tuples(profile_df)
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/typed/subject_meta")) == [
        (3, "NULL", None, 0),
        (4, "Sums", 3, 1),
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/typed/student_meta")) == [
        (1, 2, "?\n?", 1)
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_preserves_quoted_newlines_regardless_of_line_ending(spark, csv_file, end):
    path = csv_file(
        end.join(
            [
                "QuestionId,SubjectId",
                '1,"two\r\nlines"',
                '2,"two\nlines\r"',
                "3,plain",
                "4,",
                "",
            ]
        )
    )
    expected = [(1, "two\r\nlines"), (2, "two\nlines\r"), (3, "plain"), (4, None)]
    assert to_sorted_tuples(csv_files.read_question_meta(spark, path)) == expected


def test_multiline_file_does_not_prevent_splitting_other_files(
    spark, csv_file, tmp_path
):
    csv_file(
        "QuestionId,SubjectId\n" + "".join(f"{n},[{n}]\n" for n in range(1, 1000)),
        "large.csv",
    )
    csv_file('QuestionId,SubjectId\r\n0,"[1,\r\n2]"\r\n', "odd [100%] one.csv")
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        questions_df = csv_files.read_question_meta(spark, str(tmp_path))
        assert questions_df.rdd.getNumPartitions() >= 10
        assert to_sorted_tuples(questions_df) == [
            (0, "[1,\r\n2]"),
            *((n, f"[{n}]") for n in range(1, 1000)),
        ]


def test_line_ending_detection_avoids_sort(spark, csv_file):
    assert "Sort" not in get_physical_plan(
        csv_files._detect_line_endings(spark, csv_file("QuestionId,SubjectId\n1,[1]\n"))
    )


@pytest.mark.parametrize("split_bytes", ["300", "1m"])
def test_detects_line_ending_from_header_regardless_of_split_size(
    spark, csv_file, tmp_path, split_bytes
):
    csv_file("QuestionId,SubjectId\r\n" + '1,"a\nb"\n' * 200, "return.csv")
    csv_file(
        "QuestionId,SubjectId\n" + "1,[1]\r\n" * 200 + '2,"a\r\nb"\r\n', "feed.csv"
    )
    csv_file("QuestionId,SubjectId\r\n", "header.csv")
    csv_file("", "empty.csv")
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        groups = csv_files._group_files_by_line_ending(spark, str(tmp_path))
    filenames = {
        line_ending: [file.rpartition("/")[2] for file in files]
        for line_ending, files in groups.items()
    }
    assert filenames == {
        "\r\n": ["return.csv"],
        "\n": ["feed.csv"],
        None: ["header.csv"],
    }


def test_profile_columns_handles_nulls_duplicates_and_empty_tables(spark):
    nan = float("nan")
    schema = "count bigint, value string, share double, blank int"
    rows = [
        (1, "a", 0.0),
        (1, "a", -0.0),
        (None, "A", nan),
        (-(2**63), "", nan),
        (None, None, None),
    ]
    profile_df = profile_columns(
        {
            "odd": create_df(spark, rows, schema),
            "empty": create_df(spark, [], "id bigint"),
        }
    )
    assert to_sorted_tuples(profile_df) == [
        ("empty", "id", 0, 0, 0),
        ("odd", "blank", 5, 0, 0),
        ("odd", "count", 5, 3, 2),
        ("odd", "share", 5, 4, 2),
        ("odd", "value", 5, 4, 3),
    ]


def test_profile_columns_scans_each_column_once_without_expand(awkward):
    answer_meta_df = awkward["answer_meta"]
    plan = get_physical_plan(profile_columns({"answer_meta": answer_meta_df}))
    assert "Expand" not in plan
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        ":".join(column) for column in answer_meta_df.dtypes
    ]


def test_small_tasks_scales_partitions_to_input_and_restores_config(spark):
    original_conf = spark.conf.getAll
    with changed_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1k"}
    ), small_tasks(spark, 2000, 1_000_000):
        assert get_shuffle_partitions(spark) == 500
        assert (
            spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "2000"
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
    assert spark.conf.getAll == original_conf
