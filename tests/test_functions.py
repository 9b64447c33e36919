"""Test column expressions against hand-computed expected values."""

from datetime import datetime, timezone

from pyspark.sql.functions import col

from chalkline.functions.dates import iso_instant, leading_year
from chalkline.functions.numeric import to_three_places
from chalkline.functions.tags import subject_tags
from chalkline.functions.text import digits_as_id, first_number, is_blank
from tests.helpers import create_df


def assert_function_outputs(spark, column_fn, cases, input_type="string"):
    df = create_df(spark, [(value,) for value in cases], f"given {input_type}")
    actual = (
        df.select("given", column_fn(col("given")).alias("found")).toArrow().to_pylist()
    )
    assert {row["given"]: row["found"] for row in actual} == cases


def test_subject_tags_parses_valid_lists(spark):
    cases = {
        "[10, 147, 985]": [10, 147, 985],
        " [\t10,10 ,-3, ] ": [10, 10, -3],
        "[None, '7', \"08\", 147.99]": [7, 8, 147],
        "[999999999999999999]": [999999999999999999],
        str(list(range(20_000))): list(range(20_000)),
    }
    assert_function_outputs(spark, subject_tags, cases)


def test_subject_tags_returns_no_tags_for_empty_or_malformed_input(spark):
    inputs = [
        None,
        "",
        "[]",
        "[,]",
        "[1 2]",
        "[1,,2]",
        "[1, 2",
        "(1)",
        "1",
        "['1\"]",
        "['1.0']",
        "[1]\n",
        f"[{10**18}]",
    ]
    assert_function_outputs(spark, subject_tags, dict.fromkeys(inputs, []))


def test_first_number(spark):
    cases = {
        "3/4": 3.0,
        ".5": 5.0,
        "1,000": 1.0,
        "1e3": 1.0,
        "x = -2.50 cm": -2.5,
        "none": None,
        None: None,
    }
    assert_function_outputs(spark, first_number, cases)


def test_is_blank_handles_unicode_whitespace(spark):
    blank = [None, "", "\t\n\N{NO-BREAK SPACE}\N{EM SPACE}"]
    non_blank = ["\N{ZERO WIDTH SPACE}", " 0"]
    assert_function_outputs(
        spark, is_blank, dict.fromkeys(blank, True) | dict.fromkeys(non_blank, False)
    )


def test_digits_as_id_accepts_only_digits(spark):
    assert_function_outputs(
        spark,
        digits_as_id,
        {
            "007": 7,
            "NULL": None,
            " 7": None,
            "7\n": None,
            "-7": None,
            "7.0": None,
            None: None,
        },
    )


def test_leading_year_requires_valid_date(spark):
    cases = {
        "2012-02-29 x": 2012,
        "1500-01-01": 1500,
        "2011-02-29": None,
        "2011-2-1": None,
        "01/02/2011": None,
    }
    assert_function_outputs(spark, leading_year, cases)


def test_iso_instant_parses_valid_timestamps_to_utc(spark):
    def utc(*parts):
        return datetime(*parts, tzinfo=timezone.utc)

    cases = {
        "2025-03-01T10:00:00": utc(2025, 3, 1, 10),
        "2025-03-01T10:00:00.25Z": utc(2025, 3, 1, 10, 0, 0, 250_000),
        "2025-03-01T10:00:00+05:45": utc(2025, 3, 1, 4, 15),
        "2025-03-01T10:00:00-00:30": utc(2025, 3, 1, 10, 30),
        **dict.fromkeys(
            [
                "2025-02-29T10:00:00Z",
                "2025-03-01T10:00:60",
                "2025-03-01T10:00Z",
                "2025-03-01",
                "",
                None,
            ]
        ),
    }
    assert_function_outputs(spark, iso_instant, cases)


def test_to_three_places_rounds_half_to_even(spark):
    assert_function_outputs(
        spark, to_three_places, {0.0625: 0.062, 0.1875: 0.188, 5 / 7: 0.714}, "double"
    )
