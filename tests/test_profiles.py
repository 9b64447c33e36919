"""Test edge cases of the answer-log profiles and the accuracy of the approximate profiles."""

import pytest
from pyspark.sql.functions import col

from chalkline.operators.answers import (
    QUARTILES,
    question_accuracy_bins,
    student_attempt_bins,
)
from chalkline.operators.distribution import exact_quantiles
from chalkline.operators.hierarchy import subject_tree_rollup
from chalkline.plans import profile
from chalkline.plans.sql import load_statement
from chalkline.sources import schemas
from tests.helpers import create_df, get_physical_plan, run_sql, to_sorted_tuples


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def collect_nonempty_bins(bins):
    return {label: count for _, label, count in bins.collect() if count}


def test_bin_upper_bound_is_inclusive(spark):
    students = create_df(spark, [(10,), (11,), (1000,), (1001,)], "attempts bigint")
    assert collect_nonempty_bins(student_attempt_bins(students)) == {
        "1-10": 1,
        "11-25": 1,
        "501-1000": 1,
        "1000+": 1,
    }
    questions = create_df(
        spark, [(0.0,), (3 / 10,), (21 / 30,), (1.0,)], "accuracy double"
    )
    assert collect_nonempty_bins(question_accuracy_bins(questions)) == {
        "0-10%": 1,
        "20-30%": 1,
        "60-70%": 1,
        "90-100%": 1,
    }


def test_quartiles_are_interpolated(spark):
    rows = [*(("four", value) for value in (1.0, 2.0, 3.0, 10.0)), ("one", 7.0)]
    quartiles = exact_quantiles(
        create_df(spark, rows, "measure string, value double"),
        ["four", "one", "none"],
        QUARTILES,
    )
    assert to_sorted_tuples(quartiles) == [
        (1.75, 2.5, 4.75, 7.0, 7.0, 7.0, None, None, None)
    ]


def test_rollup_handles_deep_hierarchy_and_long_cycle(spark):
    chain = [(n, None, str(n - 1)) for n in range(1, 41)]
    cycle = [(100 + n, None, str(100 + (n + 1) % 21)) for n in range(21)]
    questions = create_df(
        spark,
        [(1, 10, 5), (2, 4, 1)],
        "question_id bigint, attempts bigint, correct bigint",
    )
    tags = create_df(spark, [(1, "[40]"), (2, "[107]")], schemas.QUESTION_META)
    rollup = subject_tree_rollup(
        questions, tags, create_df(spark, chain + cycle, schemas.SUBJECT_META)
    )
    assert to_sorted_tuples(rollup) == [
        *((n, 1, 40 - n, 10, 5, 0.5) for n in range(1, 41)),
        *((100 + n, None, 20, 4, 1, 0.25) for n in range(21)),
    ]


def test_approx_summary_rank_error_is_within_one_percent(spark, folder):
    summary = profile.approx_dataset_summary(spark, folder).first()
    exact = run_sql(folder, load_statement("dataset_summary")).to_pylist()[0]
    for name in (
        "n_rows",
        "n_correct",
        "overall_accuracy",
        "n_students",
        "n_questions",
    ):
        assert summary[name] == pytest.approx(exact[name])
    students = run_sql(folder, load_statement("student_stats")).to_pandas()
    questions = run_sql(folder, load_statement("question_stats")).to_pandas()
    measures = {
        "student_attempt": students.attempts,
        "question_attempt": questions.attempts,
        "question_accuracy": questions.accuracy,
    }
    for measure, values in measures.items():
        for name, quantile in QUARTILES.items():
            estimate = summary[f"{measure}_{name}"]
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )


def test_approx_subject_reach_is_within_five_percent(spark, folder):
    actual = to_sorted_tuples(profile.approx_subject_reach(spark, folder))
    exact = run_sql(folder, load_statement("subject_reach"))
    assert [row[:2] for row in actual] == [row[:2] for row in to_sorted_tuples(exact)]
    for estimates, counts in zip(actual, to_sorted_tuples(exact)):
        assert estimates[2:] == pytest.approx(counts[2:], rel=0.05)


def test_profiles_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_physical_plan(
        profile.student_stats(spark, small_dir).where(col("user_id") == 7)
    )
    assert "ReadSchema: struct<user_id:bigint,is_correct:tinyint>" in plan
    assert "EqualTo(user_id,7)" in plan
