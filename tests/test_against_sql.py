"""Tests that named queries return the same rows as their reference SQL, where it exists."""

import re
from importlib import resources

import pytest

from chalkline.plans import sql
from chalkline.plans.catalog import NAMED_QUERIES
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    check_declared_columns,
)

QUERIES_WITH_SQL = sorted(
    name
    for name in NAMED_QUERIES
    if resources.files(sql).joinpath(f"{name}.sql").is_file()
)

# One query for each join salting or window slicing strategy in the library.
SCALE_SENSITIVE_QUERIES = [
    "class_gradebook",
    "dataset_summary",
    "hint_levels",
    "history_features",
    "mastery_timeline",
    "modeling_table",
    "monthly_backtest",
    "question_discrimination",
    "recommend_next",
    "retry_outcomes",
    "roc_auc",
    "student_history",
    "subject_tree_rollup",
    "unseen_questions",
]


def assert_query_matches_sql(spark, name, data_dir):
    result_df = check_declared_columns(name, NAMED_QUERIES[name](spark, data_dir))
    assert_same_rows(result_df, run_sql(data_dir, sql.load_statement(name)))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


@pytest.mark.parametrize(
    "name",
    ["hardest_questions", "stable_misconceptions", "subject_rankings", "tutor_turns"],
)
def test_query_matches_sql_when_many_rows_pass_thresholds(spark, medium_dir, name):
    assert_query_matches_sql(spark, name, medium_dir)
