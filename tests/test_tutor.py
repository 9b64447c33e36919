"""Tests for grading, mastery, hint levels and recommendations using hand-computed cases."""

import shutil
from datetime import timedelta

import pytest

from chalkline.operators.grading import explain_grades
from chalkline.operators.sessions import hint_levels
from chalkline.plans import tutor
from chalkline.plans.sql import load_statement
from chalkline.sources import schemas
from tests.awkward_tables import START_TIME
from tests.helpers import assert_same_rows, create_df, to_sorted_tuples, write_table

GRADING_CASES = [
    ("12.5", "12.5", "numeric", "within_tolerance"),
    ("I make it 12.50 marks", "12.5", "numeric", "within_tolerance"),
    ("4.01", "4", " NUMERIC ", "within_tolerance"),
    ("1,000", "1", "numeric", "within_tolerance"),
    ("10000000001", "10000000000", "numeric", "within_tolerance"),
    ("0.51", "0.5", "numeric", "outside_tolerance"),
    ("3/4", "0.75", "numeric", "outside_tolerance"),
    ("9" * 400, "4", "numeric", "outside_tolerance"),
    ("no idea", "4", "numeric", "no_number_in_answer"),
    ("4", None, "numeric", "no_number_in_key"),
    ("c)", "C.", "multiple_choice", "same_text"),
    ("(C)", "C", "multiple_choice", "different_text"),
    ("C )", "C", "multiple_choice", "different_text"),
    ("\tMode\N{NO-BREAK SPACE}", "mode", "essay", "same_text"),
    ("range", "mode", None, "different_text"),
]


def attempts(spark, rows):
    """Build an interaction log from (student, question, skill, correct, hints) tuples, one minute apart."""
    timestamped_rows = [
        (n, *row[:3], None, *row[3:], START_TIME + timedelta(minutes=n))
        for n, row in enumerate(rows)
    ]
    return create_df(spark, timestamped_rows, schemas.INTERACTIONS)


def test_grading_rules(spark):
    indexed_cases = list(enumerate(GRADING_CASES))
    bank_df = create_df(
        spark,
        [
            (n, f"q{n}", "s", "", answer_key, answer_type)
            for n, (_, answer_key, answer_type, _) in indexed_cases
        ],
        schemas.QUESTION_BANK,
    )
    submissions_df = create_df(
        spark,
        [(n, "ann", f"q{n}", case[0], 1, START_TIME) for n, case in indexed_cases],
        schemas.SUBMISSIONS,
    )
    assert to_sorted_tuples(
        explain_grades(submissions_df, bank_df), ["submission_id", "correct", "reason"]
    ) == [
        (n, int(reason in ("within_tolerance", "same_text")), reason)
        for n, (*_, reason) in indexed_cases
    ]


def test_explanations_match_grades(spark, awkward_dir):
    grades_df = tutor.grade_submissions(spark, awkward_dir).drop(
        "student_id", "skill_id"
    )
    assert_same_rows(tutor.explain_grades(spark, awkward_dir), grades_df)


def test_hint_level_increments_and_resets(spark):
    actions = ["hint", "wrong", "hint", "right", "wrong", "hint", "next", "wrong"]
    rows = [
        (
            n,
            "one",
            "ann",
            action if action in ("hint", "next") else "submit",
            "q",
            action,
            START_TIME,
        )
        for n, action in enumerate(actions)
    ]
    bank_df = create_df(
        spark, [(1, "q", "s", "", "right", "text")], schemas.QUESTION_BANK
    )
    levels_df = hint_levels(create_df(spark, rows, schemas.PRACTICE_ACTIONS), bank_df)
    assert to_sorted_tuples(levels_df, ["action_id", "hint_used"]) == [
        (1, 1),
        (3, 2),
        (4, 0),
        (7, 0),
    ]


def test_fallback_recommendation_is_deterministic_bank_question(spark, awkward):
    first_result, second_result = (
        to_sorted_tuples(tutor.recommend_next(spark, awkward.folder)) for _ in range(2)
    )
    assert first_result == second_result
    assert {row[1] for row in first_result} == {1, 2, 3, 4}
    bank_ids = {row.question_id for row in awkward["question_bank"].collect()}
    assert all(
        row[-1] in bank_ids if row[1] == 4 else row[-1] is None for row in first_result
    )
