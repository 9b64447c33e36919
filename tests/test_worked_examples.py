"""Small hand-computed cases that catch logic errors shared by a query and its SQL equivalent."""

import math

import pytest
from chalkline.operators import classes
from chalkline.operators.answers import question_discrimination, student_stats
from chalkline.operators.grading import grade_submissions
from chalkline.operators.history import learning_curves
from chalkline.operators.metadata import enrich_students
from chalkline.operators.misconceptions import retry_outcomes
from chalkline.operators.priors import student_subject_priors
from chalkline.sources import schemas
from tests.awkward_tables import START_TIME
from tests.helpers import create_df, to_sorted_tuples


@pytest.fixture
def answers(spark):
    """Answers as (question, student, correct). Student 1 answers question 1 twice; all wrong answers pick option 2."""
    rows = [
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, 1),
        (1, 2, 0),
        (2, 2, 1),
        (1, 3, 0),
        (2, 3, 0),
        (3, 4, 1),
    ]
    return create_df(
        spark, [(n, *row, 1, 2 - row[2]) for n, row in enumerate(rows)], schemas.ANSWERS
    )


@pytest.fixture
def answer_meta(spark):
    """Answer metadata with two rows for answer 0 and none for answer 7."""
    rows = [
        (0, "2023-02", 10.0, 9, 9),
        (0, "2023-01", 100.0, 5, 1),
        (1, None, 101.0, 5, 1),
        (2, None, None, 5, 2),
    ]
    rows += [
        (3, None, 75.0, 5, 1),
        (4, None, None, 5, 1),
        (5, None, 25.0, 5, 1),
        (6, None, math.nan, 6, 1),
    ]
    return create_df(spark, rows, schemas.ANSWER_META)


@pytest.fixture
def attempts(spark):
    rows = [("ann", 0, 0), ("ann", 0, 7), ("ann", 1, 1), ("ann", 1, 0), ("bob", 0, 0)]
    interaction_rows = [
        (seq, student, "q", "s", "", *outcome, START_TIME)
        for seq, (student, *outcome) in enumerate(rows)
    ]
    return create_df(spark, interaction_rows, schemas.INTERACTIONS)


def test_discrimination_counts_every_answer(answers):
    # Results vs. rest scores: 1, 1, 0, 0 vs. 1, 1, 1, 0 for question 1; 1, 1, 0 vs. 1, 0, 0 for question 2.
    expected = [
        (1, 4, 0.5, pytest.approx(1 / math.sqrt(3))),
        (2, 3, 2 / 3, pytest.approx(0.5)),
    ]
    assert to_sorted_tuples(question_discrimination(answers)) == expected


def test_students_without_demographics_are_kept(spark, answers):
    student_meta_df = create_df(
        spark,
        [(2, 1, "2010-03-01 00:00:00.000", 0), (9, 2, None, 1)],
        schemas.STUDENT_META,
    )
    actual = to_sorted_tuples(
        enrich_students(student_stats(answers), student_meta_df),
        ["user_id", "accuracy", "gender", "birth_year"],
    )
    assert actual == [
        (1, 1.0, None, None),
        (2, 0.5, 1, 2010),
        (3, 0.0, None, None),
        (4, 1.0, None, None),
    ]


def test_subject_priors_use_leave_one_out_for_train_rows_only(spark, answers):
    question_meta_df = create_df(
        spark, [(1, "[1, 7]"), (2, "[1, 7]"), (3, "[1, 8]")], schemas.QUESTION_META
    )
    test_df = create_df(spark, [(20, 1, 2, 1), (21, 3, 2, 1)], schemas.TEST_ANSWERS)
    actual = to_sorted_tuples(
        student_subject_priors(answers, test_df, question_meta_df)
        .where("user_id = 2")
        .drop("split", "user_id")
    )
    assert actual == [(3, 7, 1, 1.0), (4, 7, 1, 0.0), (20, 7, 2, 0.5), (21, 8, 0, None)]


def test_gradebook_group_results(answers, answer_meta):
    # Group 5 has scores 1, 1, 0.5 and 0, from four answers to question 1 (accuracy 1/2) and two to question 2 (2/3).
    actual = to_sorted_tuples(
        classes.group_results(classes.build_gradebook(answers, answer_meta))
    )
    assert actual == [
        pytest.approx((5, 3, 2, 6, 2 / 3, 0.75, 5 / 9)),
        pytest.approx((6, 1, 1, 1, 0, 0, 2 / 3)),
    ]


def test_confident_errors(answers, answer_meta):
    assert to_sorted_tuples(classes.confident_errors(answers, answer_meta)) == [
        (1, 3, 1 / 3, 100.0, 50.0, 1, 2)
    ]


def test_learning_curves_bucket_attempts_by_powers_of_two(attempts):
    expected = [
        ("s", 1, 1, 2, 2, 0.0, 0.0),
        ("s", 2, 3, 1, 2, 0.5, 4.0),
        ("s", 4, 7, 1, 1, 1.0, 0.0),
    ]
    assert to_sorted_tuples(learning_curves(attempts)) == expected


def test_retry_outcomes(spark, attempts):
    result_df = retry_outcomes(
        attempts, create_df(spark, [(1, "q", "s")], schemas.QUESTION_BANK)
    )
    assert to_sorted_tuples(result_df.drop("misconception_label")) == [
        (1, 2, 2, 1, 1, 0.0),
        (4, 1, 1, 1, 1, 1.0),
    ]


def test_numeric_overflow_matches_only_overflow_with_same_sign(spark):
    bank_rows = [
        (1, "huge", "s", None, "1" * 400, "numeric"),
        (2, "small", "s", None, "7", "numeric"),
    ]
    student_answers = [
        ("huge", "9" * 350),
        ("huge", "-" + "9" * 350),
        ("huge", "7"),
        ("small", "9" * 350),
    ]
    submissions_df = create_df(
        spark,
        [(n, "ann", *row, 1, START_TIME) for n, row in enumerate(student_answers)],
        schemas.SUBMISSIONS,
    )
    graded_df = grade_submissions(
        submissions_df, create_df(spark, bank_rows, schemas.QUESTION_BANK)
    )
    assert to_sorted_tuples(graded_df, ["submission_id", "correct"]) == [
        (0, 1),
        (1, 0),
        (2, 0),
        (3, 0),
    ]
