"""Explicit schemas for the input tables. Schema inference is not used."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TINY = ByteType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_INSTANT = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ANSWERS = _schema(
    answer_id=_LONG,
    question_id=_LONG,
    user_id=_LONG,
    is_correct=_TINY,
    correct_answer=_TINY,
    answer_value=_TINY,
)
TEST_ANSWERS = _schema(
    answer_id=_LONG, question_id=_LONG, user_id=_LONG, is_correct=_TINY
)
ANSWER_META = _schema(
    answer_id=_LONG,
    date_answered=_TEXT,
    confidence=_DOUBLE,
    group_id=_LONG,
    quiz_id=_LONG,
    scheme_of_work_id=_LONG,
)
QUESTION_META = _schema(question_id=_LONG, subject_ids=_TEXT)
SUBJECT_META = _schema(
    subject_id=_LONG, subject_name=_TEXT, parent_id=_TEXT, subject_level=_INT
)
STUDENT_META = _schema(
    user_id=_LONG, gender=_INT, date_of_birth=_TEXT, premium_pupil=_INT
)

QUESTION_BANK = _schema(
    bank_pos=_LONG,
    question_id=_TEXT,
    skill_id=_TEXT,
    question_text=_TEXT,
    answer=_TEXT,
    answer_type=_TEXT,
    difficulty=_INT,
    misconception_rules=_TEXT,
)
INTERACTIONS = _schema(
    seq=_LONG,
    student_id=_TEXT,
    question_id=_TEXT,
    skill_id=_TEXT,
    student_answer=_TEXT,
    correct=_INT,
    hint_used=_INT,
    attempted_at=_INSTANT,
)
SUBMISSIONS = _schema(
    submission_id=_LONG,
    student_id=_TEXT,
    question_id=_TEXT,
    student_answer=_TEXT,
    hint_level=_INT,
    submitted_at=_INSTANT,
)
PRACTICE_ACTIONS = _schema(
    action_id=_LONG,
    session_id=_TEXT,
    student_id=_TEXT,
    action_type=_TEXT,
    question_id=_TEXT,
    student_answer=_TEXT,
    acted_at=_INSTANT,
)
INTERACTION_FILES = _schema(file_id=_LONG, file_name=_TEXT, csv_text=_TEXT)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: list[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingColumnsError` if any required columns are missing, listing all of them."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(source, missing)
