"""Small edge-case versions of all input tables, with skew, ties, duplicates and malformed values.

All students, questions and corrupted values are synthetic test data.
"""

import csv
import io
import random
from datetime import datetime, timedelta, timezone
from itertools import cycle

from chalkline.functions.text import BYTE_ORDER_MARK
from chalkline.sources.uploads import UPLOAD_COLUMNS
from tests.helpers import write_table

START_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)

_TAG_LISTS = [
    "[1, 2, 4]",
    "[1, 3, 5, 6, 7, 8]",
    " [ 1,2,\t4 , ] ",
    "[1, 2, 2, 99]",
    "['1', \"3\", 5.0, None]",
    "[9]",
    "[1, 12]",
    "[-1]",
    "[]",
    "[None]",
    None,
    "(1, 2)",
    "[1, 2",
    "[1,, 2]",
    "[1, x]",
    "7",
    "[1, 2]\n",
    "[1, 13]",
    "[1, 14]",
]
_SUBJECTS = [
    (1, "Maths", "NULL", 0),
    (2, 'Number, "basic" ', "1", 1),
    (3, "G\N{LATIN SMALL LETTER E WITH ACUTE}o", "1", 1),
    (4, "Two\nlines", "2", 2),
    (5, None, "003", 2),
    (6, "back\\slash", "5", 3),
    (7, "Deep", "6", 4),
    (8, "Deeper", "7", None),
    (9, "Loop a", "10", 1),
    (10, "Loop b", "11", 1),
    (11, "Loop c", "9", 1),
    (12, "Below loop", "9", 2),
    (13, "Own parent", "13", 1),
    (14, "Orphan", "500", 1),
    (15, "Junk", " 1", 1),
    (16, "None", None, 0),
]
_BIRTH_DATES = [
    "2010-03-01 00:00:00.000",
    "2011-12-31",
    "2012-02-29x",
    "1900-01-01 00:00:00.000",
    "2011-02-30 00:00:00.000",
    " 2010-03-01",
    "2010-3-1",
    "28/08/2009",
    "unknown",
    "",
    None,
]
_QUESTIONS_WITH_ANSWERS = [
    ("What is the mean of 3 and 5?", "4", "numeric"),
    ("Average of one: 7", "x = 0.5 cm", " NUMERIC\t"),
    ("Work out 1/2 + 1/4", "0.75", "numeric"),
    ("Solve for X: 2x = 8", "no number", "numeric"),
    ("Pick one.\nA) 1  B) 2", "B", "multiple_choice"),
    ('Name the "middle", please', " Median", "essay"),
    ("The probability of heads?", None, None),
    (None, "10000000000", "numeric"),
]
_STUDENT_ANSWERS = [
    "4",
    "4.01",
    " about 4.00, I think",
    "0.51",
    "0.5",
    "3/4",
    "0.75",
    "b)",
    "B.",
    "(B)",
    "MEDIAN\N{NO-BREAK SPACE}",
    "10000000001",
    "no idea",
    "-4",
    'say "4",\r\nplease',
    "NULL",
    "",
    " \t",
    "\N{NO-BREAK SPACE}\n",
    None,
]
_SKILLS = ["averages", "averages", "Fraction_Sums", "equations", "probability", "bank"]
_STUDENTS = ["guest"] * 6 + [
    "ann",
    "Ann",
    "ann ",
    "007",
    "7",
    "bo",
    "cy",
    "di",
    "\N{GRINNING FACE}",
    "\N{EURO SIGN}",
]
_UPLOAD_TIMES = [
    "2025-03-01T10:00:00Z",
    "2025-03-01T10:00:00.123456+02:00",
    "2025-03-01T23:59:59.5-23:30",
    "2025-03-01T10:00:00",
    "2025-02-30T10:00:00Z",
    "2025-03-01T24:00:00Z",
    "2025-03-01 10:00:00",
    "2025-03-01T10:00:00.1234567Z",
    "soon",
    "",
]


def write_edge_case_tables(data_dir, seed=11, quiz_scale=1):
    """Write all input tables; ``quiz_scale`` scales the number of answers, students and questions in the quiz tables."""
    rng = random.Random(seed)
    for name, rows in {
        **_generate_quiz_tables(rng, quiz_scale),
        **_generate_tutor_tables(rng),
    }.items():
        rng.shuffle(rows)
        write_table(data_dir, name, rows)


def _generate_quiz_tables(rng, scale):
    def generate_answer(answer_id, n_students, n_questions):
        student_id = 1 if rng.random() < 1 / 3 else rng.randrange(n_students * scale)
        question_id = 0 if rng.random() < 1 / 3 else rng.randrange(n_questions * scale)
        correct_option = 1 + (question_id + (question_id == 3 and answer_id % 2)) % 4
        is_correct = rng.random() < 0.1 + 0.1 * (student_id % 5) + 0.15 * (
            question_id % 4
        )
        selected_option = (
            correct_option
            if is_correct and rng.random() < 0.98
            else rng.choice([2, 2, 2, 2, 1, 3, 4])
        )
        return (
            2**40 + answer_id,
            question_id,
            student_id,
            int(is_correct),
            correct_option,
            selected_option,
        )

    def generate_date():
        day = f"2023-{rng.randint(1, 4):02d}-{rng.randint(10, 28)}"
        return rng.choice(
            [f"{day} {rng.randrange(24):02d}:05:00.000"] * 8 + [day, None]
        )

    answer_ids = [2**40 + rng.randrange(1900) for _ in range(2500)] + [None, None]
    return {
        "answers": [generate_answer(i, 30, 24) for i in range(1500 * scale)]
        + [(5, 777, 888, 1, 2, 2)],
        "test_answers": [
            generate_answer(i, 36, 30)[:4] for i in range(1490 * scale, 1800 * scale)
        ],
        "answer_meta": [
            (i, generate_date(), rng.choice([None, 50.0]), 1, 2, rng.choice([None, 3]))
            for i in answer_ids
        ],
        "question_meta": [
            *zip(range(22 * scale), cycle(_TAG_LISTS)),
            (26 * scale, "[1, 55, 66]"),
        ],
        "subject_meta": list(_SUBJECTS),
        "student_meta": [
            (
                s,
                rng.choice([0, 1, 2, None]),
                _BIRTH_DATES[s % len(_BIRTH_DATES)],
                rng.choice([0, 1, None]),
            )
            for s in [*range(27 * scale), 33 * scale, 99 * scale]
        ],
    }


def _generate_tutor_tables(rng):
    question_bank = [
        (
            3 * pos,
            f"q{pos % 38}",
            rng.choice(_SKILLS),
            *rng.choice(_QUESTIONS_WITH_ANSWERS),
            rng.choice([1, 1, 2, 3, None]),
        )
        for pos in range(42)
    ]
    skill_by_question = {row[1]: row[2] for row in question_bank}

    def sample_question_id():
        return rng.choice(["q1"] * 20 + [*skill_by_question, "gone", "Q1"])

    def generate_timestamp():
        return START_TIME + timedelta(minutes=rng.randrange(60))

    def generate_attempt(student_id, question_id, skill_id=None, correct=None):
        skill_id = skill_id or skill_by_question.get(question_id, "retired")
        correct = rng.choice([0, 1, 1]) if correct is None else correct
        attempted_at = generate_timestamp() if rng.random() < 0.95 else None
        return (
            student_id,
            question_id,
            skill_id,
            rng.choice(_STUDENT_ANSWERS),
            correct,
            rng.choice([0, 0, 1, 2, 9]),
            attempted_at,
        )

    attempts = [
        generate_attempt(rng.choice(_STUDENTS), sample_question_id())
        for _ in range(500)
    ]
    attempts += [
        generate_attempt("saw one skill", row[1], "equations")
        for row in question_bank
        if row[2] == "equations"
    ]
    attempts += [
        generate_attempt(student_id, q, correct=1)
        for student_id in ("saw all", "saw all and more")
        for q in skill_by_question
    ]
    attempts += [generate_attempt("saw all and more", "gone", correct=0)]
    submissions = [
        (
            i,
            rng.choice([*_STUDENTS, "new"]),
            sample_question_id(),
            rng.choice(_STUDENT_ANSWERS),
            rng.randint(1, 6),
            generate_timestamp(),
        )
        for i in range(250)
    ]
    action_types = ["submit"] * 4 + ["hint"] * 5 + ["next", "Hint", "dashboard"]
    actions = [
        (
            i,
            rng.choice(["kiosk"] * 5 + list("abcdefghij")),
            rng.choice([*_STUDENTS, "new", "saw all and more"]),
            rng.choice(action_types),
            sample_question_id(),
            rng.choice(_STUDENT_ANSWERS),
            generate_timestamp(),
        )
        for i in range(450)
    ] + [(999, "idle", "only looks", "dashboard", "q1", None, START_TIME)]
    return {
        "question_bank": question_bank,
        "interactions": [(2 * seq, *row) for seq, row in enumerate(attempts)],
        "submissions": submissions + submissions[:20] + [submissions[3]] * 100,
        "practice_actions": actions + actions[:60],
        "interaction_files": [
            (i, f"upload {i % 20}.csv", text)
            for i, text in enumerate(_generate_uploads(rng))
        ],
    }


def _generate_uploads(rng):
    header = ",".join(UPLOAD_COLUMNS)
    csv_texts = [
        "",
        BYTE_ORDER_MARK,
        "\n\r\n",
        header,
        f" {header}",
        f'\n{header}\n""\n \na,b,c,,1,0,',
    ]
    for _ in range(25):
        columns = rng.sample(
            [*UPLOAD_COLUMNS, "note, extra", "correct"], rng.choice([9, 9, 9, 8])
        )
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(columns)
        for _ in range(rng.randrange(25)):
            values = {
                "student_id": rng.choice([*_STUDENTS, ""]),
                "student_answer": rng.choice([*_STUDENT_ANSWERS, '"', "a\n\nb"]),
                "correct": rng.choice(["0", "1"] * 8 + ["yes", " 1"]),
                "hint_used": rng.choice(
                    ["0", "007", "3"] * 6 + ["-1", "1234567890", "2\n", ""]
                ),
                "timestamp": rng.choice(_UPLOAD_TIMES),
            }
            record = [values.get(name, f"some {name}") for name in columns]
            writer.writerow(
                rng.choice([record] * 12 + [record[:4], [*record, "more"], []])
            )
        csv_texts.append(rng.choice(["", BYTE_ORDER_MARK]) + buffer.getvalue())
    return [*csv_texts, csv_texts[-1]]
