"""Test that formatted conversations round-trip losslessly. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from chalkline.llm import chat
from chalkline.llm.tables import SCHEMAS
from tests.helpers import create_df, sort_rows, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>\n",
    "<",
    "|",
    "\\",
    "n",
    "\n",
    "é",
    "😀",
    "assistant",
]


@pytest.fixture(scope="module")
def turns():
    """Generate skewed turns (a third are in conversation 0) with tied turn numbers and duplicate rows."""
    rng = random.Random(2)

    def generate_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))

    rows = [
        (
            rng.choice([0] * 20 + [None, *range(1, 40)]),
            rng.choice([None, *range(30)]),
            rng.choice(["user", "assistant", None, generate_text()]),
            text,
        )
        for text in [
            *(generate_text() for _ in range(900)),
            *EDGE_CASE_TEXTS,
            "long " * 300_000,
        ]
    ]
    return rows + rows[:50]


def group_turns_by_conversation(turns):
    grouped = {}
    for conv_id, turn, role, text in turns:
        grouped.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [row[2:] for row in sorted(rows)] for conv_id, rows in grouped.items()
    }


def test_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "é <|im_end|>"), (1, 0, "user", "Hi")]
    (row,) = chat.format_conversations(
        create_df(spark, rows, SCHEMAS["conversations"])
    ).collect()
    assert (
        row.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\né <\\|im_end|><|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["é <\\|im_end|>"]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("part_bytes", [chat.PART_BYTES, 2000])
def test_conversations_round_trip_with_and_without_splitting(spark, turns, part_bytes):
    turns_df = (
        create_df(spark, turns, SCHEMAS["conversations"])
        .withColumn("part", lit("mine"))
        .repartition(3)
    )
    formatted_df = chat.format_conversations(turns_df, part_bytes=part_bytes)
    expected = group_turns_by_conversation(turns)
    parts = formatted_df.orderBy("part").collect()
    for conv_id, expected_turns in expected.items():
        text = "".join(part.text for part in parts if part.conv_id == conv_id)
        assert chat.parse_turns(text) == expected_turns and text.count("<|") == 2 * len(
            expected_turns
        )
    assert (sum(part.conv_id == 0 for part in parts) > 5) == (part_bytes == 2000)

    def build_digest_row(conv_id, expected_turns):
        full_text = "".join(f"{role}\n{text}\n" for role, text in expected_turns)
        loss_text = "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        n_chars = sum(len(part.text) for part in parts if part.conv_id == conv_id)
        return (
            conv_id,
            len(expected_turns),
            digests[0],
            len(loss_text),
            digests[1],
            n_chars,
        )

    assert to_sorted_tuples(
        chat.compute_conversation_digests(formatted_df)
    ) == sort_rows(build_digest_row(*item) for item in expected.items())
