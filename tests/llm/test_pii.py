"""Tests that PII spans match a plain regex reference implementation. All addresses and numbers are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from chalkline.llm import pii
from tests.helpers import create_df, to_sorted_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
)


def extract_digits(match):
    return [int(character) for character in match if character in "0123456789"]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


CORE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(CORE_PII_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def collect_pii_spans(spark, texts):
    return collect_sorted_by_id(
        pii.find_pii(
            create_documents_df(spark, texts).withColumn("spans", lit("stale"))
        ),
        "spans",
    )


def test_core_pii_spans_match_reference_on_random_text(spark):
    fragments = [
        *"a1 .-_@+()\n😀é",
        "a@b.c",
        "0255.",
        "256.",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*fragments, "12345", "sku "], k=rng.randrange(25)))
        for _ in range(4000)
    ] + EDGE_CASE_TEXTS
    for text, spans in zip(texts, collect_pii_spans(spark, texts), strict=True):
        assert [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in CORE_PII_PATTERNS
        ] == find_reference_spans(text), text


def test_long_runs_and_many_spans_avoid_quadratic_time_and_stack_overflow(spark):
    texts = [
        "1" * 500_000,
        "1 " * 300_000,
        "a" * 500_000 + "@",
        "+1" + "(" * 500_000,
        "a@" + "b." * 200_000,
    ]
    *long_run_spans, email_spans = collect_pii_spans(
        spark, [*texts, "é a@b.cd" * 30_000]
    )
    assert [*map(len, long_run_spans)] == [0, 0, 0, 0, 1]
    assert [(span["start"], span["byte_end"]) for span in email_spans] == [
        (8 * n + 2, 9 * n + 9) for n in range(30_000)
    ]


def test_detection_validates_checksums_and_scores_by_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.85)],
        "IBAN: GB82WEST12345698765432": [("iban", 1.0)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "Their SSN is 123-45-6789.": [("ssn", 0.65)],
        "Their SSN is 666-45-6789.": [],
        "Part 123-45-6789": [],
        "(555) 010-4477 is my mobile": [("local_phone", 0.65)],
        "Call about order 555-010-4477": [],
        "born on 3.4.1990": [("birth_date", 0.55)],
        "server 10.0.0.1": [("ip", 1.0)],
        "version 10.0.0.1": [("ip", 0.5)],
        "from 2001:db8:0:0:8:800:200C:417A.": [("ipv6", 0.75)],
        "client [2001:db8::1]:443": [("ipv6", 1.0)],
        "12:30:45, a[1::2], std::cafe::add, 1::2::3, 00:00:5e:00:53:01, 1:2:3:4:5:6:7:8:9": [],
    }
    actual = [
        [(span["kind"], span["score"]) for span in spans]
        for spans in collect_pii_spans(spark, list(cases))
    ]
    assert dict(zip(cases, actual)) == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = [
        ("é a@b.cd, 😀 +1 4111 1111 1111 1111!", "é [EMAIL], 😀 +1 [RUN_ON_CARD]!"),
        (
            "+1 (555) 010-4477 4111111111111111 1.2.3.4",
            "[RUN_ON_PHONE] [RUN_ON_CARD] [IP]",
        ),
        ("x1.2.3.4y@5.6.7.8.org then 4111-1111-1111-1111", "[EMAIL] then [CARD]"),
        *[("+44 20 7946 0958", "[PHONE]")] * 2,
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
    ]
    docs_df = create_df(
        spark, [(None, *case) for case in cases], f"{DOCS_SCHEMA}, spans string"
    )
    redacted_rows = to_sorted_tuples(pii.redact_pii(docs_df))
    assert len(redacted_rows) == len(cases) and [row[1] for row in redacted_rows] == [
        row[2] for row in redacted_rows
    ]
