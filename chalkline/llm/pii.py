"""Detect and redact PII using only built-in column functions, in a single scan without a shuffle.

A regular expression finds candidate spans, a validator confirms them, and context words raise or lower their score.
The patterns are possessive and match only from the start of a run of their characters, so that a long text
takes linear time and cannot overflow the stack.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    greatest,
    instr,
    isnotnull,
    least,
    length,
    lit,
    log2,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    rint,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from chalkline.llm.tasks import to_valid_utf8

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.25

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_PLAIN_CARD = "(?<![0-9])[0-9]{4}(?:[0-9]{11,12}|(?:[ -][0-9]{4}){3})(?![0-9])"
_IP_CONTEXT_WORDS = "ip|address|host|server|client|login"
_CARD_CONTEXT_WORDS = "card|credit|debit|visa|mastercard|amex"
_PHONE_CONTEXT_WORDS = "phone|telephone|tel|call|mobile|fax"
_NEGATIVE_CONTEXT_WORDS = "version|order|invoice|serial|tracking|isbn|sku"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``cue`` is a cheap prefilter pattern that every text with a match contains, ``score`` is the base score of a valid
    match without any context, and ``context`` is a regex alternation of the words that boost the score.
    """

    kind: str
    pattern: str
    score: float
    context: str
    is_valid: Callable[[Column], Column] = isnotnull
    cue: str = "[0-9]"


def passes_luhn(match: Column) -> Column:
    """Check whether the match has 12 to 19 digits and a valid Luhn check digit."""

    def has_valid_checksum(digits: Column) -> Column:
        values = transform(
            split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
        )
        return (
            aggregate(
                values,
                lit(0),
                lambda acc, value: acc + value - 9 * (value > 9).cast("int"),
            )
            % 10
            == 0
        )

    return _let(
        _extract_digits(match),
        lambda digits: when(length(digits).between(12, 19), has_valid_checksum(digits)),
    )


def passes_mod_97(match: Column) -> Column:
    """Check whether the match is an IBAN of 15 to 34 characters with valid ISO 7064 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = instr(lit(string.digits + string.ascii_uppercase), character) - 1
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def is_ipv6(match: Column) -> Column:
    """Check for eight groups, or one ``::`` and three to seven groups; fewer are more likely slice syntax in code."""
    n_groups = regexp_count(match, lit(_HEXTET))
    n_gaps = regexp_count(match, lit("::"))
    return when(n_gaps == 0, n_groups == 8).otherwise((n_gaps == 1) & (n_groups < 8))


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|mail|contact|write",
        cue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        _IP_CONTEXT_WORDS,
        lambda match: match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    Recognizer("card", "[0-9](?:[ -]?[0-9])++", 0.8, _CARD_CONTEXT_WORDS, passes_luhn),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _PHONE_CONTEXT_WORDS,
        lambda match: length(_extract_digits(match)).between(9, 15),
    ),
    # The patterns above absorb a number adjacent to a card or phone number, which makes the match fail validation.
    Recognizer(
        "run_on_card",
        f"(?<=[0-9][ -]){_PLAIN_CARD}|{_PLAIN_CARD}(?=[ -][0-9])",
        0.6,
        _CARD_CONTEXT_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "run_on_phone",
        r"\+[0-9]{1,3}[ .-]\(?[0-9]{2,3}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?=[ ().-]++[0-9])",
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.85,
        "iban|account|bank|transfer",
        passes_mod_97,
    ),
    Recognizer(
        "ipv6",
        rf"(?<![\w:]){_HEXTET}(?:::?{_HEXTET}){{2,7}}+(?![:.]?\w)",
        0.75,
        f"ipv6|{_IP_CONTEXT_WORDS}",
        is_ipv6,
        cue=":[0-9A-Fa-f]",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        "ssn|social security",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        0.2,
        "born|birth|birthday|dob",
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column of valid matches scoring at least ``min_score``, sorted by start and then by recognizer.

    A span has ``kind``, ``score``, ``start`` and ``end`` in code points, and ``byte_start`` and ``byte_end``;
    ends are exclusive. Each recognizer finds its leftmost non-overlapping matches, and an invalid match is
    dropped without a retry. Spans of different kinds may overlap. With the default ``min_score``, a valid email
    address, IP address, card, international phone number or IBAN is kept regardless of context, while
    SSNs, local phone numbers and birth dates require a supporting context word.
    Null and empty texts have no spans, and each row is scanned independently of its id.
    """
    return docs.withColumn(
        "spans",
        _let(
            to_valid_utf8("text"),
            lambda text: _find_spans(text, recognizers, min_score),
        ),
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return all rows, replacing each span that :func:`find_pii` detects in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and take the tag of the first. Null texts and texts without spans are unchanged.
    """

    def redact(text: Column) -> Column:
        spans_expr = _find_spans(text, recognizers, min_score)
        return _let(
            spans_expr, lambda spans: when(size(spans) > 0, _replace_spans(text, spans))
        )

    return docs.withColumn(
        "text", coalesce(_let(to_valid_utf8("text"), redact), "text")
    )


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    spans_by_cue: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_cue.setdefault(recognizer.cue, []).append(
            _find_candidate_spans(text, recognizer, rank)
        )
    candidates = [
        when(text.rlike(cue), concat(*spans)).otherwise(array())
        for cue, spans in spans_by_cue.items()
    ]
    return sort_array(
        F.filter(concat(*candidates), lambda span: span["score"] >= min_score)
    )


def _find_candidate_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a span per match, with a null score if invalid. Offsets are prefix sums of the gap and match lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def compute_ends(len_fn: Callable[[Column], Column]) -> Column:
            return _prefix_scan(
                transform(matches, lambda match, i: len_fn(gaps[i]) + len_fn(match)),
                lambda a, b: a + b,
            )

        def build_span(
            match: Column, i: Column, end: Column, byte_end: Column
        ) -> Column:
            before = substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS)
            after = substring(gaps[i + 1], 1, CONTEXT_CHARS)
            return struct(
                (end - length(match)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                when(
                    recognizer.is_valid(match),
                    _score(recognizer, concat_ws(" ", before, after)),
                ).alias("score"),
                (byte_end - octet_length(match)).alias("byte_start"),
                byte_end.alias("byte_end"),
            )

        ends_expr = array(compute_ends(length), compute_ends(octet_length))
        return _let(
            ends_expr,
            lambda ends: transform(
                matches, lambda match, i: build_span(match, i, ends[0][i], ends[1][i])
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = _let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return _let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score(recognizer: Recognizer, context_text: Column) -> Column:
    def has_word(words: str) -> Column:
        return context_text.rlike(rf"(?i)\b(?:{words})\b").cast("int")

    score = (
        recognizer.score
        + CONTEXT_BOOST * has_word(recognizer.context)
        - CONTEXT_PENALTY * has_word(_NEGATIVE_CONTEXT_WORDS)
    )
    return least(rint(100 * score) / 100, lit(1.0))


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with their tags. Slice by bytes, since a code point offset would rescan the text for every span."""

    def rebuild_text(data: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            gap = substring(data, prev_end + 1, span["byte_start"] - prev_end).cast(
                "string"
            )
            return when(
                span["byte_start"] >= prev_end,
                concat(gap, lit("["), upper(span["kind"]), lit("]")),
            )

        suffix = substr(data, element_at(max_ends, -1) + 1).cast("string")
        return concat_ws("", transform(spans, build_segment), suffix)

    max_ends_expr = _prefix_scan(spans["byte_end"], greatest)
    return _let(
        text.cast("binary"),
        lambda data: _let(max_ends_expr, lambda max_ends: rebuild_text(data, max_ends)),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of a non-empty numeric array, doubling the stride in each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return _let(
        values,
        lambda arr: aggregate(sequence(lit(0), floor(log2(size(arr)))), arr, scan_step),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")
