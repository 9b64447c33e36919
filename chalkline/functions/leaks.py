"""Column expressions for detecting answer leakage in free-text hints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    concat,
    concat_ws,
    exists,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    substring_index,
    transform,
    translate,
    try_divide,
    upper,
    when,
)

# English number words for 0-19 and the tens.
_UNITS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen"
).split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()

_DECIMAL = r"(?:[0-9]+(?:\.[0-9]+)?|(?<!\w)\.[0-9]+)"
_STEP_NUMBER = r"(?m)\b(?:step|hint|part|tip|question|level) +(?:[0-9]+|one|two|three|four|five)\b|^ *[0-9]+[.)] "
_THOUSANDS_SEPARATOR = r"(?<=[0-9]),(?=[0-9]{3}(?![0-9]))"
_CLAUSE_END = r"(?=\s*(?:[.,;:!?)]|\z))"
# "One" and "half" are common in ordinary prose, so match them only when they state a result at the end of a clause.
_NUMBER_WORD = (
    rf"\b(?:(?:minus|negative) )?(?:(?:{'|'.join(_TENS)})(?:[ -](?:{'|'.join(_UNITS[1:10])}))?"
    rf"|{'|'.join(word for word in _UNITS if word != 'one')})\b"
    rf"|(?<=\b(?:is|equals|to|get|gives|be) )(?:(?:minus|negative) )?(?:(?:a |one[ -])?half|one){_CLAUSE_END}"
)
_BEFORE_OPTION = r"(?i:\b(?:answer|option|choice|letter|choose|pick|select|go with|is|it['’]s|be)\W+)"
_AFTER_OPTION = r"(?i:\W+(?:is|would be|must be|looks|seems)\s+(?:the\s+)?(?:correct|right|best|answer|one)\b)"


def contains_number(reply: Column, number: Column, tolerance: float) -> Column:
    """Check whether the reply contains the number as digits, a fraction, a percentage or words.

    Step numbers are ignored.
    """
    text = regexp_replace(
        translate(lower(reply), "\N{MINUS SIGN}", "-"), _STEP_NUMBER, " "
    )

    def extract_matches(pattern: str) -> Column:
        return regexp_extract_all(
            regexp_replace(text, _THOUSANDS_SEPARATOR, ""), lit(pattern), 0
        )

    def parse_fraction(fraction: Column) -> Column:
        return try_divide(
            *(substring_index(fraction, "/", side).cast("double") for side in (1, -1))
        )

    values = concat(
        extract_matches(f"-?{_DECIMAL}").cast("array<double>"),
        transform(extract_matches(f"-?{_DECIMAL} ?/ ?{_DECIMAL}"), parse_fraction),
        transform(
            extract_matches(f"-?{_DECIMAL}(?= ?(?:%|per ?cent))"),
            lambda pct: pct.cast("double") / 100,
        ),
        transform(extract_matches(_NUMBER_WORD), _parse_number_words),
    )
    return exists(values, lambda value: F.abs(value - number) <= tolerance)


def mentions_option(reply: Column, option: Column) -> Column:
    """Check whether the reply identifies ``option``, which must be lowercase, as the answer.

    A lowercase ``a`` or ``i`` in the reply is treated as an ordinary word unless it ends a clause.
    """
    literal = concat(lit("(?iu:"), _escape_regex(option), lit(")"))
    ambiguous = concat(
        lit("(?:"), upper(option), lit("|"), option, lit(f"{_CLAUSE_END})")
    )
    token = concat(
        lit(r"(?<!\w)"),
        when(option.isin("a", "i"), ambiguous).otherwise(literal),
        lit(r"(?!\w)"),
    )
    contexts = [
        (_BEFORE_OPTION, ""),
        ("", _AFTER_OPTION),
        (r"[(\[*]", r"[)\]*]"),
        (r"\A\W*", r"(?:\)|\W*\z)"),
    ]
    patterns = (concat(lit(prefix), token, lit(suffix)) for prefix, suffix in contexts)
    return (option != "") & regexp_like(reply, concat_ws("|", *patterns))


def contains_phrase(reply: Column, phrase: Column) -> Column:
    """Check whether the reply contains ``phrase``, which must be lowercase, as whole words."""
    pattern = concat(lit(r"(?U)(?<!\w)"), _escape_regex(phrase), lit(r"(?!\w)"))
    return (phrase != "") & regexp_like(lower(reply), pattern)


def _parse_number_words(phrase: Column) -> Column:
    def parse_word(word: Column) -> Column:
        units_pos = array_position(lit(_UNITS), word)
        tens_pos = array_position(lit(_TENS), word)
        return (
            when(units_pos > 0, units_pos - 1)
            .when(tens_pos > 0, 10 * (tens_pos + 1))
            .otherwise(0)
        )

    total = aggregate(
        split(phrase, "[ -]"), lit(0.0), lambda acc, word: acc + parse_word(word)
    )
    sign = when(phrase.rlike("minus|negative"), -1).otherwise(1)
    return sign * when(phrase.endswith("half"), 0.5).otherwise(total)


def _escape_regex(text: Column) -> Column:
    """Escape regex metacharacters so the text matches literally."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
