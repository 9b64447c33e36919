"""Small synthetic corpora for the tests."""

import random

from tests.helpers import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two\nthree",
    "naïve \N{GRINNING FACE} 日本語\N{NO-BREAK SPACE}x \x00 \N{LINE SEPARATOR}",
    "a\n\n \n \na\na \nb\r\nb\r\n#*$%&|<>",
    "la " * 40,
    "x" * 5000 + " " + "x" * 5001,
]


def generate_prose(seed, n_words):
    """Generate 12-word sentences of pseudo-words built from random syllables."""
    rng, words = random.Random(seed), []
    for position in range(n_words):
        syllables = rng.choices(
            ["an", "the", "or", "il", "us", "em", "ka", "do", "ri", "po"],
            k=rng.randint(1, 4),
        )
        word = "".join(syllables)
        words.append(
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )
    return " ".join(words)


def create_documents_df(spark, texts):
    """Create a documents DataFrame with ids starting at 0, hash-partitioned into three partitions."""
    return create_df(spark, list(enumerate(texts)), DOCS_SCHEMA).repartition(
        3, "doc_id"
    )


def collect_sorted_by_id(df, column, id_col="doc_id"):
    """Collect the values of ``column`` into a list, sorted by ``id_col``."""
    return df.select(id_col, column).toArrow().sort_by(id_col).column(1).to_pylist()
