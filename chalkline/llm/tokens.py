"""Store the exact token count of every prefix of a text, so token budgets can be applied without re-encoding."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from chalkline.llm.arrays import TextBuffer, to_list_array
from chalkline.llm.prefix_bpe import PrefixBpe
from chalkline.llm.tasks import Columns, add_text_columns

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger slices contain more duplicate pieces, which add no encoding cost.
ENCODING_SLICE_BYTES = 2 << 20


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], PrefixBpe]:
    """Broadcast a tokenizer file (from ``$TOKENIZER_DIR`` by default) and return a loader to call in tasks."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        definition = file.read()
    _load_tokenizer(definition)
    broadcast = spark.sparkContext.broadcast(definition)
    return lambda: _load_tokenizer(broadcast.value)


def with_prefix_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``prefix_tokens``, where element ``i`` (0-based) is the token count of the first ``i + 1`` code points.

    Each count matches encoding that prefix on its own, so a longer prefix can have fewer tokens. BOS and EOS
    tokens are excluded. Null and empty texts get an empty array. Rows are processed independently in one scan.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_prefix_tokens(texts: TextBuffer) -> Columns:
        counts, offsets = get_tokenizer().prefix_counts(texts)
        return [to_list_array(offsets, counts)]

    return add_text_columns(
        docs,
        count_prefix_tokens,
        "prefix_tokens array<int>",
        slice_bytes=ENCODING_SLICE_BYTES,
    )


def token_count(prefix_tokens: Column, n_chars: Column | int | None = None) -> Column:
    """Return the token count of the whole text, or of at most its first ``n_chars`` code points."""
    length = least(size(prefix_tokens), lit(n_chars).cast("int"))
    return coalesce(get(prefix_tokens, length - 1), lit(0)).cast("bigint")


def max_prefix_length(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = transform(
        prefix_tokens, lambda n_tokens, index: when(n_tokens <= budget, index + 1)
    )
    max_length = when(
        token_count(prefix_tokens) <= budget, size(prefix_tokens)
    ).otherwise(array_max(valid_lengths))
    return coalesce(max_length, lit(0)).cast("bigint")


def truncate_to_tokens(
    text: Column, prefix_tokens: Column, budget: Column | int
) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens. Null texts stay null."""
    return left(text, max_prefix_length(prefix_tokens, budget).cast("int"))


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> PrefixBpe:
    return PrefixBpe(definition)
