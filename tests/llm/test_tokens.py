"""Tests that prefix token counts and packed token IDs match the tokenizers library."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit
from tokenizers import Tokenizer

from chalkline.llm import packing, tokens
from chalkline.llm.arrays import TextBuffer
from chalkline.llm.tables import read_table
from tests.helpers import create_df, to_sorted_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
)

# Fragments that exercise edge cases in pre-tokenization and BPE merges.
TEXT_FRAGMENTS = [
    *"abl e1!.'=-\n\t\x00\x1c\x85\xa0\u3000\u0301²é日😀",
    "aa",
    "  ",
    "'s",
    "'re",
    "'ll",
    "ve",
    "00",
]
TEXT_FRAGMENTS += [" the", "ing", "<|endoftext|>", "<|", "\r\n"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_prefix_token_counts_match_reference(spark, encode):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)
    ]
    texts += ["a" * 300, "=" * 200 + "-" * 77, *EDGE_CASE_TEXTS[:-1]]
    docs_df = create_documents_df(spark, texts).withColumn(
        "prefix_tokens", lit("stale")
    )
    expected = [
        [len(encode(text[: end + 1])) for end in range(len(text or ""))]
        for text in texts
    ]
    assert (
        collect_sorted_by_id(tokens.with_prefix_tokens(docs_df), "prefix_tokens")
        == expected
    )


def test_encoding_matches_reference_across_unicode(spark, encode):
    text = "".join(
        f"{chr(code)}a {chr(code)}1"
        for code in range(0, 0x32000, 13)
        if not 0xD800 <= code < 0xE000
    )
    assert tokens.broadcast_tokenizer(spark)().encode(TextBuffer.of(pa.array([text])))[
        0
    ].tolist() == encode(text)


def test_truncation_and_token_count_use_stored_prefix_counts(spark, encode, tmp_path):
    texts = [
        "We understand internationalization",
        generate_prose(1, 30),
        "😀😀😀",
        "",
        None,
    ]
    tokens.with_prefix_tokens(create_documents_df(spark, texts)).write.parquet(
        f"{tmp_path}/counts"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/counts")
    counts = col("prefix_tokens")
    for max_tokens in (0, 3, 999):
        expected = [
            [t[:n] for n in range(len(t) + 1) if len(encode(t[:n])) <= max_tokens][-1]
            for t in texts[:-1]
        ]
        assert collect_sorted_by_id(
            stored_df, tokens.truncate_to_tokens(col("text"), counts, max_tokens)
        ) == [*expected, None]
    assert collect_sorted_by_id(stored_df, tokens.token_count(counts, 9)) == [
        len(encode((text or "")[:9])) for text in texts
    ]
    assert collect_sorted_by_id(stored_df, tokens.token_count(counts)) == [
        len(encode(text)) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokens.broadcast_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_documents_round_trip_through_packed_sequences(spark, encode):
    texts = [
        *(generate_prose(seed, seed) for seed in range(120)),
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        generate_prose(0, 20_000),
    ]
    packed_df = packing.pack(
        packing.tokenize_and_chunk(create_documents_df(spark, texts), 64),
        64,
        pieces_per_shard=300,
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64
    restored_ids = [[] for _ in texts]
    for chunk in packed_df.orderBy("doc_id", "piece").collect():
        assert chunk.start == len(restored_ids[chunk.doc_id]) and (
            chunk.piece == 0 or chunk.length == 64
        )
        restored_ids[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    packed_df.unpersist()
    assert restored_ids == [[*encode(text), 0] for text in texts]
    assert sum(map(len, sequences.values())) == sum(map(len, restored_ids))


def test_packing_is_near_optimal_and_independent_of_partitioning(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    plan_df, repartitioned_plan_df = (
        packing.pack(packing.tokenize_and_chunk(df).drop("ids"))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert to_sorted_tuples(plan_df) == to_sorted_tuples(repartitioned_plan_df)
    n_sequences, n_tokens = plan_df.agg(
        count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert n_sequences <= n_tokens / 2048 + 3


def test_each_bin_assignment_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    lengths = random.Random(3).choices(range(1, 21), k=200)
    gaps = [20] * 200
    for length, bin_index, offset in zip(
        lengths, *packing.pack_sum_of_squares(lengths, 20, spare_bins=200)
    ):
        min_cost = min(
            sum_of_squares([*gaps[:i], gap - length, *gaps[i + 1 :]])
            for i, gap in enumerate(gaps)
            if gap >= length
        )
        assert offset == 20 - gaps[bin_index]
        gaps[bin_index] -= length
        assert sum_of_squares(gaps) == min_cost and gaps[bin_index] >= 0


def test_pack_keeps_duplicates_and_null_ids_and_rejects_oversized_chunks(spark):
    chunks_df = packing.tokenize_and_chunk(
        create_df(spark, [(1, "a"), (1, "a"), (None, "a")], DOCS_SCHEMA)
    )
    packed_df = packing.pack(chunks_df.withColumn("offset", lit("stale")))
    assert to_sorted_tuples(packed_df, ["doc_id", "sequence_id", "offset"]) == [
        (None, 0, 0),
        (1, 0, 2),
        (1, 0, 4),
    ]
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(chunks_df, capacity=1)
