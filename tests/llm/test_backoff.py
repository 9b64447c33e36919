"""Test that DataFrame-based n-gram backoff scores match an in-memory reference implementation."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from chalkline.llm.backoff import compute_backoff_scores
from tests.helpers import create_df, to_sorted_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
)

TEXTS = [
    *(generate_prose(seed % 25, 20 + 7 * seed) for seed in range(30)),
    *EDGE_CASE_TEXTS,
]


def count_reference_ngrams(texts, order):
    counts = Counter()
    for words in ((text or "").encode().lower().split() for text in texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def score(text, counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = tuple((text or "").encode().lower().split())
    return sum(
        math.log10(score_ngram(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )


def test_leave_one_out_scores_match_reference_across_blocks(spark):
    total_counts = count_reference_ngrams(TEXTS, 4)
    docs = create_documents_df(spark, TEXTS).withColumns(
        dict.fromkeys(["block", "gram", "n_words"], lit("mine"))
    )
    actual = collect_sorted_by_id(
        compute_backoff_scores(docs, order=4, waves=2, block_bytes=2000), "log10_score"
    )
    assert actual == pytest.approx(
        [
            score(text, total_counts - count_reference_ngrams([text], 4), 4)
            for text in TEXTS
        ]
    )


def test_separate_training_corpus_scores_prose_above_noise(spark):
    corpus = [generate_prose(99, 40_000), None]
    texts = [generate_prose(1, 200), generate_prose(1, 200)[::-1], *EDGE_CASE_TEXTS]
    scores_df = compute_backoff_scores(
        create_documents_df(spark, texts),
        create_documents_df(spark, corpus).drop("doc_id"),
        waves=1,
    )
    counts = count_reference_ngrams(corpus, 3)
    assert collect_sorted_by_id(scores_df, "log10_score") == pytest.approx(
        [score(text, counts, 3) for text in texts]
    )
    prose_perplexity, noise_perplexity, null_text_perplexity, *_ = collect_sorted_by_id(
        scores_df, "perplexity"
    )
    assert 10 * prose_perplexity < noise_perplexity and null_text_perplexity is None


def test_duplicate_and_null_id_rows_are_scored_as_separate_documents(spark):
    scores_df = compute_backoff_scores(
        create_df(spark, [(1, "a b"), (1, "a b"), (None, "c")], DOCS_SCHEMA), waves=1
    )
    null_id_row = (None, 1, 1, 1, pytest.approx(-1))
    duplicate_row = (1, 2, 0, 0, pytest.approx(math.log10(1 / 3)))
    assert to_sorted_tuples(scores_df.drop("perplexity")) == [
        null_id_row,
        duplicate_row,
        duplicate_row,
    ]
