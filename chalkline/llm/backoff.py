"""Score documents with a word n-gram language model using Stupid Backoff (Brants et al., 2007), implemented as a join.

The model is a hash-partitioned table of n-gram counts and is never collected to a single machine:

1. Documents are tokenized once and materialized in blocks of a few megabytes. N-grams are pre-aggregated within
   each block, so even a very frequent n-gram contributes only one record per block.
2. The n-gram lists are partitioned by hash and exploded. Each partition aggregates its counts and joins them
   back to the same exploded n-grams, so the aggregation and the join share a single shuffle.
3. The counts are regrouped by block, where each word is scored with backoff and scores are summed per document.

The n-grams of a corpus are several times larger than its text, so the hash partitions are processed in multiple
passes (``waves``), each of which cleans up its shuffle files. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
)

from chalkline.llm.arrays import (
    HASH_MULTIPLIER,
    TextBuffer,
    WordSpans,
    to_list_array,
    concat_ranges,
    find_run_offsets,
)
from chalkline.llm.tasks import Columns, map_batches, to_valid_utf8, iter_text_slices
from chalkline.scratch import materialize_and_clean_up, materialize
from chalkline.session import changed_settings, get_shuffle_partitions

ORDER = 3
BACKOFF_FACTOR = 0.4
N_PASSES = 3
BLOCK_BYTES = 4 << 20

_NGRAMS_PER_PARTITION = 1 << 20
_BLOCK_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, vocabulary binary, words binary, n_words bigint"
_NGRAM_COUNTS_SCHEMA = "shard int, block bigint, grams array<bigint>, counts array<int>"
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_backed_off bigint, n_unknown bigint, log10_score double"
_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Allow the join on (shard, gram) to reuse the existing partitioning by shard.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Most n-grams occur once, so a small first-level hash map for frequent keys would only add overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF_FACTOR,
    waves: int = N_PASSES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each row of ``docs`` using n-gram counts from ``corpus``, or leave-one-out counts if it is omitted.

    Text is split on ASCII whitespace, and A-Z is lowercased. A word's score is the count of the longest known
    n-gram ending at that word, divided by the count of its context (or by the total word count for a unigram),
    and multiplied by ``backoff`` for each context word dropped. An out-of-vocabulary word takes one extra
    backoff step and gets a count of 1. Words at the start of a text use whatever context is available.

    Returns ``doc_id``, ``n_words``, ``n_backed_off``, ``n_unknown``, ``log10_score`` (summed over all words)
    and ``perplexity``. Null or empty text yields zeros and a null perplexity. Each row is a separate document,
    even with a null or duplicate ID, so duplicates contribute to each other's counts. Empty input returns no rows.
    """
    spark = docs.sparkSession

    def compute() -> DataFrame:
        blocks = _materialize_blocks(docs, block_bytes)
        corpus_blocks = (
            None
            if corpus is None
            else _materialize_blocks(
                corpus.withColumn("doc_id", lit(None)), block_bytes
            )
        )
        word_counts = [
            df.agg(F.sum("n_words")).first()[0] or 0
            for df in (blocks, corpus_blocks)
            if df is not None
        ]
        target_partitions = math.ceil(
            order * sum(word_counts) / waves / _NGRAMS_PER_PARTITION
        )
        default_partitions = get_shuffle_partitions(spark)
        shards_per_wave = min(
            max(target_partitions, math.ceil(default_partitions / waves)),
            4 * default_partitions,
        )
        model = _BackoffModel(
            order,
            backoff,
            word_counts[-1],
            waves * shards_per_wave,
            leaves_own_out=corpus is None,
        )
        with changed_settings(spark, _SPARK_CONF):
            shard_ranges = [
                range(start, start + shards_per_wave)
                for start in range(0, model.n_shards, shards_per_wave)
            ]
            counts = _materialize_and_union(
                [
                    model.counts_from_elsewhere(blocks, corpus_blocks, shards)
                    for shards in shard_ranges
                ]
            )
            wave_filters = [
                pmod(xxhash64("block"), lit(waves)) == wave for wave in range(waves)
            ]
            scores = _materialize_and_union(
                [
                    model.scores(blocks.where(in_wave), counts.where(in_wave))
                    for in_wave in wave_filters
                ]
            )
        return scores.withColumn(
            "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
        )

    return materialize_and_clean_up(spark, compute)


@dataclass(frozen=True)
class _BackoffModel:
    order: int
    backoff: float
    n_words: int
    n_shards: int
    leaves_own_out: bool

    def counts_from_elsewhere(
        self, blocks: DataFrame, corpus: DataFrame | None, shards: range
    ) -> DataFrame:
        """Return, per block and shard, the indices (``slots``) of n-grams found in other blocks and their counts there."""
        ngrams = self._exploded(blocks, shards)
        if corpus is None:
            # Both sides of the join read the same columns, which lets Spark reuse a single shuffle exchange.
            totals = ngrams.groupBy("shard", "gram").agg(
                F.sum("count").alias("total"), count("block").alias("n")
            )
            count_table = totals.where(col("n") > 1)
            external_count = col("total") - col("count")
        else:
            count_table = (
                self._exploded(corpus, shards)
                .groupBy("shard", "gram")
                .agg(F.sum("count").alias("total"))
            )
            external_count = col("total")
        return (
            ngrams.join(count_table.hint("shuffle_hash"), ["shard", "gram"])
            .groupBy("shard", "block")
            .agg(
                collect_list("slot").alias("slots"),
                collect_list(external_count).alias("counts"),
            )
        )

    def scores(self, blocks: DataFrame, counts: DataFrame) -> DataFrame:
        return (
            blocks.groupBy("block")
            .cogroup(counts.groupBy("block"))
            .applyInArrow(partial(_score, self), _SCORE_SCHEMA)
        )

    def lowest_hashes(self) -> np.ndarray:
        """Return the lower bound of each shard's hash range."""
        return np.arange(self.n_shards, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // self.n_shards
        )

    def _exploded(self, blocks: DataFrame, shards: range) -> DataFrame:
        ngram_lists = map_batches(
            blocks.drop("doc_ids"),
            partial(self._list_grams, shards),
            _NGRAM_COUNTS_SCHEMA,
        )
        return (
            ngram_lists.repartitionById(len(shards), "shard")
            .select(
                "shard", "block", "counts", posexplode("grams").alias("slot", "gram")
            )
            .select(
                "shard",
                "block",
                "slot",
                "gram",
                col("counts")[col("slot")].alias("count"),
            )
        )

    def _list_grams(self, shards: range, batch: pa.RecordBatch) -> Iterator[Columns]:
        lower_bounds = self.lowest_hashes()
        max_hash = (
            lower_bounds[shards.stop] - np.uint64(1)
            if shards.stop < self.n_shards
            else np.uint64(2**64 - 1)
        )
        for row, block in enumerate(batch["block"].to_pylist()):
            hashes, is_valid = _hash_ngrams(batch, row, self.order)
            hashes = np.sort(
                hashes[
                    is_valid
                    & (hashes >= lower_bounds[shards.start])
                    & (hashes <= max_hash)
                ]
            )
            run_offsets = find_run_offsets(hashes)
            ngrams = hashes[run_offsets[:-1]]
            offsets = np.append(
                np.searchsorted(ngrams, lower_bounds[shards]), len(ngrams)
            )
            non_empty = np.flatnonzero(np.diff(offsets))
            columns = [
                to_list_array(offsets, values).take(non_empty)
                for values in (ngrams.view(np.int64), np.diff(run_offsets))
            ]
            yield non_empty + shards.start, np.full(len(non_empty), block), *columns


def _materialize_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize documents into blocks and materialize them so block IDs and contents stay stable after executor loss."""

    def to_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in iter_text_slices(batch["text"], block_bytes):
            words = WordSpans.of(TextBuffer.of(batch["text"][row_slice]).lowered())
            word_ids, vocabulary = pd.factorize(words.hashes)
            encoded = [vocabulary.tobytes()], [
                pa.compress(word_ids.astype(np.int32), "zstd", asbytes=True)
            ]
            yield to_list_array([0, len(words.texts)], batch["doc_id"][row_slice]), [
                words.counts
            ], *encoded, [len(words)]

    texts = docs.select(
        col("doc_id").cast("bigint"), to_valid_utf8("text").alias("text")
    )
    blocks = map_batches(texts, to_blocks, _BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )
    return materialize(
        blocks,
        **{"parquet.block.size": str(8 << 20), "parquet.page.size.row.check.min": "1"},
    )


def _materialize_and_union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, map(materialize, dfs))


def _hash_ngrams(
    blocks: pa.RecordBatch | pa.Table, row: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's n-gram hashes and a mask of the n-grams that do not cross a document boundary.

    Row ``n - 1`` of each array describes the n-gram ending at each word.
    """
    lengths = blocks["lengths"][row].values.to_numpy()
    word_ids = np.frombuffer(
        pa.decompress(blocks["words"][row].as_buffer(), 4 * lengths.sum(), "zstd"),
        np.int32,
    )
    hashes = np.tile(
        np.frombuffer(blocks["vocabulary"][row].as_py(), np.uint64).take(word_ids),
        (order, 1),
    )
    for lower_order, higher_order in zip(hashes, hashes[1:]):
        higher_order[1:] += lower_order[:-1] * HASH_MULTIPLIER
    return (
        hashes,
        concat_ranges(np.zeros_like(lengths), lengths) >= np.arange(order)[:, None],
    )


def _score(model: _BackoffModel, block: pa.Table, found: pa.Table) -> pa.Table:
    hashes, is_valid = _hash_ngrams(block, 0, model.order)
    lengths = block["lengths"][0].values.to_numpy()
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.zeros(hashes.shape, np.int64)
    counts[is_valid] = _combine_ngram_counts(
        model,
        hashes[is_valid],
        np.broadcast_to(doc_indices, hashes.shape)[is_valid],
        found,
    )

    corpus_sizes = np.maximum(model.n_words - lengths * model.leaves_own_out, 1)
    ratios = np.maximum(counts[0], 1) / corpus_sizes[doc_indices]
    matched_order = np.minimum(counts[0], 1)
    for n in range(2, model.order + 1):
        ends = np.flatnonzero((counts[n - 1, 1:] > 0) & (counts[n - 2, :-1] > 0)) + 1
        ratios[ends], matched_order[ends] = (
            counts[n - 1, ends] / counts[n - 2, ends - 1],
            n,
        )
    backoff_steps = is_valid.sum(axis=0) - matched_order

    def sum_per_doc(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(lengths)).astype(dtype)

    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": lengths,
            "n_backed_off": sum_per_doc(backoff_steps > 0, np.int64),
            "n_unknown": sum_per_doc(matched_order == 0, np.int64),
            "log10_score": sum_per_doc(
                np.log10(ratios) + backoff_steps * math.log10(model.backoff), float
            ),
        }
    )


def _combine_ngram_counts(
    model: _BackoffModel, hashes: np.ndarray, doc_indices: np.ndarray, found: pa.Table
) -> np.ndarray:
    """Return each n-gram's external count plus, in leave-one-out mode, its count in the block's other documents."""
    sort_indices = np.argsort(hashes)
    run_offsets = find_run_offsets(hashes[sort_indices])
    block_counts = np.diff(run_offsets)
    shard_starts = np.searchsorted(
        hashes[sort_indices[run_offsets[:-1]]], model.lowest_hashes()
    )
    slots = found["slots"].combine_chunks()
    external_counts = np.zeros(len(block_counts), np.int64)
    base_offsets = np.repeat(
        shard_starts[found["shard"].to_numpy()], slots.value_lengths().to_numpy()
    )
    external_counts[base_offsets + slots.flatten().to_numpy()] = (
        found["counts"].combine_chunks().flatten().to_numpy()
    )
    sorted_counts = np.repeat(external_counts, block_counts)
    if model.leaves_own_out:
        starts = run_offsets[:-1][block_counts > 1]
        sizes = block_counts[block_counts > 1]
        duplicates = concat_ranges(starts, sizes)
        run_starts = np.repeat(starts, sizes)
        # Sort each n-gram's occurrences by position so that those from the same document are contiguous.
        sort_indices[duplicates] = (
            np.sort(run_starts << 32 | sort_indices[duplicates]) & 0xFFFFFFFF
        )
        per_doc_counts = np.diff(
            find_run_offsets(run_starts, doc_indices[sort_indices[duplicates]])
        )
        sorted_counts[duplicates] += np.repeat(sizes, sizes) - np.repeat(
            per_doc_counts, per_doc_counts
        )
    counts = np.empty_like(sorted_counts)
    counts[sort_indices] = sorted_counts
    return counts
