"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams (windows) are broadcast as a hash set, so documents are scanned without a shuffle.
Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from chalkline.llm.arrays import (
    TextBuffer,
    WordSpans,
    byte_class,
    to_list_array,
    concat_ranges,
    find_run_offsets,
    to_span_list_array,
)
from chalkline.llm.tasks import (
    SLICE_BYTES,
    Columns,
    add_text_columns,
    map_batches,
    to_valid_utf8,
    iter_text_slices,
    temp_column_name,
)
from chalkline.scratch import materialize, materialize_and_aggregate

WINDOW_WORDS = 10
MAX_INDEX_BYTES = 128 << 20

_WORD_BYTES = byte_class(
    (string.digits + string.ascii_lowercase).encode() + bytes(range(0x80, 0x100))
)
_CONTAMINATION_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<bigint>, spans array<struct<start: int, end: int>>"
_SLOTS_PER_WINDOW = 16
# Per-window overhead on top of its words and item IDs: filter slots, two offsets, a hash and a sort index.
_BYTES_PER_WINDOW = 2 * _SLOTS_PER_WINDOW + 24


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the ``text`` of the benchmark items.

    Each item is split into sliding windows of ``window_size`` words; a shorter item forms a single window.
    A document word matches if it falls inside an occurrence of a window, verified by exact comparison.

    - ``n_words`` and ``hit_words``: the word count and the zero-based positions of matched words
    - ``spans``: runs of consecutive matched words, as end-exclusive code point offsets
    - ``item_ids``: the sorted, distinct ``item_id`` values of the matched windows

    Null and empty texts have no words. An item with a null ID still matches but is not listed, duplicate items
    count once, and an empty benchmark matches nothing. Each row of ``docs`` is scanned independently of its ID.
    The index size is estimated up front. If it exceeds ``max_index_bytes``, the windows are hash-partitioned
    into shards of about that size, and the documents are scanned once per shard.
    """
    window_bytes = octet_length("words") + 8 * F.size("item_ids") + _BYTES_PER_WINDOW
    windows, metrics = materialize_and_aggregate(
        _build_benchmark_windows(benchmark, window_size), size=F.sum(window_bytes)
    )
    n_shards = max(math.ceil((metrics["size"] or 0) / max_index_bytes), 1)
    empty_array = array().cast("array<bigint>")
    annotated = docs.withColumns({"hit_words": empty_array, "item_ids": empty_array})
    for shard in range(n_shards):
        shard_windows = windows.where(pmod(xxhash64("words"), lit(n_shards)) == shard)
        index = docs.sparkSession.sparkContext.broadcast(
            _WindowIndex.of(shard_windows.toArrow())
        )
        annotated = add_text_columns(
            annotated,
            partial(_scan, index),
            _CONTAMINATION_SCHEMA,
            also=["hit_words", "item_ids"],
        )
        if shard < n_shards - 1:
            annotated = materialize(annotated)
            index.unpersist()
    return annotated


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return, unchanged, the documents in which :func:`find_contamination` finds no matches."""
    row_col = temp_column_name()
    annotated = find_contamination(
        docs.select("text", struct("*").alias(row_col)), benchmark, window_size
    )
    return annotated.where(F.size("spans") == 0).select(f"{row_col}.*")


def mask_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    placeholder: str = "[removed]",
) -> DataFrame:
    """Return all documents with each contaminated span replaced by ``placeholder``.

    A placeholder that contains a word prevents the words on either side from becoming adjacent.
    """

    def mask_spans(texts: TextBuffer, spans: pa.Array) -> Columns:
        boundaries = (
            [0, *(offset for span in doc_spans for offset in span.values()), None]
            for doc_spans in spans.to_pylist()
        )
        rows = zip(texts.to_arrow().cast(pa.large_string()).to_pylist(), boundaries)
        return [
            [
                placeholder.join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
                for text, offsets in rows
            ]
        ]

    row_col = temp_column_name()
    annotated = find_contamination(
        docs.select("text", struct("*").alias(row_col)), benchmark, window_size
    )
    masked = add_text_columns(annotated, mask_spans, "rest string", also=["spans"])
    text = when(F.size("spans") > 0, col("rest")).otherwise(col("text"))
    return masked.select(col(row_col).withField("text", text).alias(row_col)).select(
        f"{row_col}.*"
    )


@dataclass(frozen=True)
class _WindowIndex:
    """Index of distinct windows and their item IDs, with sorted hashes and a single-hash Bloom filter (``slots``)."""

    words: pa.Array
    item_ids: pa.Array
    sizes: list[int]
    hashes: np.ndarray
    ranks: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, windows: pa.Table) -> _WindowIndex:
        hashes = windows["hash"].to_numpy()
        sort_indices = np.argsort(hashes)
        slots = np.zeros(1 << (_SLOTS_PER_WINDOW * len(hashes)).bit_length(), bool)
        slots[hashes & len(slots) - 1] = True
        words = windows["words"].combine_chunks()
        item_ids = windows["item_ids"].combine_chunks()
        return cls(
            words,
            item_ids,
            pc.unique(windows["size"]).to_pylist(),
            hashes[sort_indices],
            sort_indices,
            slots,
        )

    def occurrences(self, words: WordSpans, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and window index of every match of a ``size``-word window."""
        starts = words.windows(size)
        hashes = words.hash_windows(starts, size).view(np.int64)
        candidates = np.flatnonzero(self.slots[hashes & len(self.slots) - 1])
        low, high = (
            np.searchsorted(self.hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        starts = np.repeat(starts[candidates], high - low)
        window_indices = self.ranks[concat_ranges(low, high - low)]
        is_match = pc.equal(
            _join_window_words(words, starts, size), self.words.take(window_indices)
        ).to_numpy(zero_copy_only=False)
        return starts[is_match], window_indices[is_match]


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    def extract_windows(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
            words = WordSpans.of(
                TextBuffer.of(batch["text"][row_slice]).lowered(), _WORD_BYTES
            )
            for size in range(1, window_size + 1):
                starts = (
                    words.windows(size)
                    if size == window_size
                    else words.offsets[:-1][words.counts == size]
                )
                hashes = words.hash_windows(starts, size).view(np.int64)
                item_indices = words.owners[starts] + row_slice.start
                yield batch["item_id"].take(item_indices), _join_window_words(
                    words, starts, size
                ), [size] * len(starts), hashes

    items = benchmark.select("item_id", to_valid_utf8("text").alias("text"))
    windows = map_batches(
        items, extract_windows, "item_id bigint, words binary, size int, hash bigint"
    )
    return windows.groupBy("words", "size", "hash").agg(
        collect_set("item_id").alias("item_ids")
    )


def _join_window_words(
    words: WordSpans, window_starts: np.ndarray, size: int
) -> pa.Array:
    """Join the words of each window with spaces."""
    boundaries = np.append(
        np.column_stack([words.starts, words.ends]), len(words.texts.data)
    )
    segments = TextBuffer(words.texts.data, boundaries).to_arrow()
    columns = [segments.take(2 * (window_starts + i)) for i in range(size)]
    return pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary()))


def _scan(
    broadcast: Broadcast,
    texts: TextBuffer,
    hit_so_far: pa.Array,
    items_so_far: pa.Array,
) -> Columns:
    index = broadcast.value
    words = WordSpans.of(texts.lowered(), _WORD_BYTES)
    is_match = np.zeros(len(words), bool)
    word_offsets, positions = _explode_lists(words.offsets[:-1], hit_so_far)
    is_match[word_offsets + positions] = True
    row_indices = np.arange(len(texts) + 1)
    doc_item_pairs = [_explode_lists(row_indices[:-1], items_so_far)]
    for size in index.sizes:
        window_starts, window_indices = index.occurrences(words, size)
        is_match |= words.covered_by(window_starts, size)
        doc_indices, window_indices = _deduplicate_pairs(
            words.owners[window_starts], window_indices
        )
        doc_item_pairs.append(
            _explode_lists(doc_indices, index.item_ids.take(window_indices))
        )
    item_doc_indices, item_ids = _deduplicate_pairs(
        *map(np.concatenate, zip(*doc_item_pairs))
    )

    matches = np.flatnonzero(is_match)
    doc_indices = words.owners[matches]
    run_offsets = find_run_offsets(matches - np.arange(len(matches)), doc_indices)
    span_doc_indices = doc_indices[run_offsets[:-1]]
    byte_offsets = np.array(
        [
            texts.offsets[span_doc_indices],
            words.starts[matches[run_offsets[:-1]]],
            words.ends[matches[run_offsets[1:] - 1]],
        ]
    )
    text_starts, starts, ends = texts.characters_before(byte_offsets)
    return (
        words.counts,
        to_list_array(
            np.searchsorted(doc_indices, row_indices),
            matches - words.offsets[doc_indices],
        ),
        to_list_array(np.searchsorted(item_doc_indices, row_indices), item_ids),
        to_span_list_array(
            np.searchsorted(span_doc_indices, row_indices),
            starts - text_starts,
            ends - text_starts,
        ),
    )


def _explode_lists(
    keys: np.ndarray, values: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.repeat(keys, values.value_lengths().to_numpy()),
        values.flatten().to_numpy(),
    )


def _deduplicate_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sort_indices = np.lexsort([values, keys])
    unique_indices = sort_indices[
        find_run_offsets(keys[sort_indices], values[sort_indices])[:-1]
    ]
    return keys[unique_indices], values[unique_indices]
