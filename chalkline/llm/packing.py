"""Pack documents into few training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Only documents longer than a sequence are split. The resulting chunks (pieces) are hash-partitioned into fixed-size
shards, each a representative sample of the length distribution, and the shards are packed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from chalkline.llm.arrays import (
    TextBuffer,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from chalkline.llm.tasks import (
    Columns,
    add_text_columns,
    map_groups,
    to_valid_utf8,
    temp_column_name,
)
from chalkline.llm.tokens import ENCODING_SLICE_BYTES, broadcast_tokenizer
from chalkline.scratch import materialize, materialize_and_aggregate

SEQUENCE_TOKENS = 2048
PIECES_PER_SHARD = 16_384

# Token budget (32 MB) for a shard whose chunks include their token ids.
_TOKENS_PER_SHARD = 8 << 20
# Maximum number of chunks with the same hash key that may land in one shard.
_MAX_DUPLICATES_PER_KEY = 256
_LAST_RESORT, _CLOSED = 1 << 40, 1 << 50


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into chunks of ``capacity`` tokens; the first may be shorter.

    Each row has ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``,
    encoded as little-endian unsigned 32-bit integers. A null or empty text gives one chunk with only ``eos_id``.
    Every row of ``docs`` is treated as a separate document, even if its id is null or duplicated.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_texts(texts: TextBuffer) -> Columns:
        ids, offsets = tokenizer().encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        n_tokens = np.diff(offsets) + 1
        n_chunks = -(-n_tokens // capacity)
        chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        ends = np.repeat((n_tokens - 1) % capacity + 1, n_chunks) + capacity * chunk_idx
        lengths = np.minimum(ends, capacity)
        token_bytes = TextBuffer(
            ids.astype("<u4", copy=False).view(np.uint8),
            4 * lengths_to_offsets(lengths),
        ).to_arrow()
        chunks = pa.StructArray.from_arrays(
            [chunk_idx, ends - lengths, lengths, token_bytes], field_names
        )
        return [to_list_array(lengths_to_offsets(n_chunks), chunks)]

    field_names = ["piece", "start", "length", "ids"]
    chunks_schema = (
        "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    )
    encoded = add_text_columns(
        docs.select("doc_id", "text"),
        chunk_texts,
        chunks_schema,
        slice_bytes=ENCODING_SLICE_BYTES,
    )
    return encoded.select("doc_id", inline("pieces"))


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a 0-based ``offset`` in that sequence, leaving no gaps.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Other columns are passed through, so drop ``ids`` if only the packing plan is needed. Chunks
    of equal length are placed in id order, which makes the plan independent of the input partitioning,
    unless hundreds of documents share an id or have a null id. In that case, chunks are sharded by row number.
    """
    invalid_count = count_if(~coalesce(col("length").between(1, capacity), lit(False)))
    chunks, stats = materialize_and_aggregate(
        chunks, n=count("*"), misfits=invalid_count
    )
    if stats["misfits"]:
        raise ValueError(
            f"{stats['misfits']} pieces have no length from 1 to {capacity}."
        )
    chunk_keys = chunks.select("doc_id", "piece")
    return _pack_in_shards(
        chunks.drop("sequence_id", "offset"),
        chunk_keys,
        capacity,
        stats["n"] / pieces_per_shard,
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Combine :func:`tokenize_and_chunk` and :func:`pack`, shuffling token ids once without materializing them first.

    The number of shards is estimated from the text size in bytes, since no token is shorter than a byte.
    """
    n_docs, n_bytes = docs.agg(
        count("*"), F.sum(octet_length(to_valid_utf8("text")))
    ).first()
    chunks = tokenize_and_chunk(docs, capacity, eos_id, tokenizer_path)
    shards_needed = max(n_docs / PIECES_PER_SHARD, (n_bytes or 0) / _TOKENS_PER_SHARD)
    return _pack_in_shards(chunks, docs.select("doc_id"), capacity, shards_needed)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' concatenated ``ids`` and their ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int, spare_bins: int = 0
) -> np.ndarray:
    """Return a two-row array holding each item's bin and its offset within that bin.

    Let ``N(g)`` be the number of open bins with a gap of ``g``. Each item is placed to minimize the sum of all
    ``N(g)`` squared, with ties going to the tightest gap. Full and unopened bins are not counted.
    Once ``spare_bins`` bins are in use, a new one is opened only for an item that fits nowhere else.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares from removing or adding a bin, indexed by gap.
    remove_cost = np.full(capacity + 1, _CLOSED)
    add_cost = np.ones(capacity + 1, np.int64)
    add_cost[0] = 0
    plan = np.empty((2, len(lengths)), np.int64)
    n_bins = 0
    for item, length in enumerate(lengths):
        remove_cost[capacity] = 0 if n_bins < spare_bins else _LAST_RESORT
        new_gap = int(
            np.argmin(remove_cost[length:] + add_cost[: capacity + 1 - length])
        )
        gap = new_gap + length
        if gap == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = open_bins[gap].pop()
        open_bins[new_gap].append(bin_id)
        plan[:, item] = bin_id, capacity - gap
        for changed_gap in {gap, new_gap} - {0, capacity}:
            n_open = len(open_bins[changed_gap])
            remove_cost[changed_gap], add_cost[changed_gap] = (
                1 - 2 * n_open if n_open else _CLOSED
            ), 1 + 2 * n_open
    return plan


def _pack_in_shards(
    chunks: DataFrame, chunk_keys: DataFrame, capacity: int, shards_needed: float
) -> DataFrame:
    """Shard and pack ``chunks``. Skew is detected on ``chunk_keys``, a cheap DataFrame with the same key duplication."""
    n_shards = max(math.ceil(shards_needed), 1)
    shard_col = temp_column_name()

    def pack_shards(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        for start, end in pairwise(offsets):
            rows = batch[start:end]
            bins, bin_offsets = _pack_shard(rows["length"].to_numpy(), capacity)
            yield *rows.columns[:-1], bins * n_shards + rows[shard_col][
                0
            ].as_py(), bin_offsets

    if (
        n_shards == 1
        or chunk_keys.groupBy(*chunk_keys.columns)
        .count()
        .where(col("count") > _MAX_DUPLICATES_PER_KEY)
        .isEmpty()
    ):
        sharded = chunks.withColumn(
            shard_col, pmod(xxhash64("doc_id", "piece", "length"), lit(n_shards))
        )
    else:
        # Row numbers can change when a task is retried, so materialize them before the shuffle depends on them.
        sharded = materialize(
            chunks.withColumn(
                shard_col, pmod(xxhash64(monotonically_increasing_id()), n_shards)
            )
        )
    output_schema = f"{chunks.schema.toDDL()}, sequence_id bigint, offset bigint"
    return map_groups(
        sharded,
        [shard_col],
        [desc("length"), "doc_id", "piece"],
        pack_shards,
        output_schema,
    )


def _pack_shard(lengths_desc: np.ndarray, capacity: int) -> np.ndarray:
    """Pack longest first, which nearly always fills every bin. If lengths are too similar for that, try a random order."""
    min_bins = -(-lengths_desc.sum() // capacity)
    plans = [pack_sum_of_squares(lengths_desc.tolist(), capacity)]
    if plans[0][0].max() > min_bins:
        order = np.random.default_rng(0).permutation(len(lengths_desc))
        plans.append(
            pack_sum_of_squares(lengths_desc[order].tolist(), capacity, min_bins)[
                :, np.argsort(order)
            ]
        )
    return min(plans, key=lambda plan: plan[0].max())
