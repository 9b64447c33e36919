"""Filter out, without a shuffle, most rows whose join key is missing from a table too large to broadcast.

The Bloom filter is a DataFrame of bitmaps that Spark aggregates and broadcasts. It needs a few bits per key,
compared with a few hundred to broadcast the keys themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    least,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from chalkline.scratch import materialize

# The size of the bitmaps that ``bitmap_construct_agg`` builds.
_BLOCK_BITS = 32_768
_NUM_HASHES = 3
# Minimum and target bits per key, giving false positive rates of about 25% and 0.5% respectively.
_FEWEST_BITS, _AMPLE_BITS = 3, 16


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each key sets three bits in one of the ``blocks``."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, table: DataFrame, key: Column, max_bytes: int) -> BloomFilter | None:
        """Build a filter of the table's keys within ``max_bytes``.

        Return None if the false positive rate would be too high at that size.
        """
        n_keys = max(table.agg(approx_count_distinct(key)).first()[0], 1)
        n_blocks = min(
            math.ceil(_AMPLE_BITS * n_keys / _BLOCK_BITS), 8 * max_bytes // _BLOCK_BITS
        )
        if n_blocks * _BLOCK_BITS < _FEWEST_BITS * n_keys:
            return None
        bits_df = table.select(
            _block_index(key, n_blocks).alias("_block"),
            explode(array(*_bit_positions(key))).alias("bit"),
        )
        # Repartition by block first so that each task does not build and shuffle its own full-size filter.
        blocks_df = (
            bits_df.repartition("_block")
            .groupBy("_block")
            .agg(bitmap_construct_agg("bit").alias("_bitmap"))
        )
        return cls(materialize(blocks_df), n_blocks)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. ``key`` must match the table's key type."""
        probed_df = df.join(
            broadcast(self.blocks),
            _block_index(key, self.n_blocks) == col("_block"),
            "left",
        )
        may_match = least(*map(_get_bit, _bit_positions(key))).eqNullSafe(1)
        return probed_df.where(may_match).drop("_block", "_bitmap"), probed_df.where(
            ~may_match
        ).drop("_block", "_bitmap")


def _block_index(key: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bit_positions(key: Column) -> list[Column]:
    return [
        pmod(xxhash64(key, lit(hash_idx)), lit(_BLOCK_BITS))
        for hash_idx in range(_NUM_HASHES)
    ]


def _get_bit(bit: Column) -> Column:
    byte = substring("_bitmap", shiftright(bit, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
