"""Shared utilities for random forests and boosted trees: uint8 feature binning and histogram-based split finding.

Trees use a binary heap layout. The root is node 1, and node *n* has children 2n and 2n + 1. A row goes right if its
bin for the node's feature exceeds the split bin. Leaves route all rows left, so every path ends on the last level.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from chalkline.ml.array_model import ArrayModel
from chalkline.ml.blocks import Block, Blocks, in_blocks

BINS = 32
NO_SPLIT = 255
DRAW_RANGE = 1 << 16

_THRESHOLD_SAMPLE_ROWS = 1 << 15


class TreeEnsemble(ArrayModel):
    """Stores one tree per row of ``features``, ``cuts`` and ``leaves``, plus bin ``thresholds`` and ``importances``."""

    @property
    def featureImportances(self) -> DenseVector:
        """Impurity reduction per feature, named to match MLlib's tree model API."""
        return DenseVector(self.arrays()["importances"])


@dataclass(frozen=True)
class Splits:
    """The best split for each node in a batch. ``counts`` and ``means`` describe the left and right children."""

    features: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    counts: np.ndarray
    means: np.ndarray

    @classmethod
    def best(
        cls, counts: np.ndarray, target_sums: np.ndarray, min_leaf_rows: int
    ) -> Splits:
        """Find the splits that most reduce squared error, given row counts and target sums per node, feature and bin.

        For a binary target this is equivalent to the Gini criterion. Nodes with no positive gain get ``NO_SPLIT``.
        """
        n_left = counts.cumsum(axis=2, dtype=float)
        sum_left = target_sums.cumsum(axis=2, dtype=float)
        n_right = n_left[:, :, -1:] - n_left
        sum_right = sum_left[:, :, -1:] - sum_left
        mean_left = sum_left / np.maximum(n_left, 1)
        mean_right = sum_right / np.maximum(n_right, 1)
        gains = (
            n_left
            * n_right
            / np.maximum(n_left[:, :, -1:], 1)
            * (mean_left - mean_right) ** 2
        )
        gains[np.minimum(n_left, n_right) < min_leaf_rows] = 0
        nodes = np.arange(len(gains))
        features, split_bins = np.divmod(
            gains.reshape(len(gains), -1).argmax(axis=1), BINS
        )
        has_gain = gains[nodes, features, split_bins] > 0
        idx = nodes, features, np.where(has_gain, split_bins, BINS - 1)
        child_stats = [
            np.column_stack([left[idx], right[idx]])
            for left, right in ((n_left, n_right), (mean_left, mean_right))
        ]
        return cls(
            features,
            np.where(has_gain, split_bins, NO_SPLIT).astype(np.uint8),
            gains[idx],
            *child_stats,
        )


@contextmanager
def in_bins(
    rows: DataFrame, n_rows: int, row_id: str, label: str, inputs: Sequence[str]
) -> Iterator[tuple[Blocks, np.ndarray]]:
    """Yield all rows as blocks of ``bins`` (n_features, n_rows) and row ID ``hashes``, along with the bin thresholds.

    As in MLlib, the candidate thresholds are quantiles of a sample. Splits are then chosen on the full dataset.
    """
    id_hash = xxhash64(row_id)
    sample = rows.where(pmod(id_hash, lit(n_rows)) < _THRESHOLD_SAMPLE_ROWS).select(
        *inputs
    )
    sample = sample.orderBy(*inputs).limit(2 * _THRESHOLD_SAMPLE_ROWS).toArrow()
    thresholds = np.array(
        [_compute_bin_thresholds(column.to_numpy()) for column in sample.columns]
    )

    def pack_block(columns: list[np.ndarray]) -> Block:
        return {
            "hashes": columns[0].astype(np.uint32),
            "bins": binned(columns[1:], thresholds),
        }

    with in_blocks(
        rows, n_rows, label, [id_hash.alias("id_hash"), *inputs], pack_block
    ) as blocks:
        yield blocks, thresholds


def binned(columns: list[np.ndarray], thresholds: np.ndarray) -> np.ndarray:
    """Return the bin index for each feature and row: the number of the feature's thresholds below the value."""
    return np.array(
        [edges.searchsorted(values) for edges, values in zip(thresholds, columns)],
        np.uint8,
    )


def draw_uniform_ints(hashes: np.ndarray, seed: int, tree_idx: int) -> np.ndarray:
    """Draw a uniform integer in ``[0, DRAW_RANGE)`` per row, determined only by the row ID, seed and tree index."""
    mask, multiplier = np.random.SeedSequence([seed, tree_idx]).generate_state(2)
    return ((hashes ^ mask) * (multiplier | np.uint32(1))) >> np.uint32(16)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` using NumPy's fastest ``take`` mode. The indices must be in bounds."""
    return values.take(indices, mode="wrap")


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    unique_values, counts = np.unique(values, return_counts=True)
    edges = (unique_values[:-1] + unique_values[1:]) / 2
    if len(edges) >= BINS:
        quantile_indices = counts.cumsum().searchsorted(
            np.arange(1, BINS) * len(values) / BINS
        )
        edges = np.unique(edges[np.minimum(quantile_indices, len(edges) - 1)])
    return np.pad(edges, (0, BINS - 1 - len(edges)), constant_values=np.inf)
