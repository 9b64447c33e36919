"""Gradient-boosted trees with logistic loss, using at most one Spark job per tree level.

Tasks build residual histograms per node, feature and bin, and the driver chooses the splits from them.
A tree's first pass also builds joint histograms with the candidate features for its root split. If the root splits
on one of them, the second level's histograms can be derived exactly, which saves a pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from chalkline.ml.array_model import Arrays, sigmoid
from chalkline.ml.blocks import BLOCK_ROWS, Block, Blocks
from chalkline.ml.trees import (
    BINS,
    DRAW_RANGE,
    NO_SPLIT,
    Splits,
    TreeEnsemble,
    binned,
    draw_uniform_ints,
    take_unchecked,
)

# Refresh the cached log odds after this many trees; a pass applies only the trees added since the last refresh.
_TREES_PER_CACHE = 10
# A row's count and quantized residual are packed into one double, in which per-block sums of both are exact.
_RESIDUAL_UNIT = 1 << 18
_ROW_UNIT = 4.0 * BLOCK_ROWS * _RESIDUAL_UNIT
# A leaf's mean residual is divided by this upper bound on the second derivative of the loss.
_CURVATURE = 0.25
# Number of candidate features for the next root split, chosen by their gain at the previous root.
_LIKELY_ROOTS = 2


@dataclass(frozen=True)
class _Tree:
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def places(self, bins: np.ndarray, depth: int) -> np.ndarray:
        """Return each row's left-to-right node index at ``depth``. With few nodes, testing all rows per node is fastest."""
        nodes = np.ones(bins.shape[1], np.uint8)
        for level in range(depth):
            goes_right = np.zeros(len(nodes), bool)
            for node in range(1 << level, 2 << level):
                goes_right |= (nodes == node) & (
                    bins[self.features[node]] > self.cuts[node]
                )
            nodes += nodes + goes_right.view(np.uint8)
        return nodes - np.uint8(1 << depth)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        return take_unchecked(
            self.leaves, self.places(bins, len(self.leaves).bit_length() - 1)
        )


class BoostedTrees(TreeEnsemble):
    """Predicts each row's probability as the sigmoid of its summed leaf values."""

    @staticmethod
    def score(arrays: Arrays, columns: list[np.ndarray]) -> np.ndarray:
        bins = binned(columns, arrays["thresholds"])
        trees = map(
            _Tree, arrays["features"], arrays["cuts"], arrays["leaves"].astype(float)
        )
        return sigmoid(sum(tree.log_odds(bins) for tree in trees))


def fit_boosted_trees(
    blocks: Blocks,
    thresholds: np.ndarray,
    inputs: Sequence[str],
    *,
    n_rounds: int,
    learning_rate: float,
    max_depth: int,
    row_share: float,
    seed: int,
) -> BoostedTrees:
    """Fit each tree, of at most seven levels, to the residuals of a new random subsample of the rows.

    As in MLlib, the first tree is the initial estimate and is not shrunk by the learning rate.
    """
    trees = []
    gains = np.zeros(len(inputs))
    root_candidates = [0]
    for n_cached in range(0, n_rounds, _TREES_PER_CACHE):
        with blocks.mapped(partial(_with_log_odds, trees=tuple(trees))) as scored:
            for round_index in range(
                n_cached, min(n_cached + _TREES_PER_CACHE, n_rounds)
            ):
                n_leaves = 1 << max_depth
                tree = _Tree(
                    np.zeros(n_leaves, np.uint8),
                    np.full(n_leaves, NO_SPLIT, np.uint8),
                    np.zeros(n_leaves, np.float32),
                )
                boosting_round = _BoostingRound(
                    trees[n_cached:], tree, round_index, row_share, seed
                )
                joint_histograms = scored.total(
                    partial(boosting_round.pairs, roots=root_candidates),
                    2 * len(root_candidates) * len(inputs) * BINS**2,
                )
                root_histograms = joint_histograms[:, 0].sum(axis=1, keepdims=True)
                for depth in range(max_depth):
                    if depth == 0:
                        histograms = root_histograms
                    elif depth == 1 and tree.features[1] in root_candidates:
                        children = np.split(
                            joint_histograms[
                                :, root_candidates.index(tree.features[1])
                            ],
                            [int(tree.cuts[1]) + 1],
                            axis=1,
                        )
                        histograms = np.stack(
                            [child.sum(axis=1) for child in children], axis=1
                        )
                    else:
                        histograms = scored.total(
                            partial(boosting_round.histograms, depth=depth),
                            n_leaves * len(inputs) * BINS,
                        )
                    splits, nodes = Splits.best(*histograms, min_leaf_rows=1), slice(
                        1 << depth, 2 << depth
                    )
                    tree.features[nodes], tree.cuts[nodes] = (
                        splits.features,
                        splits.cuts,
                    )
                    gains += np.bincount(splits.features, splits.gains, len(inputs))
                tree.leaves[:] = (
                    splits.means.ravel()
                    / _CURVATURE
                    * (learning_rate if round_index else 1.0)
                )
                trees.append(tree)
                feature_splits = Splits.best(
                    *root_histograms.swapaxes(1, 2), min_leaf_rows=1
                )
                root_candidates = np.argsort(-feature_splits.gains, kind="stable")[
                    :_LIKELY_ROOTS
                ].tolist()
    arrays = {
        name: np.array([getattr(tree, name) for tree in trees])
        for name in ("features", "cuts", "leaves")
    }
    return BoostedTrees.of(inputs, thresholds=thresholds, importances=gains, **arrays)


@dataclass(frozen=True)
class _BoostingRound:
    """The tree being fitted, and the ``recent`` trees not yet included in the blocks' cached log odds."""

    recent: list[_Tree]
    tree: _Tree
    number: int
    row_share: float
    seed: int

    def histograms(self, block: Block, depth: int) -> np.ndarray:
        """Compute the count and residual sum of the sampled rows per node, feature and bin."""
        bins, n_nodes = block["bins"], 1 << depth
        weights = self._weights(block)
        offsets = self.tree.places(bins, depth).astype(np.uint16) * BINS
        totals = np.empty((n_nodes, len(bins), BINS))
        # Counting two features jointly halves the scattered writes, which dominate the cost.
        for feature_a in range(0, len(bins), 2):
            feature_b = min(feature_a + 1, len(bins) - 1)
            flat_indices = (offsets + bins[feature_a]) * BINS + bins[feature_b]
            joint_histogram = np.bincount(
                flat_indices, weights, n_nodes * BINS * BINS
            ).reshape(n_nodes, BINS, BINS)
            totals[:, feature_a], totals[:, feature_b] = joint_histogram.sum(
                axis=2
            ), joint_histogram.sum(axis=1)
        return _unpack_counts_and_sums(totals)

    def pairs(self, block: Block, roots: Sequence[int]) -> np.ndarray:
        """Compute joint histograms: like :meth:`histograms`, but grouped by each ``roots`` feature's bins, not by node."""
        bins = block["bins"]
        weights = self._weights(block)
        totals = np.empty((len(roots), BINS, len(bins), BINS))
        for root_totals, root_feature in zip(totals, roots):
            offsets = bins[root_feature].astype(np.uint16) * BINS
            for feature, feature_bins in enumerate(bins):
                root_totals[:, feature] = np.bincount(
                    offsets + feature_bins, weights, BINS * BINS
                ).reshape(BINS, BINS)
        return _unpack_counts_and_sums(totals)

    def _weights(self, block: Block) -> np.ndarray:
        log_odds = sum(
            (tree.log_odds(block["bins"]) for tree in self.recent), block["log_odds"]
        )
        weights = np.rint(
            (block["labels"] - sigmoid(log_odds)) * _RESIDUAL_UNIT
        ).astype(float)
        weights += _ROW_UNIT
        weights *= draw_uniform_ints(block["hashes"], self.seed, self.number) < round(
            self.row_share * DRAW_RANGE
        )
        return weights


def _unpack_counts_and_sums(totals: np.ndarray) -> np.ndarray:
    counts = np.rint(totals / _ROW_UNIT)
    return np.array([counts, (totals - counts * _ROW_UNIT) / _RESIDUAL_UNIT])


def _with_log_odds(block: Block, trees: Sequence[_Tree]) -> Block:
    initial_log_odds = np.zeros(len(block["labels"]), np.float32)
    return {
        **block,
        "log_odds": sum(
            (tree.log_odds(block["bins"]) for tree in trees), initial_log_odds
        ),
    }
