"""A random forest that grows all its trees level by level, with one Spark job per level.

Tasks build histograms of row counts per active node, feature, bin and label. These are shuffled by tree to select the
splits. No state is stored per row and tree: a row's bootstrap weight and node are recomputed on every pass.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from chalkline.ml.array_model import Arrays
from chalkline.ml.blocks import Block, Blocks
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

_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
_BOOTSTRAP_COUNTS = _POISSON_CDF.searchsorted(
    (np.arange(DRAW_RANGE) + 0.5) / DRAW_RANGE
).astype(np.uint8)
_FIRST_IN_BAG = int(np.count_nonzero(_BOOTSTRAP_COUNTS == 0))
# Up to this depth, evaluating every node on bitmaps (eight rows per byte) is faster than per-row traversal.
_BITMAP_LEVELS = 7


class Forest(TreeEnsemble):
    """Scores a row by averaging the positive-class probability of its leaf in each tree."""

    @staticmethod
    def score(arrays: Arrays, columns: list[np.ndarray]) -> np.ndarray:
        n_trees, n_leaves = arrays["leaves"].shape
        router = _TreeRouter(
            arrays["features"], arrays["cuts"], n_leaves.bit_length() - 1
        )
        rows = router.prepared(binned(columns, arrays["thresholds"]))
        row_indices = np.arange(len(columns[0]))
        row_offsets = row_indices * len(columns)
        tree_probs = (
            leaves[router.places(tree, rows, row_indices, row_offsets)]
            for tree, leaves in enumerate(arrays["leaves"])
        )
        return sum(tree_probs) / n_trees


def fit_forest(
    blocks: Blocks,
    thresholds: np.ndarray,
    inputs: Sequence[str],
    *,
    n_trees: int,
    max_depth: int,
    min_leaf_rows: int,
    seed: int,
    is_random: bool = True,
) -> Forest:
    """Fit each tree on a Poisson bootstrap of all rows, sampling sqrt(n_features) candidate features per node.

    If ``is_random`` is false, each tree uses every row once and considers all features, like a plain decision tree.
    """
    features = np.zeros((n_trees, 1 << max_depth), np.uint8)
    cuts = np.full_like(features, NO_SPLIT)
    leaf_probs = np.zeros((n_trees, 1))
    gains = np.zeros((n_trees, len(inputs)))
    is_active = np.ones((n_trees, 1), bool)
    for depth in range(max_depth):
        upper_levels = np.s_[:, : 1 << depth]
        level = _TreeLevel(
            features[upper_levels],
            cuts[upper_levels],
            is_active,
            depth,
            len(inputs),
            min_leaf_rows,
            seed,
            is_random,
        )
        splits_by_tree = (
            blocks.reduce_by_key(level.histograms, level.splits)
            if is_active.any()
            else {}
        )
        leaf_probs = leaf_probs.repeat(2, axis=1)
        is_active = np.zeros((n_trees, 2 << depth), bool)
        for tree, splits in splits_by_tree.items():
            node_positions = np.flatnonzero(level.is_open[tree])
            nodes = node_positions + (1 << depth)
            children = 2 * node_positions[:, None] + (0, 1)
            features[tree, nodes], cuts[tree, nodes] = splits.features, splits.cuts
            gains[tree] += np.bincount(splits.features, splits.gains, len(inputs))
            leaf_probs[tree, children] = splits.means
            is_impure = (splits.means > 0) & (splits.means < 1)
            is_active[tree, children] = (
                is_impure
                & (splits.counts >= 2 * min_leaf_rows)
                & (splits.gains > 0)[:, None]
            )
    total_gains = gains.sum(axis=1, keepdims=True)
    importances = (gains / np.where(total_gains > 0, total_gains, 1)).mean(axis=0)
    arrays = {"features": features, "cuts": cuts, "leaves": leaf_probs}
    return Forest.of(inputs, thresholds=thresholds, importances=importances, **arrays)


@dataclass(frozen=True)
class _TreeLevel:
    """The trees grown to ``depth``. ``is_open`` marks the active nodes at that depth, which may still be split."""

    features: np.ndarray
    cuts: np.ndarray
    is_open: np.ndarray
    depth: int
    n_features: int
    min_leaf_rows: int
    seed: int
    is_random: bool

    def histograms(self, blocks: Iterator[Block]) -> Iterator[tuple[int, bytes]]:
        """Yield a task's compressed histograms tree by tree, so that only one is in memory at a time."""
        router = _TreeRouter(self.features, self.cuts, self.depth)
        prepared_blocks = [
            (
                block["hashes"],
                block["labels"] * np.uint8(BINS),
                router.prepared(block["bins"]),
            )
            for block in blocks
        ]
        for tree in (
            np.flatnonzero(self.is_open.any(axis=1)).tolist() if prepared_blocks else ()
        ):
            is_active = self.is_open[tree]
            candidates = self._tried(tree)
            # Rows that have already reached a leaf are counted in a trailing dummy slot, which is discarded.
            n_active = candidates.shape[1]
            slots = np.where(is_active, is_active.cumsum() - 1, n_active)
            node_offsets = slots * 2 * BINS
            node_candidates = candidates.take(slots, axis=1, mode="clip")
            counts = np.zeros((len(candidates), (n_active + 1) * 2 * BINS), np.int32)
            for hashes, label_offsets, rows in prepared_blocks:
                in_bag, sample_weights = self._bag(tree, hashes)
                row_offsets = in_bag * self.n_features
                node_positions = router.places(tree, rows, in_bag, row_offsets)
                hist_offsets = take_unchecked(node_offsets, node_positions)
                hist_offsets += take_unchecked(label_offsets, in_bag)
                for candidate_counts, feature_by_node in zip(counts, node_candidates):
                    indices = take_unchecked(feature_by_node, node_positions)
                    indices += row_offsets
                    np.add.at(
                        candidate_counts,
                        np.add(
                            hist_offsets,
                            take_unchecked(rows.cells, indices),
                            out=indices,
                        ),
                        sample_weights,
                    )
            yield tree, _compress_counts(counts[:, : -2 * BINS].ravel())

    def splits(self, tree: int, histograms: Iterator[bytes]) -> Splits:
        """Merge a tree's per-task histograms and return the best split for each active node."""
        candidates = self._tried(tree)
        counts = np.zeros(candidates.size * 2 * BINS, np.int64)
        for histogram in histograms:
            _add_compressed(counts, histogram)
        neg_counts, pos_counts = counts.reshape(*candidates.shape, 2, BINS).transpose(
            2, 1, 0, 3
        )
        best = Splits.best(neg_counts + pos_counts, pos_counts, self.min_leaf_rows)
        return replace(
            best,
            features=candidates[best.features, np.arange(candidates.shape[1])].astype(
                np.uint8
            ),
        )

    def _bag(self, tree: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of a tree's in-bag rows and their bootstrap weights."""
        if not self.is_random:
            return np.arange(len(hashes)), np.ones(len(hashes), np.int32)
        draws = draw_uniform_ints(hashes, self.seed, tree)
        in_bag = np.flatnonzero(draws >= _FIRST_IN_BAG)
        return in_bag, take_unchecked(
            _BOOTSTRAP_COUNTS, take_unchecked(draws, in_bag)
        ).astype(np.int32)

    def _tried(self, tree: int) -> np.ndarray:
        """Return the candidate split features, with one column per active node."""
        if not self.is_random:
            return np.arange(self.n_features)[:, None].repeat(
                self.is_open[tree].sum(), axis=1
            )
        sort_keys = np.random.default_rng([self.seed, tree, self.depth]).random(
            (self.is_open[tree].sum(), self.n_features)
        )
        return sort_keys.argsort(axis=1)[
            :, : math.ceil(math.sqrt(self.n_features))
        ].T.copy()


@dataclass(frozen=True)
class _BinnedRows:
    """Bin indices in row-major order (``cells``), and a bitmap of the rows routed right at each upper-level split."""

    cells: np.ndarray
    go_right: np.ndarray


class _TreeRouter:
    """Routes rows to their nodes at ``depth``. Upper-level splits repeat across trees, so each is evaluated once."""

    def __init__(self, features: np.ndarray, cuts: np.ndarray, depth: int):
        self._features = features
        self._cuts = cuts
        self._depth = depth
        self._top = min(depth, _BITMAP_LEVELS)
        split_keys = (
            features[:, : 1 << self._top].astype(np.intp) * (NO_SPLIT + 1)
            + cuts[:, : 1 << self._top]
        )
        unique_keys = np.unique(split_keys)
        self._tests = [divmod(key, NO_SPLIT + 1) for key in unique_keys.tolist()]
        self._test_of_node = unique_keys.searchsorted(split_keys)

    def prepared(self, bins: np.ndarray) -> _BinnedRows:
        """Convert a bin matrix of shape (n_features, n_rows) to the input format of :meth:`places`."""
        return _BinnedRows(
            bins.T.ravel(),
            np.array(
                [np.packbits(bins[feature] > cut) for feature, cut in self._tests]
            ),
        )

    def places(
        self,
        tree: int,
        rows: _BinnedRows,
        row_indices: np.ndarray,
        row_offsets: np.ndarray,
    ) -> np.ndarray:
        """Return each selected row's node position within the level, counted from the left.

        ``row_offsets`` gives the offset of each selected row's first bin in ``rows.cells``.
        """
        nodes = take_unchecked(
            self._top_nodes(tree, rows.go_right), row_indices
        ).astype(np.intp)
        features = self._features[tree].astype(np.intp)
        cuts = self._cuts[tree]
        for _ in range(self._top, self._depth):
            cell_indices = take_unchecked(features, nodes)
            cell_indices += row_offsets
            goes_right = take_unchecked(rows.cells, cell_indices) > take_unchecked(
                cuts, nodes
            )
            nodes += nodes
            nodes += goes_right.view(np.uint8)
        nodes -= 1 << self._depth
        return nodes

    def _top_nodes(self, tree: int, go_right: np.ndarray) -> np.ndarray:
        n_bytes = go_right.shape[1]
        nodes = np.ones(8 * n_bytes, np.uint8)
        node_masks = np.empty((2 << self._top, n_bytes), np.uint8)
        node_masks[1] = 0xFF
        for level in range(self._top):
            width = 1 << level
            right_masks = go_right[self._test_of_node[tree, width : 2 * width]]
            right_masks &= node_masks[width : 2 * width]
            nodes += nodes
            nodes += np.unpackbits(np.bitwise_or.reduce(right_masks))
            if level + 1 < self._top:
                np.bitwise_xor(
                    node_masks[width : 2 * width],
                    right_masks,
                    out=node_masks[2 * width : 4 * width : 2],
                )
                node_masks[2 * width + 1 : 4 * width : 2] = right_masks
        return nodes


def _compress_counts(counts: np.ndarray) -> bytes:
    """Compress counts as a nonzero bitmap plus byte planes, since deep in a tree most are 0 and the rest are small."""
    is_nonzero = counts > 0
    byte_planes = (
        counts.take(np.flatnonzero(is_nonzero)).view(np.uint8).reshape(-1, 4).T
    )
    return zlib.compress(np.packbits(is_nonzero).tobytes() + byte_planes.tobytes(), 1)


def _add_compressed(counts: np.ndarray, compressed: bytes) -> None:
    bitmap, byte_planes = np.split(
        np.frombuffer(zlib.decompress(compressed), np.uint8), [len(counts) // 8]
    )
    counts[np.flatnonzero(np.unpackbits(bitmap).view(bool))] += (
        byte_planes.reshape(4, -1).T.ravel().view(np.int32)
    )
