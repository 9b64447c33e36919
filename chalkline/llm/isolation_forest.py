"""Isolation forest (Liu, Ting and Zhou, 2008): detect anomalies as points that take few random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored as arrays, one row per tree. Node ``i`` has children ``2i`` and ``2i + 1``."""

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, n_trees: int, max_samples: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random subsample of ``points``, which may have any number of rows."""
        rng = np.random.default_rng(seed)
        n_samples = min(max_samples, len(points))
        max_depth = math.ceil(math.log2(max(n_samples, 2)))
        shape = (n_trees, 1 << max_depth)
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            _average_path_length(n_samples),
        )
        for tree in range(n_trees):
            stack = [(1, 0, points[rng.choice(len(points), n_samples, replace=False)])]
            while stack:
                node, depth, samples = stack.pop()
                candidate_features = np.flatnonzero(
                    (samples != samples[:1]).any(axis=0)
                )
                if depth == max_depth or not len(candidate_features):
                    # Thresholds below an early leaf are infinite, so every point is routed to its leftmost descendant.
                    forest.path_lengths[
                        tree, (node << max_depth - depth) - shape[1]
                    ] = depth + _average_path_length(len(samples))
                    continue
                feature = candidate_features[rng.integers(len(candidate_features))]
                values = samples[:, feature]
                threshold = rng.uniform(values.min(), values.max())
                forest.features[tree, node], forest.cuts[tree, node] = (
                    feature,
                    threshold,
                )
                stack.append((2 * node, depth + 1, samples[values <= threshold]))
                stack.append((2 * node + 1, depth + 1, samples[values > threshold]))
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, where shorter paths score higher.

        A forest fitted on fewer than two points scores every point as 0.5.
        """
        if not self.usual_length:
            return np.full(len(points), 0.5)
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), np.intp)
            for _ in range(len(thresholds).bit_length() - 1):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes - len(thresholds)]
        return 2 ** (-total_path_length / len(self.cuts) / self.usual_length)


def _average_path_length(n_points: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n_points`` points."""
    if n_points <= 2:
        return max(n_points - 1, 0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points
