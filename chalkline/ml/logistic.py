"""Logistic regression on numeric and categorical features, storing categories as indices instead of one-hot vectors.

The weights are the intercept, one per numeric feature, and one per one-hot slot of each categorical feature. One pass
computes the Gram matrix entries used to precondition L-BFGS, which then needs about ten more passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from chalkline.ml.array_model import ArrayModel, Arrays, log_loss, sigmoid
from chalkline.ml.blocks import Block, Blocks, in_blocks
from chalkline.ml.descent import run_iterations, iterate_lbfgs

_MAX_LOW_CARDINALITY_SLOTS = 16
# Minimum decrease in total loss that justifies another pass: a floor for rounding error, plus a per-row tolerance.
_LEAST_GAIN, _LEAST_GAIN_PER_ROW = 1e-5, 1e-9


class LogisticScorer(ArrayModel):
    """Scores rows using ``weights``. Inputs are the numeric features, then one category index per ``n_slots`` entry."""

    @staticmethod
    def score(arrays: Arrays, columns: list[np.ndarray]) -> np.ndarray:
        design = _DesignMatrix(
            len(columns) - len(arrays["n_slots"]), arrays["n_slots"].tolist()
        )
        numeric = np.array(columns[: design.n_numbers], float)
        indices = columns[design.n_numbers :]
        return sigmoid(design.log_odds(arrays["weights"], numeric, indices))


def fit_logistic(
    train_df: DataFrame,
    n_rows: int,
    n_positive: int,
    label_col: str,
    numeric_cols: Sequence[str],
    n_slots: Mapping[str, int],
    max_iterations: int,
) -> LogisticScorer:
    """Minimise the total log loss plus an L2 penalty of half the squared weights, excluding the intercept.

    Both classes must be present. ``n_slots`` maps each index column to its one-hot size. An index equal to that size
    encodes as all zeros.
    """
    design = _DesignMatrix(len(numeric_cols), list(n_slots.values()))
    positive_rate = n_positive / n_rows
    penalties = np.minimum(np.arange(design.n_weights), 1.0)
    initial_weights = (1 - penalties) * math.log(positive_rate / (1 - positive_rate))
    with in_blocks(
        train_df, n_rows, label_col, [*numeric_cols, *n_slots], design.pack
    ) as blocks:

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            sums = blocks.total(
                partial(design.loss_and_gradient, weights=weights), len(weights)
            )
            return sums[0] + penalties @ weights**2 / 2, sums[1:] + penalties * weights

        iterations = iterate_lbfgs(
            objective,
            initial_weights,
            least_gain=_LEAST_GAIN + _LEAST_GAIN_PER_ROW * n_rows,
            precondition=design.inverse_hessian(
                blocks, positive_rate * (1 - positive_rate), penalties
            ),
        )
        weights = run_iterations(iterations, initial_weights, max_iterations)
    return LogisticScorer.of(
        [*numeric_cols, *n_slots],
        weights=weights,
        n_slots=np.array(design.n_slots, int),
    )


@dataclass(frozen=True)
class _DesignMatrix:
    n_numbers: int
    n_slots: list[int]

    @property
    def n_weights(self) -> int:
        return 1 + self.n_numbers + sum(self.n_slots)

    def pack(self, columns: list[np.ndarray]) -> Block:
        indices = np.array(
            columns[self.n_numbers :], np.min_scalar_type(max(self.n_slots, default=0))
        )
        return {
            "numbers": np.array(columns[: self.n_numbers], np.float32),
            "indices": indices,
        }

    def log_odds(
        self, weights: np.ndarray, numeric: np.ndarray, indices: Sequence[np.ndarray]
    ) -> np.ndarray:
        intercept, numeric_weights, *categorical_weights = np.split(
            weights, np.cumsum([1, self.n_numbers, *self.n_slots])
        )
        categorical_terms = (
            np.append(slot_weights, 0.0).take(index)
            for slot_weights, index in zip(categorical_weights, indices)
        )
        return sum(categorical_terms, numeric_weights @ numeric + intercept)

    def loss_and_gradient(self, block: Block, weights: np.ndarray) -> np.ndarray:
        numeric = block["numbers"].astype(float)
        indices = block["indices"].astype(np.intp)
        labels = block["labels"]
        log_odds = self.log_odds(weights, numeric, indices)
        return np.append(
            log_loss(log_odds, labels),
            self._products(sigmoid(log_odds) - labels, numeric, indices),
        )

    def inverse_hessian(
        self, blocks: Blocks, curvature: float, penalties: np.ndarray
    ) -> Callable:
        """Return a function that applies the initial inverse Hessian, using memory linear in the number of slots.

        A feature's one-hot slots are mutually exclusive, so a high-cardinality feature forms a diagonal block, the
        *tail*, which is eliminated via the Schur complement. With several such features, a multiple of the diagonal
        bounds the block.
        """
        is_high_cardinality = [n > _MAX_LOW_CARDINALITY_SLOTS for n in self.n_slots]
        in_tail = np.repeat(
            [False, *is_high_cardinality], [1 + self.n_numbers, *self.n_slots]
        )
        in_head = ~in_tail
        hessian_rows = curvature * blocks.total(
            self._head_products, int(in_head.sum()) * self.n_weights
        )
        cross_block = hessian_rows[:, in_tail]
        diagonal = sum(is_high_cardinality) * hessian_rows[0, in_tail] + 1
        schur_inverse = np.linalg.inv(
            hessian_rows[:, in_head]
            + np.diag(penalties[in_head])
            - cross_block / diagonal @ cross_block.T
        )

        def solve(gradient: np.ndarray) -> np.ndarray:
            solution = np.empty_like(gradient)
            solution[in_head] = schur_inverse @ (
                gradient[in_head] - cross_block @ (gradient[in_tail] / diagonal)
            )
            solution[in_tail] = (
                gradient[in_tail] - solution[in_head] @ cross_block
            ) / diagonal
            return solution

        return solve

    def _head_products(self, block: Block) -> np.ndarray:
        numeric = block["numbers"].astype(float)
        indices = block["indices"].astype(np.intp)
        indicators = (
            index == slot
            for index, n in zip(indices, self.n_slots)
            if n <= _MAX_LOW_CARDINALITY_SLOTS
            for slot in range(n)
        )
        head_columns = [np.ones(numeric.shape[1]), *numeric, *indicators]
        return np.array(
            [
                self._products(np.asarray(values, float), numeric, indices)
                for values in head_columns
            ]
        )

    def _products(
        self, values: np.ndarray, numeric: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Compute ``X.T @ values`` for the design matrix ``X``, giving one entry per weight."""
        slot_sums = (
            np.bincount(index, values, n)[:n] for index, n in zip(indices, self.n_slots)
        )
        return np.concatenate([[values.sum()], numeric @ values, *slot_sums])
