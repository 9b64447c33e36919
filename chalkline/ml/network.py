"""A feed-forward network with sigmoid hidden units and a softmax over two classes.

Each task runs backpropagation on its blocks using matrix multiplication, and Spark sums the gradients.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np

from chalkline.ml.array_model import ArrayModel, Arrays, log_loss, sigmoid
from chalkline.ml.blocks import Block, Blocks
from chalkline.ml.descent import iterate_lbfgs

# Sized so that a batch's activations fit in the CPU cache.
_BATCH_ROWS = 2048

Layers = list[tuple[np.ndarray, np.ndarray]]


class MLPScorer(ArrayModel):
    """Scores each row with the probability of class 1, given the layer ``sizes`` and flattened ``weights``."""

    @staticmethod
    def score(arrays: Arrays, columns: list[np.ndarray]) -> np.ndarray:
        folded_layers = _fold_biases(_unpack_layers(arrays["weights"], arrays["sizes"]))
        return sigmoid(_forward(folded_layers, np.array(columns, float))[-1][0])


def pack_inputs(columns: list[np.ndarray]) -> Block:
    """Pack columns into a block's ``inputs``, a float32 array of shape (n_features, n_rows)."""
    return {"inputs": np.array(columns, np.float32)}


def initialize_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Initialize weights so that every sigmoid starts centered and unsaturated, which halves the iterations needed."""
    rng = np.random.default_rng(seed)
    params = []
    for layer_idx, (n_in, n_out) in enumerate(pairwise(sizes)):
        # A sigmoid scales its input by 1/4 and shifts it by 1/2; the next hidden layer compensates for both.
        gain = 4.0 if 0 < layer_idx < len(sizes) - 2 else 1.0
        weights = rng.normal(0.0, gain / math.sqrt(n_in), (n_in, n_out))
        params += [
            (weights - weights.mean(axis=0) if layer_idx else weights).ravel(),
            np.zeros(n_out),
        ]
    return np.concatenate(params)


def train(
    blocks: Blocks,
    n_rows: int,
    sizes: Sequence[int],
    initial_weights: np.ndarray,
    tolerance: float,
) -> Iterator:
    """Minimize the mean log loss over all rows with L-BFGS, yielding the weights after each iteration."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        means = (
            blocks.total(
                partial(_loss_and_gradient, weights=weights, sizes=sizes), len(weights)
            )
            / n_rows
        )
        return means[0], means[1:]

    return iterate_lbfgs(objective, initial_weights, least_gradient=tolerance)


def count_correct_predictions(
    blocks: Blocks, sizes: Sequence[int], weights: np.ndarray
) -> int:
    """Count the rows whose predicted class matches the label."""
    folded_layers = _fold_biases(_unpack_layers(weights, sizes))

    def count_correct(block: Block) -> np.ndarray:
        return (
            (_forward(folded_layers, block["inputs"].astype(float))[-1] > 0)
            == block["labels"]
        ).sum(axis=1)

    return int(blocks.total(count_correct, 1)[0])


def _unpack_layers(weights: np.ndarray, sizes: Sequence[int]) -> Layers:
    """Split the flat weights into per-layer views: an (n_in, n_out) weight matrix and a bias column vector."""
    params = np.split(
        weights, np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(sizes)])
    )
    return [
        (layer[:-n_out].reshape(-1, n_out), layer[-n_out:, None])
        for layer, n_out in zip(params, sizes[1:])
    ]


def _fold_biases(layers: Layers) -> list[np.ndarray]:
    """Build one augmented matrix per layer for :func:`_forward`, with the biases in the last column.

    Since sigmoid(x) = (1 + tanh(x / 2)) / 2, hidden units can use tanh, with the constants folded into the matrices.
    """
    folded = [np.hstack([layers[0][0].T, layers[0][1]])]
    folded += [
        np.hstack([matrix.T / 2, biases + matrix.sum(axis=0)[:, None] / 2])
        for matrix, biases in layers[1:]
    ]
    return [*(matrix / 2 for matrix in folded[:-1]), np.diff(folded[-1], axis=0)]


def _forward(folded_layers: list[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    """Run the forward pass and return the inputs, the hidden activations and the logits of class 1.

    Each array has one column per sample. The inputs and hidden activations end with a row of ones for the bias.
    """
    activations = [np.vstack([inputs, np.ones_like(inputs[0])])]
    for matrix in folded_layers[:-1]:
        hidden = np.empty((len(matrix) + 1, inputs.shape[1]), inputs.dtype)
        np.tanh(np.matmul(matrix, activations[-1], out=hidden[:-1]), out=hidden[:-1])
        hidden[-1] = 1
        activations.append(hidden)
    return [*activations, folded_layers[-1] @ activations[-1]]


def _loss_and_gradient(
    block: Block, weights: np.ndarray, sizes: Sequence[int]
) -> np.ndarray:
    totals = np.zeros(1 + len(weights))
    layers = _unpack_layers(weights.astype(np.float32), sizes)
    gradients = _unpack_layers(totals[1:], sizes)
    folded_layers = _fold_biases(layers)
    for start in range(0, len(block["labels"]), _BATCH_ROWS):
        batch = slice(start, start + _BATCH_ROWS)
        labels, (*activations, logits) = block["labels"][batch], _forward(
            folded_layers, block["inputs"][:, batch]
        )
        totals[0] += log_loss(logits, labels)
        residuals = sigmoid(logits) - labels
        deltas = np.concatenate([-residuals, residuals])
        for layer_idx in reversed(range(len(layers))):
            (weight_grad, bias_grad), products = (
                gradients[layer_idx],
                activations[layer_idx] @ deltas.T,
            )
            weight_grad += (
                (products[:-1] + products[-1]) / 2 if layer_idx else products[:-1]
            )
            bias_grad += products[-1:].T
            if layer_idx:
                tanh_squared = np.square(
                    activations[layer_idx][:-1], out=activations[layer_idx][:-1]
                )
                deltas = (layers[layer_idx][0] / 4) @ deltas
                deltas *= np.subtract(1, tanh_squared, out=tanh_squared)
    return totals
