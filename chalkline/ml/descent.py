"""L-BFGS optimiser for objectives that need a full pass over the training data per evaluation."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MAX_LINE_SEARCH_STEPS = 20


def iterate_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    *,
    least_gradient: float = 0.0,
    least_gain: float = 0.0,
    precondition: Callable[[np.ndarray], np.ndarray] = np.copy,
) -> Iterator[np.ndarray]:
    """Yield the weights after each iteration, given an ``objective`` that returns the loss and its gradient.

    Stops when the gradient norm is at most ``least_gradient`` times the loss, the expected loss decrease is at most
    ``least_gain``, or the line search fails. ``precondition`` applies an estimate of the inverse Hessian.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(weights)
    while np.linalg.norm(gradient) > least_gradient * loss:
        step = -_compute_search_direction(gradient, history, precondition)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            expected_decrease = -gradient @ step
            if expected_decrease <= least_gain:
                return
            next_loss, next_gradient = objective(weights + step)
            if next_loss <= loss - _SUFFICIENT_DECREASE * expected_decrease:
                break
            step *= min(
                0.5,
                max(
                    0.1,
                    expected_decrease / (2 * (next_loss - loss + expected_decrease)),
                ),
            )
        else:
            return
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        weights = weights + step
        loss = next_loss
        gradient = next_gradient
        yield weights


def run_iterations(
    iterations: Iterator[np.ndarray], weights: np.ndarray, n_iterations: int
) -> np.ndarray:
    """Return the weights after up to ``n_iterations`` more iterations, or ``weights`` if the optimiser has stopped."""
    for _ in range(n_iterations):
        weights = next(iterations, weights)
    return weights


def _compute_search_direction(
    gradient: np.ndarray,
    history: deque,
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    direction = precondition(gradient)
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ precondition(grad_delta))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
