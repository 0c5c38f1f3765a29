"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse matrix.

A single weight vector scores each row, and ordered thresholds map the scores to grades:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 1000
_HISTORY = 20
# Stop when the last _HISTORY iterations improve the loss by less than this fraction of its
# initial value.
_TOLERANCE = 1e-4


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> SparseRows:
        """Return the transpose of the matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


class OrdinalModel(NamedTuple):
    """A fitted model with shared ``weights`` and ``thresholds`` between ascending ``grades``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the predicted probability of each grade for each row."""
        cutpoints = np.r_[-np.inf, self.thresholds, np.inf]
        return np.diff(_sigmoid(cutpoints - features.times(self.weights)[:, None]))


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, penalty: float
) -> OrdinalModel:
    """Minimise the negative log likelihood plus ``penalty / 2`` times the squared weights."""
    levels, ranks, counts = np.unique(grades, return_inverse=True, return_counts=True)
    n_weights = features.shape[1]
    n_thresholds = len(levels) - 1
    if n_thresholds < 1:
        return OrdinalModel(np.zeros(n_weights), np.zeros(0), np.r_[levels, 0.0][:1])

    # Parameterise by the first threshold and the log of each gap so the thresholds stay ordered.
    def unpack_thresholds(parameters: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.r_[parameters[n_weights], np.exp(parameters[n_weights + 1 :])]
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:n_weights]
        cutpoints = np.r_[-np.inf, unpack_thresholds(parameters), np.inf]
        scores = features.times(weights)
        gaps = np.diff(cutpoints)[1:-1]
        logit_below = cutpoints[ranks] - scores
        logit_above = scores - cutpoints[ranks + 1]
        loss = np.logaddexp(0, logit_below).sum() + np.logaddexp(0, logit_above).sum()
        loss += penalty / 2 * weights @ weights - counts[1:-1] @ np.log(
            -np.expm1(-gaps)
        )
        prob_below = _sigmoid(logit_below)
        prob_above = _sigmoid(logit_above)
        threshold_grad = (
            np.bincount(ranks, prob_below)[1:] - np.bincount(ranks, prob_above)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1]
        increment_grad[1:] = gaps * (increment_grad[1:] - counts[1:-1] / np.expm1(gaps))
        weight_grad = (
            features.transposed().times(prob_above - prob_below) + penalty * weights
        )
        return loss, np.r_[weight_grad, increment_grad]

    cumulative_counts = np.cumsum(counts)[:-1]
    prior_logits = np.log(cumulative_counts / (len(grades) - cumulative_counts))
    initial_params = np.r_[
        np.zeros(n_weights), prior_logits[0], np.log(np.diff(prior_logits))
    ]
    sum_squares = np.bincount(features.columns, features.values**2, n_weights)
    solution = _minimise(
        objective,
        initial_params,
        np.r_[sum_squares + penalty, np.full(n_thresholds, len(grades))],
    )
    return OrdinalModel(solution[:n_weights], unpack_thresholds(solution), levels)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    objective: Callable, point: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``curvature`` approximates the Hessian diagonal."""
    loss, gradient = objective(point)
    history, losses = deque(maxlen=_HISTORY), [loss]
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(history, curvature, gradient)
        step /= max(1, np.abs(step).max() / 10)
        while (trial := objective(point + step))[0] > loss + 1e-4 * step @ gradient:
            step /= 2
        grad_diff = trial[1] - gradient
        point, (loss, gradient) = point + step, trial
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        if loss >= losses[-1] or losses[-_HISTORY:][0] - loss < _TOLERANCE * losses[0]:
            break
        losses.append(loss)
    return point


def _apply_inverse_hessian(
    history: deque, curvature: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    vector = vector / curvature
    if history:
        step, grad_diff = history[-1]
        vector *= (step @ grad_diff) / (grad_diff @ (grad_diff / curvature))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
