"""Newton solver for L2-regularised logistic regression on unscaled and sparse one-hot features.

A sentinel such as 999999999 dominates its column's standard deviation, which first-order solvers
use to scale their steps, so they stall far from the minimum. Newton steps are scale-invariant, but
the loss can still plateau before the minimum. The solver therefore converges only when a full step
no longer changes any row's log odds.

Every quantity is a sum over rows, computed per batch in NumPy and aggregated by Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from colsift.frames import aggregate

# The full Hessian is computed for this many leading columns, and only its diagonal for the rest.
DENSE_COLUMNS = 1_000
# A row has converged when a full step changes its log odds by at most this times (1 + |log odds|).
SETTLED = 1e-5

_STEP_SIZES = 2.0 ** np.array(
    [-120, -80, -50, -30, -20, -12, -8, -5, -3, -2, -1, 0, 1, 2, 4, 6, 8]
)
# Several huge sentinels in one row can make the Hessian singular in double precision.
_MAX_CONDITION = 1e13
_MAX_SINGULAR_STEPS = 60
_NOISE = 1e-20
_MAX_INNER_STEPS = 50
_INNER_TOLERANCE = 1e-4

# Pickle the task functions by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Solution(NamedTuple):
    """Solver result: the weights (intercept first), iteration count and convergence status."""

    weights: np.ndarray
    iterations: int
    converged: bool


def minimise(
    examples: DataFrame, n_features: int, penalty: float, max_iterations: int
) -> Solution:
    """Minimise the summed log loss plus ``penalty / 2`` times the sum of squared feature weights.

    ``examples`` is a materialised table with a label, an array of numeric features and an array of
    zero-based active one-hot indices. It is scanned at least twice per iteration.
    """
    weights = np.zeros(1 + n_features)
    ridge = penalty * (np.arange(1 + n_features) > 0)

    def line_search(sizes: np.ndarray) -> tuple[int, bool]:
        """Return the index of the largest step still descending, and whether all rows converged."""
        *slopes, n_unconverged = _sum_over_batches(
            examples, _line_search_slopes, len(sizes) + 1, weights, step, sizes
        )
        slopes = (
            np.array(slopes)
            + (ridge * step) @ weights
            + sizes * ((ridge * step) @ step)
        )
        # Allow slight overshoot up to a full step; rounding error must not affect the choice.
        max_slopes = np.where(sizes <= 1, 0.1 * abs(slope) + _NOISE, -_NOISE)
        return np.flatnonzero(slopes < max_slopes).max(initial=0), not n_unconverged

    n_singular = 0
    for iteration in range(1, max_iterations + 1):
        step, slope, is_well_conditioned = _newton_step(examples, weights, ridge)
        sizes = _STEP_SIZES
        best, rows_converged = line_search(sizes)
        if rows_converged:
            return Solution(weights + step, iteration, is_well_conditioned)
        if (
            n_singular := 0 if is_well_conditioned else n_singular + 1
        ) > _MAX_SINGULAR_STEPS:
            return Solution(weights, iteration, False)
        # Refine very short steps: they are limited by an outlier that only affects the Hessian nearby.
        while (
            sizes[best] < 0.25
            and best + 1 < len(sizes)
            and sizes[best + 1] > 1.02 * sizes[best]
        ):
            sizes = np.geomspace(sizes[best], sizes[best + 1], len(sizes))
            best, _ = line_search(sizes)
        weights = weights + sizes[best] * step
    return Solution(weights, max_iterations, False)


def _newton_step(
    examples: DataFrame, weights: np.ndarray, ridge: np.ndarray
) -> tuple[np.ndarray, float, bool]:
    """Return the step, the directional derivative, and whether the Hessian is well conditioned."""
    size = len(weights)
    n_dense = min(len(weights), DENSE_COLUMNS)
    sums = _sum_over_batches(
        examples, _gradient_and_hessian, 2 * size + n_dense**2, weights, n_dense
    )
    gradient = sums[:size] + ridge * weights
    scales = 1 / np.sqrt(np.maximum(sums[size : 2 * size] + ridge, 1e-200))
    hessian_block = sums[2 * size :].reshape(n_dense, n_dense) * np.outer(
        scales[:n_dense], scales[:n_dense]
    )
    np.fill_diagonal(hessian_block, 1 + 0.1 / _MAX_CONDITION)

    def precondition(residual: np.ndarray) -> np.ndarray:
        scaled = residual * scales
        scaled[:n_dense] = np.linalg.solve(hessian_block, scaled[:n_dense])
        return scaled * scales

    def apply_hessian(vector: np.ndarray) -> np.ndarray:
        return (
            _sum_over_batches(examples, _hessian_vector_product, size, weights, vector)
            + ridge * vector
        )

    if n_dense == size:
        step = precondition(-gradient)
    else:
        step = _conjugate_gradients(apply_hessian, precondition, -gradient)
    return step, gradient @ step, bool(np.linalg.cond(hessian_block) < _MAX_CONDITION)


def _conjugate_gradients(
    matvec: Callable, precondition: Callable, residual: np.ndarray
) -> np.ndarray:
    solution = np.zeros(len(residual))
    direction = precondition(residual)
    initial_sq_norm = sq_norm = residual @ direction
    for _ in range(_MAX_INNER_STEPS):
        if sq_norm <= _INNER_TOLERANCE * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        sq_norm, prev_sq_norm = residual @ preconditioned, sq_norm
        direction = preconditioned + sq_norm / prev_sq_norm * direction
    return solution


def _sum_over_batches(
    examples: DataFrame, batch_fn: Callable, size: int, *args: object
) -> np.ndarray:
    """Sum ``batch_fn(rows, *args)``, a vector of length ``size``, over all batches."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (batch_fn(_RowBatch(batch), *args) for batch in batches), np.zeros(size)
        )
        yield pa.record_batch([np.flatnonzero(sums), sums[sums != 0]], ["at", "amount"])

    partial_sums = examples.mapInArrow(sum_partition, "at long, amount double")
    indices, totals = (
        aggregate(partial_sums, ["at"], amount="sum(amount)").toArrow().columns
    )
    return np.bincount(indices.to_numpy(), totals.to_numpy(), size).astype(float)


class _RowBatch:
    """A sparse batch as padded rows of column indices and values, with label-0 values negated."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        labels, numeric, one_hot = batch.columns
        dense = np.c_[
            np.ones(len(batch)), numeric.flatten().to_numpy().reshape(len(batch), -1)
        ]
        n_active = one_hot.value_lengths().to_numpy()
        is_active = np.arange(n_active.max()) < n_active[:, None]
        sparse_indices = np.zeros(is_active.shape, np.int64)
        sparse_indices[is_active] = dense.shape[1] + one_hot.flatten().to_numpy()
        self.columns = np.c_[np.indices(dense.shape)[1], sparse_indices]
        self.values = np.c_[dense, is_active] * (2 * labels.to_numpy() - 1)[:, None]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return (self.values * vector[self.columns]).sum(axis=1)

    def by_column(self, values: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.columns.ravel(), values.ravel(), size)


def _error_probability(margins: np.ndarray) -> np.ndarray:
    """Return the probability of the wrong label, numerically stable even when it is tiny."""
    return np.exp(-np.logaddexp(0, margins))


def _gradient_and_hessian(
    rows: _RowBatch, weights: np.ndarray, n_dense: int
) -> np.ndarray:
    """Return the loss gradient, Hessian diagonal and leading Hessian block of order ``n_dense``."""
    margins = rows.times(weights)[:, None]
    weighted_values = (
        rows.values * _error_probability(margins) * _error_probability(-margins)
    )
    hessian_block = np.zeros(n_dense**2)
    for columns, values in zip(rows.columns.T, rows.values.T):
        in_block = np.maximum(rows.columns, columns[:, None]) < n_dense
        flat_indices = columns[:, None] * n_dense + rows.columns
        np.add.at(
            hessian_block,
            flat_indices[in_block],
            (values[:, None] * weighted_values)[in_block],
        )
    gradient = rows.by_column(-rows.values * _error_probability(margins), len(weights))
    return np.r_[
        gradient,
        rows.by_column(rows.values * weighted_values, len(weights)),
        hessian_block,
    ]


def _hessian_vector_product(
    rows: _RowBatch, weights: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    """Multiply the Hessian of the loss by ``vector``."""
    margins = rows.times(weights)
    row_factors = (
        _error_probability(margins) * _error_probability(-margins) * rows.times(vector)
    )
    return rows.by_column(rows.values * row_factors[:, None], len(weights))


def _line_search_slopes(
    rows: _RowBatch, weights: np.ndarray, step: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the slope of the loss at each step size, then the number of unconverged rows."""
    margins = rows.times(weights)
    margin_deltas = rows.times(step)
    slopes = [
        -margin_deltas @ _error_probability(margins + size * margin_deltas)
        for size in sizes
    ]
    return np.r_[
        slopes, (np.abs(margin_deltas) > SETTLED * (1 + np.abs(margins))).sum()
    ]
