"""NumPy reference implementations of feature selection, encoding and L2 logistic regression."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def cells(table: pa.Table, column: str) -> list:
    """Return a column as a list, replacing NaN with None."""
    return [None if value != value else value for value in table[column].to_pylist()]


def numbers(table: pa.Table, column: str) -> np.ndarray:
    """Return a column as a float64 array, replacing nulls with NaN."""
    return np.array(table[column].to_pylist(), dtype=float)


def filter_labelled(table: pa.Table, target: str) -> pa.Table:
    """Return the rows whose target is 0 or 1."""
    return table.filter(np.isin(numbers(table, target), [0, 1]))


def choose_features(table: pa.Table, target: str) -> tuple[list[str], list[str]]:
    """Select the continuous and categorical feature columns by data type and cardinality."""
    continuous, categorical = [], []
    for name in sorted(set(table.column_names) - {target, "id", "account", "email"}):
        dtype = table.schema.field(name).type
        non_null_values = [value for value in cells(table, name) if value is not None]
        n_distinct = len(set(non_null_values))
        n_non_null = len(non_null_values)
        if (
            n_distinct <= 1
            or n_distinct >= 0.98 * n_non_null
            or pa.types.is_temporal(dtype)
        ):
            continue
        if (
            dtype in (pa.int64(), pa.float64())
            and n_distinct > 20
            and n_distinct / n_non_null > 0.10
        ):
            continuous.append(name)
        elif n_distinct < 50 and n_distinct / n_non_null < 0.20:
            categorical.append(name)
    return continuous, categorical


@dataclass
class Encoder:
    """Feature encoder storing (mean, std) per continuous column and (column, level) per indicator."""

    scales: dict[str, tuple[float, float]]
    levels: list[tuple[str, object]]

    @classmethod
    def one_hot(
        cls, table: pa.Table, continuous: Sequence[str], categorical: Sequence[str]
    ):
        """Fit a one-hot encoder with standard scaling, treating null as its own level."""
        levels = [
            (name, level) for name in categorical for level in set(cells(table, name))
        ]
        return cls(
            {name: _mean_and_std(numbers(table, name)) for name in continuous}, levels
        )

    @classmethod
    def dummies(
        cls, table: pa.Table, continuous: Sequence[str], categorical: Sequence[str]
    ):
        """Fit a dummy encoder without scaling, omitting null and the first level."""
        values = {
            name: sorted(set(cells(table, name)) - {None}) for name in categorical
        }
        levels = [(name, level) for name in categorical for level in values[name][1:]]
        return cls(dict.fromkeys(continuous, (0.0, 1.0)), levels)

    def matrix(self, table: pa.Table) -> np.ndarray:
        """Build the design matrix: intercept, continuous features, then indicators."""
        columns = [np.ones(table.num_rows)]
        for name, (mean, std) in self.scales.items():
            values = numbers(table, name)
            columns.append((np.where(np.isfinite(values), values, mean) - mean) / std)
        cat_values = {name: cells(table, name) for name in dict(self.levels)}
        indicators = [
            [value == level for value in cat_values[name]]
            for name, level in self.levels
        ]
        return np.column_stack(columns + indicators)


def reduced(
    table: pa.Table, float_cols: Sequence[str], string_cols: Sequence[str]
) -> pa.Table:
    """Downcast ``float_cols`` to float32 and bucket rare values in low-cardinality ``string_cols``."""
    columns = dict(zip(table.column_names, table.columns))
    with np.errstate(over="ignore"):
        columns |= {
            name: numbers(table, name).astype(np.float32) for name in float_cols
        }
    for name in string_cols:
        counts = Counter(value for value in cells(table, name) if value is not None)
        ranked = sorted(counts, key=lambda value: (-counts[value], value))
        frequent = {value for value in ranked[:500] if counts[value] >= 50} or set(
            ranked[:1]
        )
        if frequent and len(counts) / table.num_rows <= 0.01:
            columns[name] = [
                value if value in frequent else "OTHER" for value in cells(table, name)
            ]
    return pa.table(columns)


def probabilities(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the predicted positive-class probability for each row."""
    return np.exp(-np.logaddexp(0, -matrix @ weights))


def log_loss(matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the log loss summed over all rows."""
    return np.logaddexp(0, (1 - 2 * labels) * (matrix @ weights)).sum()


def objective(matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the summed log loss plus an L2 penalty on all weights except the intercept."""
    return log_loss(matrix, labels, weights) + weights[1:] @ weights[1:] / 2


def fit_weights(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Find the weights that minimise :func:`objective` using Newton's method with step halving."""
    if matrix.shape[1] > matrix.shape[0] + 1:
        # The optimal weights lie in the row space, so solve in that lower-dimensional basis.
        basis, _ = np.linalg.qr(matrix[:, 1:].T)
        intercept, *coefs = fit_weights(
            np.column_stack([matrix[:, 0], matrix[:, 1:] @ basis]), labels
        )
        return np.concatenate([[intercept], basis @ coefs])
    penalty_mask = np.arange(matrix.shape[1]) > 0
    weights = np.zeros(matrix.shape[1])
    signs = 1 - 2 * labels
    for _ in range(500):
        error_probs = np.exp(-np.logaddexp(0, -signs * (matrix @ weights)))
        gradient = matrix.T @ (signs * error_probs) + penalty_mask * weights
        hessian = (matrix.T * (error_probs * (1 - error_probs))) @ matrix + np.diag(
            penalty_mask
        )
        scale = 1 / np.sqrt(np.diag(hessian))
        step = scale * np.linalg.solve(
            hessian * np.outer(scale, scale), gradient * scale
        )
        # Check convergence on per-row logits: outliers flatten the objective well before the minimum.
        if np.allclose(
            matrix @ (weights - step), matrix @ weights, rtol=1e-7, atol=1e-7
        ):
            return weights
        max_objective = objective(matrix, labels, weights) + 1e-9
        while objective(matrix, labels, weights - step) > max_objective:
            step /= 2
        weights = weights - step
    raise AssertionError("Newton's method did not converge")


def _mean_and_std(values: np.ndarray) -> tuple[float, float]:
    finite = values[np.isfinite(values)]
    scale = max(np.abs(finite).max(), 1.0)
    return (finite / scale).mean() * scale, (finite / scale).std() * scale or 1.0
