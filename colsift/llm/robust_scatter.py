"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

A group's estimate is the mean and covariance of the subset of its points whose covariance has the
smallest determinant. It is approximated by concentration steps from deterministic initial estimates
(Rousseeuw and Van Driessen, 1999; Hubert, Rousseeuw and Verdonck, 2012), then reweighted.

Groups are never collected or sorted. Each step aggregates the moments of all points into narrow
distance bins and then combines the nearest bins, so a skewed group costs one partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import exp, lgamma, log

from pyspark.sql import DataFrame

from colsift.frames import aggregate
from colsift.functions.sqltext import literal
from colsift.llm.common.steps import broadcast_if_small, stored

SUPPORT_FRACTION = 0.75
MAX_STEPS = 20

_N_STARTS = 2
_HALF_STEPS = 2
_BINS_PER_DOUBLING = 16
_LOG_DETERMINANT_TOLERANCE = 0.01
_REWEIGHT_QUANTILE = 0.975
_NORMAL_IQR = 1.349
_QUARTILES = "approx_percentile({}, array(0.25, 0.5, 0.75), 200)"


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    half_value, shape = value / 2, dof / 2
    terms = range(100 + int(2 * value))
    return sum(
        exp((shape + k) * log(half_value) - half_value - lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at ``probability`` for ``dof`` degrees of freedom."""
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_distance(point: str, estimate: str, dimension: int) -> str:
    """Build SQL for the squared Mahalanobis distance of a point from a :func:`fit_mcd` estimate."""
    offsets = [f"({point}[{i}] - {estimate}.centre[{i}])" for i in range(dimension)]
    return " + ".join(
        f"{1 if i == j else 2} * {estimate}.precision[{index}] * {offsets[i]} * {offsets[j]}"
        for index, (i, j) in enumerate(_upper_triangle_indices(dimension))
    )


def fit_mcd(
    points: DataFrame,
    floors: Sequence[float],
    support: float = SUPPORT_FRACTION,
    min_points: int = 1,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return ``group`` and its MCD ``estimate`` for each group with at least ``min_points`` points.

    Args:
        points: A numeric ``group`` column and a ``point`` array of doubles. Scanned once per step.
        floors: A positive standard deviation per coordinate, whose square is added to the variance.
            This keeps the covariance nonsingular when most points have identical values.
        support: Fraction of each group assumed to be free of outliers.

    An estimate holds ``centre`` and ``precision``, the upper triangle of the inverse covariance.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0:
        raise ValueError("the support lies in [0.5, 1) and the floors are positive")
    matrix_ops = _SymmetricMatrixOps(floors)
    estimates = stored(matrix_ops.starts(points, min_points), "scatter-starts")
    n_rows = estimates.count()

    def compute_distances(current_estimates: DataFrame) -> DataFrame:
        joined = points.join(broadcast_if_small(current_estimates, n_rows), "group")
        return joined.selectExpr(
            "*", f"{squared_distance('point', 'estimate', len(floors))} AS d2"
        )

    # Initial estimates are rough, so start with half the points to exclude a tight outlier cluster.
    for fraction in [0.5] * _HALF_STEPS + [support] * max_steps:
        estimates = stored(
            matrix_ops.concentrated(compute_distances(estimates), fraction),
            "scatter-step",
        )
        unconverged = estimates.filter(
            f"abs(log_det - previous) > {_LOG_DETERMINANT_TOLERANCE}"
        )
        if fraction == support and unconverged.count() == 0:
            break
    best_estimate_sql = "min_by(estimate, struct(round(log_det, 6), start))"
    best_estimates = aggregate(estimates, ["group"], estimate=best_estimate_sql)
    return stored(
        matrix_ops.reweighted(compute_distances(best_estimates)).select(
            "group", "estimate"
        ),
        "scatter",
    )


def _upper_triangle_indices(dimension: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimension), 2))


@dataclass(frozen=True)
class _SymmetricMatrixOps:
    """Operations on small symmetric matrices stored as columns: means ``m0``, products ``m0_1``."""

    floors: Sequence[float]

    @property
    def _moments(self) -> dict[str, str]:
        means = {f"m{i}": f"point[{i}]" for i in range(len(self.floors))}
        return means | {
            f"m{i}_{j}": f"point[{i}] * point[{j}]"
            for i, j in _upper_triangle_indices(len(means))
        }

    def starts(self, points: DataFrame, min_points: int) -> DataFrame:
        """Compute two initial estimates per group: mean and covariance, and medians and IQRs."""
        axes = range(len(self.floors))
        quartiles = {f"q{i}": _QUARTILES.format(f"point[{i}]") for i in axes}
        averages = {name: f"avg({term})" for name, term in self._moments.items()}
        summary = aggregate(points, ["group"], n="count(*)", **quartiles, **averages)
        robust_moments = {f"m{i}": f"q{i}[1]" for i in axes}
        for i, j in _upper_triangle_indices(len(axes)):
            covariance = (
                f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)" if i == j else "0"
            )
            robust_moments[f"m{i}_{j}"] = f"q{i}[1] * q{j}[1] + {covariance}"
        exploded = summary.filter(f"n >= {min_points}").selectExpr(
            "*", f"explode(sequence(1, {_N_STARTS})) AS start"
        )
        moment_exprs = (
            f"if(start = 1, {name}, {value}) AS {name}"
            for name, value in robust_moments.items()
        )
        return self._inverted(
            exploded.selectExpr("group", "start", *moment_exprs), inflation=1
        )

    def concentrated(self, distances: DataFrame, support: float) -> DataFrame:
        """Refit each group on the ``support`` fraction of its points with the smallest ``d2``."""
        bin_sql = f"floor({_BINS_PER_DOUBLING} * log2(greatest(d2, 1e-6))) AS bin"
        binned = distances.selectExpr(
            "group", "start", "log_det AS previous", "point", bin_sql
        )
        keys = ["group", "start", "previous"]
        averages = {name: f"avg({term})" for name, term in self._moments.items()}
        bins = aggregate(binned, [*keys, "bin"], n="count(*)", **averages)
        partition_by = f"PARTITION BY {', '.join(keys)}"
        n_preceding = f"sum(n) OVER ({partition_by} ORDER BY bin) - n"
        n_remaining = (
            f"{literal(support)} * sum(n) OVER ({partition_by}) - ({n_preceding})"
        )
        weighted_bins = bins.selectExpr(
            "*", f"greatest(0, least(n, {n_remaining})) AS taken"
        )
        moments = {name: f"sum(taken * {name}) / sum(taken)" for name in self._moments}
        return self._inverted(
            aggregate(weighted_bins, keys, **moments), self._inflation(support)
        )

    def reweighted(self, distances: DataFrame) -> DataFrame:
        """Refit each group on the points that are inliers under its raw estimate."""
        cutoff = chi_square_quantile(_REWEIGHT_QUANTILE, len(self.floors))
        averages = {name: f"avg({term})" for name, term in self._moments.items()}
        moments = aggregate(distances.filter(f"d2 <= {cutoff}"), ["group"], **averages)
        return self._inverted(moments, self._inflation(_REWEIGHT_QUANTILE))

    def _inflation(self, fraction: float) -> float:
        """Return the covariance consistency factor for the central ``fraction`` of a Gaussian."""
        cutoff = chi_square_quantile(fraction, len(self.floors))
        return fraction / chi_square_cdf(cutoff, len(self.floors) + 2)

    def _inverted(self, moments: DataFrame, inflation: float) -> DataFrame:
        """Compute ``estimate`` and ``log_det`` from the moments using the sweep operator."""
        pairs = _upper_triangle_indices(len(self.floors))
        axes = range(len(self.floors))
        keys = [name for name in moments.columns if name not in self._moments]

        def entry_col(i: int, j: int) -> str:
            return f"a{min(i, j)}_{max(i, j)}"

        def covariance_sql(i: int, j: int) -> str:
            ridge = float(self.floors[i] ** 2 if i == j else 0)
            return f"{literal(float(inflation))} * (m{i}_{j} - m{i} * m{j}) + {literal(ridge)}"

        def sweep_sql(i: int, j: int, k: int) -> str:
            if k in (i, j):
                return f"{-1 if i == j else entry_col(i, j)} / {entry_col(k, k)}"
            return f"{entry_col(i, j)} - {entry_col(i, k)} * {entry_col(k, j)} / {entry_col(k, k)}"

        centre = f"array({', '.join(f'm{i}' for i in axes)}) AS centre"
        entries = (f"{covariance_sql(i, j)} AS {entry_col(i, j)}" for i, j in pairs)
        matrix = moments.selectExpr(*keys, centre, "0D AS log_det", *entries)
        for k in axes:
            entries = (f"{sweep_sql(i, j, k)} AS {entry_col(i, j)}" for i, j in pairs)
            log_det = f"log_det + ln({entry_col(k, k)}) AS log_det"
            matrix = matrix.selectExpr(*keys, "centre", log_det, *entries)
        precision = (
            f"array({', '.join(f'-{entry_col(i, j)}' for i, j in pairs)}) AS precision"
        )
        return matrix.selectExpr(
            *keys, "log_det", f"struct(centre, {precision}) AS estimate"
        )
