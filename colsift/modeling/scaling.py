"""Standard scaling using the population standard deviation of a column's finite values.

Spark ML's scaler uses the sample standard deviation and breaks on any missing or infinite value.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from colsift.frames import resolve_columns
from colsift.functions.conversions import finite_or_null
from colsift.functions.sqltext import literal, quoted
from colsift.operators.cells import Cells

# Squares of values above this can overflow, so such columns are scaled down before aggregation.
_RESCALE_THRESHOLD = literal(2.0**480)
_RESCALE_FACTOR = literal(2.0**600)


class Scale(NamedTuple):
    """Fitted scaling parameters for one column; ``mean`` is None if it had no finite values."""

    column: str
    mean: float | None = 0.0
    deviation: float = 1.0


def fit_scales(df: DataFrame, columns: Iterable[str]) -> list[Scale]:
    """Compute each column's mean and standard deviation, in order; a deviation of 0 becomes 1."""
    names = resolve_columns(df, columns)
    if not names:
        return []

    def overflow_safe_sql(statistic: str) -> str:
        rescaled = f"{statistic}(real / {_RESCALE_FACTOR}) * {_RESCALE_FACTOR}"
        return (
            f"if(max(abs(real)) > {_RESCALE_THRESHOLD}, {rescaled}, {statistic}(real))"
        )

    # Rounding can give a constant column a tiny deviation, which would inflate scaled new values.
    is_constant = "min(real) = max(real)"
    finite_df = df.selectExpr(
        *(f"{finite_or_null(quoted(name))} AS {quoted(name)}" for name in names)
    )
    stats_df = Cells(finite_df).stats(
        mean=f"if({is_constant}, min(real), {overflow_safe_sql('avg')})",
        deviation=f"if({is_constant}, 0, {overflow_safe_sql('stddev_pop')})",
    )
    stats = {row.column_name: row for row in stats_df.collect()}
    return [
        Scale(name, stats[name].mean, stats[name].deviation or 1.0) for name in names
    ]


def standardize(
    df: DataFrame, scales: Sequence[Scale], suffix: str = "_z"
) -> DataFrame:
    """Add a standardised copy of each column in ``scales``; non-finite values become null."""
    return df.selectExpr(
        "*",
        *(
            f"({finite_or_null(quoted(column))} - {literal(mean)}) / {literal(stddev)}"
            f" AS {quoted(column + suffix)}"
            for column, mean, stddev in scales
        ),
    )
