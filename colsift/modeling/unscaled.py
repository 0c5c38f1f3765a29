"""Logistic regression on unscaled numeric features and drop-first dummy variables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from colsift.frames import select_columns
from colsift.functions.conversions import finite_or_null
from colsift.functions.sqltext import quoted
from colsift.modeling.design import fit_feature_encoder
from colsift.modeling.logistic import (
    MAX_ITERATIONS,
    LogisticModel,
    fit_logistic,
    filter_labelled,
)


def fit_on_dummies(
    df: DataFrame,
    target: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    *,
    keys: Sequence[str] = (),
    max_iterations: int = MAX_ITERATIONS,
) -> LogisticModel:
    """Fit on unscaled ``numeric`` columns and drop-first dummies of the ``categorical`` columns.

    Category levels come from all of ``df``, but training uses only labelled rows whose numeric
    values are all finite as floats; ``keys`` identify those rows. Uses the Newton solver, which
    does not stall on sentinel values.
    """
    finite_checks = [
        f"{finite_or_null(f'float({quoted(name)})')} IS NOT NULL" for name in numeric
    ]
    selected_df = select_columns(df, [*keys, target, *numeric, *categorical])
    train_df = filter_labelled(selected_df, target).filter(
        " AND ".join(finite_checks) or "true"
    )
    encoder = fit_feature_encoder(
        df, numeric, categorical, standardize=False, null_level=False, drop_first=True
    )
    return fit_logistic(
        train_df,
        target,
        encoder,
        keys=keys,
        max_iterations=max_iterations,
        solver="newton",
    )
