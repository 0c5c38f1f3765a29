"""Measure how size reduction affects a model's features and training loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from colsift.actions import run_concurrently
from colsift.frames import select_columns, union_all
from colsift.functions.sqltext import is_in, literal
from colsift.modeling.feature_types import classify_columns
from colsift.modeling.logistic import evaluate
from colsift.modeling.unscaled import fit_on_dummies
from colsift.plans.derive import derive_plan
from colsift.plans.plan import DROP_OUTCOMES
from colsift.plans.rules import DEFAULT_RULES, NARROWING_RULES, ReductionRules


def compare_kinds_after_reduction(
    df: DataFrame, target: str | None = None, rules: ReductionRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each non-target column's distinct count and feature kind before and after reduction.

    Bucketing can turn a high-cardinality column into a usable categorical feature. Dropped columns
    have the kind ``removed``. No data is written.
    """
    plan = derive_plan(df, rules)
    # Values in the other columns are unchanged, so they do not need recounting.
    changed_df = select_columns(
        plan.apply(df), plan.names("float", "boolean", "category")
    )
    stages = {"before": df, "after": changed_df}
    before, after = (
        classify_columns(stage_df, target).selectExpr(
            "column_name", f"n_unique AS u_{stage}", f"suggested_kind AS kind_{stage}"
        )
        for stage, stage_df in stages.items()
    )
    is_removed = is_in("column_name", plan.names(*DROP_OUTCOMES))
    return before.join(after, "column_name", "left").selectExpr(
        *before.columns,
        f"if({is_removed}, NULL, nvl(u_after, u_before)) AS u_after",
        f"if({is_removed}, 'removed', nvl(kind_after, kind_before)) AS kind_after",
    )


def compare_loss_after_reduction(
    df: DataFrame, target: str, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Fit dummy-encoded models on raw and reduced data; report rows, features and training loss."""

    def apply_reduction() -> DataFrame:
        plan = derive_plan(
            select_columns(df, [*numeric, *categorical]), NARROWING_RULES
        )
        return plan.apply(df, carry=[target])

    def fit_and_evaluate(variant: str, variant_df: DataFrame) -> DataFrame:
        model = fit_on_dummies(variant_df, target, numeric, categorical)
        return evaluate(model.fitted, target).selectExpr(
            f"{literal(variant)} AS variant",
            "n_rows",
            f"{len(model.design.column_names())} AS n_features",
            "log_loss",
        )

    fit_jobs = (
        lambda: fit_and_evaluate("raw", df),
        lambda: fit_and_evaluate("reduced", apply_reduction()),
    )
    return union_all(run_concurrently(df.sparkSession, *fit_jobs))
