"""Reports for tuning reduction settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from colsift.frames import aggregate, union_all
from colsift.functions.sqltext import literal, quoted
from colsift.operators.profile import column_profile
from colsift.operators.steps import meets_share_threshold
from colsift.plans.derive import derive_plan_table
from colsift.plans.rules import DEFAULT_RULES, ReductionRules


def outcome_report(
    tables: Mapping[str, DataFrame], rules: ReductionRules = DEFAULT_RULES
) -> DataFrame:
    """Dry-run a reduction and list the columns for each table and planned outcome."""
    outcomes = union_all(
        derive_plan_table(df, rules).selectExpr(
            f"{literal(name)} AS table_name", "column_name", "outcome"
        )
        for name, df in tables.items()
    )
    return aggregate(
        outcomes,
        ["table_name", "outcome"],
        n_columns="int(count(1))",
        column_names="sort_array(collect_list(column_name))",
    )


def drop_reasons_by_group(
    df: DataFrame, by: Sequence[str], rules: ReductionRules = DEFAULT_RULES
) -> DataFrame:
    """Profile ``df`` by group and report each column's drop reason, if any, in each group."""
    reason_expr = f"""CASE
        WHEN {meets_share_threshold("n_missing", "n_rows", rules.drop_missing_share)} THEN 'mostly_missing'
        WHEN {meets_share_threshold("mode_count", "n_present", rules.drop_mode_share)} THEN 'near_constant'
        END AS drop_reason"""
    return column_profile(df, by=by).selectExpr(
        *map(quoted, by),
        "column_name",
        "n_rows",
        "n_missing",
        "n_distinct",
        "mode_count",
        reason_expr,
    )


def drop_threshold_sweep(
    df: DataFrame, missing_permilles: Sequence[int], constant_permilles: Sequence[int]
) -> DataFrame:
    """Count dropped and kept columns for each pair of thresholds, profiling ``df`` only once."""
    threshold_pairs = product(missing_permilles, constant_permilles)
    grid_sql = ", ".join(
        f"struct({missing}, {constant})" for missing, constant in threshold_pairs
    )
    sweep_df = column_profile(df).selectExpr(
        "*", f"inline(array({grid_sql})) AS (missing_permille, constant_permille)"
    )
    verdict_expr = """CASE
        WHEN n_missing * 1000 >= nullif(n_rows * missing_permille, 0) THEN 'mostly_missing'
        WHEN mode_count * 1000 >= nullif(n_present * constant_permille, 0) THEN 'near_constant'
        ELSE 'kept' END AS verdict"""
    return aggregate(
        sweep_df.selectExpr("*", verdict_expr),
        ["missing_permille", "constant_permille"],
        n_mostly_missing="int(count_if(verdict = 'mostly_missing'))",
        n_near_constant="int(count_if(verdict = 'near_constant'))",
        n_kept="int(count_if(verdict = 'kept'))",
        n_cells_kept="sum(if(verdict = 'kept', n_present, 0))",
    )
