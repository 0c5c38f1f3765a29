"""Measure data drift against a plan derived from baseline data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from colsift.frames import aggregate
from colsift.functions.conversions import INTEGER_BITS
from colsift.functions.sqltext import map_lookup, quoted
from colsift.operators.categories import count_text_values
from colsift.operators.cells import Cells
from colsift.plans.plan import ColumnPlan, ReductionPlan


def plan_drift(
    plan: ReductionPlan,
    baseline_df: DataFrame,
    incoming_df: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count plan violations in ``incoming_df`` per group and integer, boolean or category column.

    ``n_misfit`` counts cells that are out of range, invalid booleans, or not a retained category.
    ``n_unseen`` counts categorical cells whose value never occurs in ``baseline_df``, which
    distinguishes new values from those that were already rare.
    """
    monitored = _get_monitored_columns(plan, baseline_df)
    dtypes = dict(incoming_df.dtypes)
    flags_df = incoming_df.selectExpr(
        *map(quoted, by),
        *(f"{c.misfit(dtypes[c.name])} AS {quoted(c.name)}" for c in monitored),
    )
    violation_counts = Cells(flags_df, by=by).stats(n_misfit="count_if(whole = 1)")

    # Pre-aggregate both sides so the join has no key skew and needs no size limit.
    category_columns = plan.names("category")
    unseen_counts = count_text_values(incoming_df, category_columns, by).join(
        count_text_values(baseline_df, category_columns),
        ["column_name", "value"],
        "left_anti",
    )
    drift_df = aggregate(
        violation_counts.unionByName(unseen_counts, allowMissingColumns=True),
        [*by, "column_name"],
        n_present="sum(n_present)",
        n_misfit="sum(n_misfit)",
        n_unseen="coalesce(sum(cnt), 0)",
    )
    stored_as = map_lookup(
        "column_name", {column.name: column.outcome for column in monitored}
    )
    return drift_df.selectExpr(
        *map(quoted, by),
        "column_name",
        f"string({stored_as}) AS stored_as",
        "n_present",
        "n_misfit",
        "n_unseen",
    )


def _get_monitored_columns(
    plan: ReductionPlan, baseline_df: DataFrame
) -> list[ColumnPlan]:
    """Return the column plans that new values can violate.

    All-null string columns satisfy the boolean rule vacuously, so they are excluded. Integer
    columns that the plan leaves unchanged are validated against their baseline type.
    """
    boolean_stats = Cells(baseline_df, plan.names("boolean")).stats()
    all_null_columns = {
        row.column_name for row in boolean_stats.filter("n_present = 0").collect()
    }
    dtypes = dict(baseline_df.dtypes)
    monitored = []
    for column in plan:
        if column.outcome == "unchanged" and dtypes[column.name] in INTEGER_BITS:
            monitored.append(ColumnPlan(column.name, dtypes[column.name]))
        elif (
            column.nulls_misfits or column.kept
        ) and column.name not in all_null_columns:
            monitored.append(column)
    return monitored
