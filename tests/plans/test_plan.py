from __future__ import annotations

import pytest

from colsift.plans.drift import plan_drift
from colsift.plans.plan import ColumnPlan, ReductionPlan
from colsift.sources.parquet import write_parquet
from tests.support.frames import (
    NAN,
    executed_plan,
    rows,
    scanned_columns,
    sorted_rows,
    table,
)

PLAN = ReductionPlan(
    [
        ColumnPlan("n", "tinyint"),
        ColumnPlan("junk", "near_constant"),
        ColumnPlan("flag", "boolean"),
        ColumnPlan("grade", "category", ("it's", "")),
    ]
)


def test_plan_save_load_round_trip(spark, tmp_path):
    plan = ReductionPlan(
        [*PLAN, ColumnPlan("day", "date", kind="date", marks=("", "NA"))]
    )
    plan.save(spark, f"{tmp_path}/plan")
    assert ReductionPlan.load(spark, f"{tmp_path}/plan") == plan


@pytest.mark.parametrize(
    ("dtype", "values"),
    [
        ("bigint", [5, 128, None]),
        ("double", [5.0, 5.5, NAN]),
        ("string", ["5", "five", None]),
    ],
)
def test_uncastable_values_are_nulled_and_counted_for_any_input_type(
    spark, dtype, values
):
    columns = {
        f"n {dtype}": values,
        "flag string": ["TRUE", "Y"],
        "grade string": ["", "Z"],
    }
    assert rows(PLAN.apply(table(spark, columns), lost_count="n_lost")) == [
        (5, True, "", 0),
        (None, None, "OTHER", 2),
        (None, None, "OTHER", 0),
    ]


def test_apply_does_not_shuffle_or_scan_dropped_columns(spark, tmp_path):
    df = table(
        spark, {"n int": [1], "junk int": [], "flag string": [], "grade string": []}
    )
    physical_plan = executed_plan(PLAN.apply(write_parquet(df, f"{tmp_path}/in")))
    assert scanned_columns(physical_plan) == ["flag", "grade", "n"]
    assert "Exchange" not in physical_plan


def test_drift_distinguishes_unseen_from_rare_values(spark):
    old = table(
        spark, {"n int": [], "flag string": ["1"], "grade string": ["it's", "", "rare"]}
    )
    new = {"n int": [1, 999], "flag string": ["Y"], "grade string": ["", "rare", "new"]}
    assert sorted_rows(plan_drift(PLAN, old, table(spark, new))) == [
        ("flag", "boolean", 1, 1, 0),
        ("grade", "category", 3, 2, 1),
        ("n", "tinyint", 2, 1, 0),
    ]


def test_apply_raises_on_missing_columns(spark):
    with pytest.raises(ValueError, match="unknown columns: flag, grade, n"):
        PLAN.apply(spark.range(1))


def test_rejects_invalid_plan():
    with pytest.raises(ValueError, match="unknown outcome"):
        ColumnPlan("x", "uint8")
    with pytest.raises(ValueError, match="kept values"):
        ColumnPlan("x", "category")
    with pytest.raises(ValueError, match="one decision per column"):
        ReductionPlan([*PLAN, ColumnPlan("n", "int")])
