from __future__ import annotations

from datetime import date

import pytest

from colsift.plans.derive import derive_plan, derive_plan_table
from colsift.plans.rules import ReductionRules
from colsift.sources.parquet import write_parquet
from tests.support.frames import (
    NAN,
    executed_plan,
    expand_counts,
    scanned_columns,
    table,
)

# Maps each column of a 1,000-row table to (values, expected outcome under the default rules).
BOUNDARY_CASES = {
    "key bigint": (range(1_000), "smallint"),
    "gaps_979 bigint": (range(21), "tinyint"),
    "gaps_980 double": ([*map(float, range(20)), NAN], "mostly_missing"),
    "mode_994 int": (expand_counts({7: 994, 2**20: 6}), "int"),
    "mode_995 int": (expand_counts({7: 995, 8: 5}), "near_constant"),
    "sparse string": (["open"] * 100, "near_constant"),
    "whole double": ([1.0, 2.0] * 500, "float"),
    "tenths double": ([n / 10 for n in range(1_000)], "float"),
    "flag string": (["TRUE", "0"] * 500, "boolean"),
    "ten string": (
        expand_counts({"b": 500, "a": 50, **dict.fromkeys("cdefghij", 49)}),
        "category",
    ),
    "eleven string": (list("abcdefghijk") * 90, "unchanged"),
    "unique string": ([f"ref-{n}" for n in range(1_000)], "unchanged"),
    "day date": ([date(2024, 1, 1), date(2024, 1, 2)] * 500, "unchanged"),
    "nested array<int>": ([[1]] * 1_000, "unchanged"),
}
DEFAULT_OUTCOMES = {
    column.split()[0]: outcome for column, (_, outcome) in BOUNDARY_CASES.items()
}


@pytest.fixture(scope="module")
def edges(spark, tmp_path_factory):
    df = table(
        spark, {column: values for column, (values, _) in BOUNDARY_CASES.items()}
    )
    return write_parquet(df, f"{tmp_path_factory.mktemp('edges')}/table")


@pytest.mark.parametrize(
    ("settings", "changes"),
    [
        ({}, {}),
        (
            {"drop_missing_share": 0, "drop_mode_share": None},
            {"gaps_980": "float", "mode_995": "tinyint", "sparse": "category"},
        ),
        (
            {"mode_rule": "text_only", "booleans": "exact", "max_categories": 9},
            {
                "mode_995": "tinyint",
                "sparse": "category",
                "flag": "category",
                "ten": "unchanged",
            },
        ),
        (
            {
                "promote_whole_floats": True,
                "lossless_floats": True,
                "null_is_distinct": True,
            },
            {"whole": "tinyint", "tenths": "unchanged", "ten": "unchanged"},
        ),
        (
            {"protected": ("gaps_980", "mode_995")},
            {"gaps_980": "float", "mode_995": "tinyint"},
        ),
    ],
    ids=lambda case: "+".join(case) or "none",
)
def test_outcomes_at_each_threshold(edges, settings, changes):
    plan = derive_plan(edges, ReductionRules(**settings))
    expected = DEFAULT_OUTCOMES | changes
    assert [(column.name, column.outcome) for column in plan] == list(expected.items())


def test_plan_is_independent_of_screening_and_partitioning(edges):
    plan = derive_plan(edges, screen=False)
    assert plan["ten"].kept == ("b", "a")
    assert derive_plan(edges.repartition(5), screen=True) == plan


def test_each_column_is_scanned_once(edges):
    subset_df = edges.select("key", "tenths", "ten")
    assert scanned_columns(executed_plan(derive_plan_table(subset_df))) == [
        "key",
        "ten",
        "tenths",
    ]


@pytest.mark.parametrize(
    "settings",
    [{"drop_mode_share": 99.5}, {"top_k": 0}, {"mode_rule": "all"}, {"booleans": True}],
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        ReductionRules(**settings)
