from __future__ import annotations

import pytest

from colsift.operators import steps
from tests.support.frames import INF, NAN, by_column, expand_counts, rows, table


def test_drop_mostly_missing_threshold_is_inclusive(spark):
    columns = {
        "under int": [1] * 21,
        "at double": [INF] * 20 + [NAN] * 980,
        "blank_text string": [""] * 1_000,
        "nested array<int>": [],
    }
    df = table(spark, columns)
    assert steps.drop_mostly_missing(df).apply().columns == [
        "under",
        "blank_text",
        "nested",
    ]


def test_drops_near_constant_columns_matching_either_rule(spark):
    columns = {
        "under string": expand_counts({"a": 994, "b": 6}),
        "at string": expand_counts({"a": 995, "b": 5}),
        "sparse string": ["a"] * 100,
        "zeros double": [0.0, -0.0] * 500,
        "nothing int": [],
    }
    step = steps.drop_near_constant(table(spark, columns))
    assert step.apply().columns == ["under", "nothing"]
    assert rows(step.report.filter("dropped_all_rows_rule"), "column_name") == [("at",)]


@pytest.mark.parametrize(
    ("drop", "threshold"),
    [(steps.drop_mostly_missing, 0), (steps.drop_near_constant, None)],
)
def test_drop_rule_can_be_disabled(spark, drop, threshold):
    df = table(spark, {"constant int": [1, 1], "nothing int": []})
    assert drop(df, threshold).apply().columns == df.columns


def test_boolean_normalization_skips_columns_with_unrecognized_values(spark):
    df = table(
        spark, {"flag string": ["TRUE", "0", None], "mixed string": ["true", "yes"]}
    )
    normalized_df = steps.normalize_boolean_text(df).apply()
    assert rows(normalized_df) == [(True, "true"), (False, "yes"), (None, None)]
    assert steps.normalize_boolean_text(df, any_case=False).apply().dtypes == df.dtypes


def test_narrow_integers_preserves_values(spark):
    df = table(
        spark,
        {"a bigint": [-128, 127], "b bigint": [128], "c int": [-32769], "d int": []},
    )
    narrowed_df = steps.narrow_integers(df).apply()
    assert [dtype for _, dtype in narrowed_df.dtypes] == [
        "tinyint",
        "smallint",
        "int",
        "bigint",
    ]
    assert rows(narrowed_df) == rows(df)


def test_only_integer_valued_floats_are_promoted(spark):
    columns = {
        "whole double": [-0.0, NAN, 300.0],
        "part double": [1.5],
        "far double": [INF],
    }
    promoted_df = steps.promote_whole_floats(table(spark, columns)).apply()
    assert [dtype for _, dtype in promoted_df.dtypes] == [
        "smallint",
        "double",
        "double",
    ]
    assert rows(promoted_df, "whole") == [(0,), (None,), (300,)]


def test_doubles_are_narrowed_even_when_lossy(spark):
    step = steps.narrow_floats(
        table(spark, {"lossy double": [1e300, 1e-60], "half double": [0.5]})
    )
    assert rows(step.apply()) == [(INF, 0.5), (0.0, None)]
    loss_metrics = by_column(
        step.report, "n_overflow", "n_underflow", "max_rel_error", "lossless"
    )
    assert loss_metrics == {"lossy": (1, 1, None, False), "half": (0, 0, 0.0, True)}
