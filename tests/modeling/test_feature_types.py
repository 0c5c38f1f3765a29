from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from colsift.modeling.feature_types import (
    FeatureRules,
    infer_feature_types,
    is_id_name,
    select_model_features,
)
from tests.support.frames import by_column, rows, table


def cycle_values(n_distinct, n_present=1_000, form=int):
    return [form(i % n_distinct) for i in range(n_present)]


# Maps each column definition to (values, expected feature kind).
BOUNDARY_CASES = {
    "twenty_numbers int": (cycle_values(20, 150), "categorical"),
    "one_more int": (cycle_values(21, 150), "continuous"),
    "tenth int": (cycle_values(30, 300), "categorical"),
    "over_a_tenth decimal(9,2)": (cycle_values(30, 299, Decimal), "continuous"),
    "codes int": (cycle_values(50), "high_card_cat"),
    "texts_49 string": (cycle_values(49, form=str), "categorical"),
    "fifth string": (cycle_values(10, 50, str), "high_card_cat"),
    "under_a_fifth string": (cycle_values(10, 51, str), "categorical"),
    "unique_97 double": (cycle_values(97, 100, float), "continuous"),
    "unique_98 double": (cycle_values(98, 100, float), "drop"),
    "Email string": (cycle_values(2, form=str), "drop"),
    "flag boolean": (cycle_values(2, form=bool), "categorical"),
    "day date": ([date(2024, 1, 1), date(2024, 1, 2)] * 50, "datetime"),
    "nested array<int>": ([[1], [2]], "other"),
}
EXPECTED_KINDS = {
    column.split()[0]: kind for column, (_, kind) in BOUNDARY_CASES.items()
}


def columns_of_kind(kind):
    return sorted(name for name in EXPECTED_KINDS if EXPECTED_KINDS[name] == kind)


@pytest.fixture(scope="module")
def edges(spark):
    columns = {column: values for column, (values, _) in BOUNDARY_CASES.items()}
    excluded_columns = {
        "constant int": cycle_values(1),
        "nothing string": [],
        "y int": cycle_values(2),
    }
    return table(spark, columns | excluded_columns)


@pytest.mark.parametrize("approximate", [False, True])
def test_infers_feature_types_at_threshold_boundaries(edges, approximate):
    types = infer_feature_types(edges, "y", approximate=approximate)
    expected = sorted((kind, name) for name, kind in EXPECTED_KINDS.items())
    assert rows(types.summary, "suggested_kind", "column_name") == expected
    assert types.categorical == columns_of_kind("categorical")
    assert types.high_cardinality == columns_of_kind("high_card_cat")
    assert types.continuous == columns_of_kind("continuous")
    assert types.id_like_or_constant == ["Email", "constant", "nothing", "unique_98"]


def test_selects_continuous_and_categorical_features(edges):
    assert select_model_features(edges, "y") == (
        columns_of_kind("continuous"),
        columns_of_kind("categorical"),
    )


def test_retained_constants_are_categorical_and_flagged_and_missing_target_is_ignored(
    edges,
):
    constants_df = edges.select("constant", "nothing")
    types = infer_feature_types(
        constants_df, "absent", FeatureRules(drop_constant=False)
    )
    assert types.categorical == types.id_like_or_constant == ["constant", "nothing"]
    assert by_column(types.summary, "pct_unique", "reason") == {
        "constant": (0.001, "constant"),
        "nothing": (None, "constant"),
    }


def test_is_id_name_matches_whole_words_only():
    names = [
        "id",
        "user_id",
        "user id",
        "User-ID",
        "account_no",
        "id2",
        "valid",
        "SSN.",
    ]
    assert list(filter(is_id_name, names)) == ["id", "user id", "User-ID", "SSN."]


def test_distinct_estimates_near_a_threshold_are_recounted_exactly(spark):
    cardinalities = {
        "just_continuous": 10_001,
        "a_tenth": 10_000,
        "at_965": 96_500,
        "at_98": 98_000,
    }
    df = spark.range(100_000).selectExpr(
        *(f"id % {n} AS {name}" for name, n in cardinalities.items())
    )
    types = infer_feature_types(df, approximate=True)
    assert types.continuous == ["at_965", "just_continuous"]
    assert types.id_like_or_constant == ["at_98"]
    assert by_column(types.summary, "n_unique") == cardinalities
