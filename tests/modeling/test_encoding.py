from __future__ import annotations

from datetime import date, datetime
from math import sqrt

import numpy as np
import pandas as pd
import pytest

from colsift.modeling import levels as levels_module
from colsift.modeling.design import FEATURES_COL, ONE_HOT_COL, fit_feature_encoder
from colsift.modeling.dummies import dummy_matrix
from colsift.modeling.levels import fit_levels
from colsift.modeling.scaling import fit_scales, standardize
from tests.support.frames import INF, NAN, rows, sorted_rows, table


def test_scaling_uses_finite_values_and_population_stddev(spark):
    columns = {
        "x double": [1.0, 2.0, 6.0, NAN, INF],
        "huge double": [1e300, -1e300],
        "constant double": [0.1] * 3,
        "nothing int": [],
    }
    train_df = table(spark, columns)
    scales = fit_scales(train_df, train_df.columns)
    test_df = table(spark, dict(zip(columns, ([10.0, INF], [2e300], [1.1], [5]))))
    assert rows(standardize(test_df, scales).drop(*test_df.columns)) == [
        pytest.approx((7 / sqrt(14 / 3), 2.0, 1.0, None)),
        (None,) * 4,
    ]


def test_levels_are_sorted_by_value_and_unseen_values_encode_as_zeros(spark):
    train_df = table(
        spark, {"text string": ["9", "10", "null", None], "n int": [10, 9, 9, 9]}
    )
    levels = fit_levels(train_df, ["text", "n"], null_level=True)
    slots = sorted_rows(levels.table, "slot", "level")
    assert slots == list(enumerate(["10", "9", "null", None, "9", "10"]))
    test_data = {
        "id int": [1, 2, 3],
        "text string": [None, "", "null"],
        "n int": [10, None, 9],
    }
    assert sorted_rows(
        levels.one_hot(table(spark, test_data)), "id", "hot", "n_unseen"
    ) == [
        (1, [3, 5], 0),
        (2, [], 2),
        (3, [2, 4], 0),
    ]


def test_encodes_skewed_column_when_dictionary_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(levels_module, "LOCAL_LEVELS", 10)
    monkeypatch.setattr(levels_module, "BROADCAST_BYTES", 10)
    values = [
        *(f"v{n}" for n in range(3_000)),
        *["hot"] * 2_000,
        *[None] * 1_000,
        "",
        "#0",
    ]
    df = table(spark, {"id int": range(len(values)), "x string": values})
    levels = fit_levels(df, ["x"])
    sorted_levels = sorted(set(values) - {None})
    assert sorted_rows(levels.dictionary("x")) == list(enumerate(sorted_levels))
    codes = {value: code for code, value in enumerate(sorted_levels)}
    assert sorted_rows(levels.codes(df), "id", "x_code") == [
        *enumerate(map(codes.get, values))
    ]


def test_dummy_matrix_matches_pandas_get_dummies(spark):
    columns = {
        "id int": range(4),
        "target bigint": [1, 0, 300, None],
        "x double": [0.5, NAN, 2.0, 1e300],
        "a string": ["b", "a", None, "c"],
        "b string": ["u", "u", "u", "u"],
    }
    df = table(spark, columns)
    matrix = dummy_matrix(df, "target", ["a", "b"], ["x"], carry=["id"])
    features = pd.DataFrame(
        {"x": [0.5, NAN, 2.0, INF], "a": columns["a string"], "b": "u"}
    )
    expected = pd.get_dummies(features, drop_first=True).astype("float32")

    assert sorted_rows(matrix.column_names()) == list(enumerate(expected.columns))
    dense_df = matrix.dense().orderBy("id").drop("id", "target")
    pd.testing.assert_frame_equal(dense_df.toPandas(), expected)
    for row_id, target, (size, indices, values) in sorted_rows(
        matrix.rows, "id", "target", "matrix"
    ):
        dense_row = np.zeros(size)
        dense_row[indices] = values
        np.testing.assert_array_equal(dense_row, expected.iloc[row_id])
        assert target == [1, 0, None, None][row_id]
    with pytest.raises(ValueError, match="use the sparse rows"):
        matrix.dense(max_width=1)


def test_encoder_recognizes_fitted_levels_across_data_types(spark):
    columns = {
        "`a.b` double": [4.0, 8.0],
        "hot float": [0.1, -0.0],
        "flag boolean": [True, False],
        "day date": [None, date(1, 1, 1)],
        "at timestamp_ntz": [None, datetime(2024, 3, 10, 2, 30, 0, 5)],
    }
    df = table(spark, columns)
    encoder = fit_feature_encoder(df, df.columns[:1], df.columns[1:])
    assert encoder.column_names()[:2] == ["a.b", "hot_0.0"]
    encoded = rows(encoder.transform(df), FEATURES_COL, "n_unseen")
    assert [([*vector.toArray()], n_unseen) for vector, n_unseen in encoded] == [
        ([-1, *[0, 1] * 4], 0),
        ([1, *[1, 0] * 4], 0),
    ]


def test_invert_dominant_encodes_dominant_levels_as_zeros(spark):
    train_df = table(
        spark, {"sparse string": ["a", None, None, None], "even int": [1, 1, 2, 2]}
    )
    encoder = fit_feature_encoder(train_df, [], train_df.columns, invert_dominant=True)
    assert encoder.column_names() == ["sparse_a", "sparse_not_null", "even_1", "even_2"]
    test_df = table(
        spark, {"sparse string": [None, "a", "unseen"], "even int": [None, 1, 2]}
    )
    assert rows(encoder.transform(test_df), ONE_HOT_COL, "n_unseen") == [
        ([], 1),
        ([0, 1, 2], 0),
        ([1, 3], 1),
    ]


def test_encoder_raises_only_when_max_levels_is_exceeded(spark):
    assert (
        len(fit_feature_encoder(spark.range(6), [], ["id"], max_levels=6).indicators())
        == 6
    )
    with pytest.raises(ValueError, match="bucket the rare ones"):
        fit_feature_encoder(spark.range(6), [], ["id"], max_levels=5)


def test_similar_levels_get_unique_dense_column_names(spark, tmp_path):
    levels = [" ", "Car", "a.b", "car", "car ", "e\u0301", "\xe9"]
    df = table(spark, {"y int": range(7), "use string": levels})
    dense_df = dummy_matrix(df, "y", ["use"]).write_dense(f"{tmp_path}/dense")
    assert np.array(sorted_rows(dense_df))[:, 1:].tolist() == np.eye(7)[:, 1:].tolist()
    names = ["use_Car__0", "use_a_b", "use_car__2", "use_car_", "use_e_", "use_"]
    assert spark.read.parquet(f"{tmp_path}/dense").columns == ["y", *names]
    column_mapping = sorted_rows(spark.read.parquet(f"{tmp_path}/dense.columns"))
    assert column_mapping == [(i, names[i], "use", levels[i + 1]) for i in range(6)]
