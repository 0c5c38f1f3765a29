from __future__ import annotations

import numpy as np
import pytest

from colsift.modeling import newton
from colsift.modeling.unscaled import fit_on_dummies
from tests.support import models
from tests.support.frames import table

N_ROWS = 500


@pytest.mark.parametrize(
    ("sentinels", "free_columns"),
    [
        pytest.param([(1e9, 0, 1), (0, -1e30, 0)], [0, 1], id="both follow the trend"),
        pytest.param(
            [(1e9, 0, 1), (0, 1e30, 0)], [0], id="one forces its weight to zero"
        ),
    ],
)
def test_fit_converges_with_sentinel_values(spark, sentinels, free_columns):
    rng = np.random.default_rng(5)
    features = rng.normal(size=(N_ROWS, 2))
    labels = 1.0 * (rng.logistic(size=N_ROWS) < features.sum(axis=1))
    a, b, y = np.vstack([np.column_stack([features, labels]), sentinels]).T.tolist()
    df = table(
        spark, {"id int": range(len(y)), "a double": a, "b double": b, "y double": y}
    )

    model = fit_on_dummies(df, "y", ["a", "b"], [], keys=["id"])

    inliers = np.column_stack([np.ones(N_ROWS), features[:, free_columns]])
    expected = [
        *models.probabilities(inliers, models.fit_weights(inliers, labels)),
        *y[N_ROWS:],
    ]
    actual = model.fitted.toArrow().sort_by("id")["probability"].to_pylist()
    assert actual == pytest.approx(expected, abs=1e-3)
    assert (model.report.n_rows, model.report.converged) == (len(y), True)


@pytest.mark.parametrize("dense_columns", [3, newton.DENSE_COLUMNS])
def test_fit_converges_with_sentinels_in_sparse_feature(
    spark, monkeypatch, dense_columns
):
    monkeypatch.setattr(newton, "DENSE_COLUMNS", dense_columns)
    rng = np.random.default_rng(6)
    amount = np.where(rng.random(3000) < 0.97, 0, rng.uniform(1, 3, 3000))
    kind = rng.choice(["a", "b", "c", None], 3000)
    y = 1 * (rng.logistic(size=3000) < 1.5 * amount + (kind == "c") - 2)
    amount[:2], y[:2] = 999_999_999, 1
    columns = {
        "id int": np.arange(3000),
        "amount double": amount,
        "kind string": kind,
        "y int": y,
    }
    df = table(spark, {name: values.tolist() for name, values in columns.items()})

    model = fit_on_dummies(df, "y", ["amount"], ["kind"], keys=["id"])

    matrix = np.column_stack([np.ones(3000), amount, kind == "b", kind == "c"])
    expected = models.probabilities(matrix, models.fit_weights(matrix[2:], y[2:]))
    actual = model.fitted.toArrow().sort_by("id")["probability"].to_pylist()
    assert actual == pytest.approx(expected, abs=1e-5)
    assert model.report.converged


def test_reports_not_converged_at_max_iterations(spark):
    df = table(spark, {"x double": [1.0, 2.0, 3.0, 1e9], "y int": [0, 1, 0, 1]})
    assert not fit_on_dummies(df, "y", ["x"], [], max_iterations=2).report.converged


@pytest.mark.parametrize(("labels", "numbers"), [([1, 1], ["x"]), ([0, 0, 0, 1], [])])
def test_predicts_base_rate_with_single_class_or_no_features(spark, labels, numbers):
    model = fit_on_dummies(
        table(spark, {"y int": labels, "x int": [1, 2]}), "y", numbers, []
    )
    assert model.fitted.first().probability == pytest.approx(np.mean(labels))
    assert model.report.converged
