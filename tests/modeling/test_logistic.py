from __future__ import annotations

import numpy as np
import pytest

from colsift.modeling import logistic
from colsift.modeling.design import fit_feature_encoder
from colsift.modeling.from_csv import model_from_csv
from colsift.modeling.logistic import LogisticModel
from tests.support import models
from tests.support.frames import rows, sorted_rows, table


def generate_applications(spark, seed, n_rows=400):
    """Generate synthetic loan applications whose default risk depends on debt and housing."""
    rng = np.random.default_rng(seed)
    debt = rng.normal(size=n_rows).round(2)
    housing = rng.choice(["own", "rent", "other"], n_rows, p=[0.6, 0.3, 0.1])
    y = rng.logistic(size=n_rows) < 2 * debt + 2 * (housing == "rent") - 1
    columns = {
        "id int": np.arange(n_rows),
        "debt double": debt,
        "housing string": housing,
        "y int": y.astype(int),
    }
    return table(spark, {name: values.tolist() for name, values in columns.items()})


@pytest.fixture(scope="module")
def model(spark):
    return logistic.fit_on_inferred_features(generate_applications(spark, seed=1), "y")


def test_weights_match_reference_solver(spark, model):
    train_table = generate_applications(spark, seed=1).toArrow()
    encoder = models.Encoder.one_hot(train_table, ["debt"], ["housing"])
    reference_weights = models.fit_weights(
        encoder.matrix(train_table), models.numbers(train_table, "y")
    )
    expected = dict(
        zip([("intercept", None), ("debt", None), *encoder.levels], reference_weights)
    )
    actual = rows(model.coefficients(spark), "feature", "level", "weight")
    assert {(f, level): weight for f, level, weight in actual} == pytest.approx(
        expected, abs=5e-3
    )
    assert model.report.converged


def test_reloaded_model_matches_original_and_beats_baseline_on_held_out_data(
    spark, model, tmp_path
):
    model.save(spark, f"{tmp_path}/model")
    reloaded = LogisticModel.load(spark, f"{tmp_path}/model")
    held_out = generate_applications(spark, seed=2)
    assert reloaded.report == model.report
    assert sorted_rows(reloaded.score(held_out)) == sorted_rows(model.score(held_out))
    metrics = logistic.evaluate(reloaded.score(held_out), "y").first()
    assert metrics.log_loss < 0.75 * metrics.baseline_log_loss


def test_reports_not_converged_at_max_iterations(spark):
    df = generate_applications(spark, seed=1)
    fitted_model = logistic.fit_logistic(
        df, "y", fit_feature_encoder(df, ["debt"], []), max_iterations=1
    )
    assert (fitted_model.report.iterations, fitted_model.report.converged) == (1, False)


@pytest.mark.parametrize(
    ("labels", "features", "probability", "converged"),
    [
        pytest.param([0, 0, 0, 1, 2, None], [], 0.25, True, id="no features"),
        pytest.param([0, 0], ["x"], 0.0, True, id="one class"),
        pytest.param([None, 7], ["x"], 0.5, False, id="no labels"),
    ],
)
def test_degenerate_training_sets(spark, labels, features, probability, converged):
    df = table(spark, {"y int": labels, "x double": [1.0, 2.0]})
    fitted_model = logistic.fit_on_columns(df, "y", features, [])
    assert fitted_model.score(df).first().probability == pytest.approx(probability)
    assert fitted_model.report.converged == converged


def test_model_from_csv_saves_model_despite_data_quality_alert(spark, tmp_path):
    pandas_df = generate_applications(spark, seed=3).toPandas().astype({"y": object})
    pandas_df.loc[0, "y"] = "NA"
    pandas_df.to_csv(tmp_path / "in.csv", index=False)
    run = model_from_csv(spark, f"{tmp_path}/in.csv", "y", f"{tmp_path}/out")
    outcomes = [(outcome.observed, outcome.passed) for outcome in run.outcomes]
    assert outcomes == [(1, False), (400, True)]
    assert LogisticModel.load(spark, f"{tmp_path}/out/model").report.n_rows == 399
    assert {row.feature for row in run.report().collect()} == {
        "intercept",
        "debt",
        "housing",
    }
