"""Compare fitted models with a brute-force reference that minimises the objective exactly."""

from __future__ import annotations

import numpy as np
import pytest

from colsift.jobs import models as jobs
from colsift.jobs.streams import stream_score_applicants
from tests.support import models
from tests.support.models import Encoder, filter_labelled, numbers

pytestmark = pytest.mark.parametrize("runs", ["sample", "awkward"], indirect=True)

MAX_MEAN_ERROR = 0.003
SCORECARD_FEATURES = (
    ["income", "debt_ratio", "savings"],
    ["housing", "channel", "area", "term_months", "has_guarantor"],
)
TRAINING_FEATURES = (["num_var1", "num_var2"], ["cat_vara", "cat_varb"])


def fit_reference_model(table, target, features):
    training = filter_labelled(table, target)
    encoder = Encoder.one_hot(training, *features)
    return encoder, models.fit_weights(
        encoder.matrix(training), numbers(training, target)
    )


def fit_reference_dummy_model(table):
    encoder = Encoder.dummies(table, *TRAINING_FEATURES)
    downcast = models.reduced(table, TRAINING_FEATURES[0], [])
    is_finite = np.isfinite(
        [numbers(downcast, name) for name in TRAINING_FEATURES[0]]
    ).all(axis=0)
    training = filter_labelled(table.filter(is_finite), "target")
    matrix = encoder.matrix(training)
    return training, matrix, models.fit_weights(matrix, numbers(training, "target"))


def assert_probabilities(result, matrix, weights):
    errors = numbers(result, "probability") - models.probabilities(matrix, weights)
    assert np.abs(errors).mean() <= MAX_MEAN_ERROR


@pytest.mark.parametrize(
    ("job", "table_name", "key", "target"),
    [
        (jobs.fit_logistic_inferred_features, "applicants", "id", "y"),
        (jobs.fit_logistic_wide, "bureau_wide", "subject_no", "charge_off_flag"),
    ],
)
def test_fit_on_inferred_features(runs, job, table_name, key, target):
    table = runs.sql(f"FROM {table_name} ORDER BY {key}")
    encoder, weights = fit_reference_model(
        table, target, models.choose_features(table, target)
    )
    training = filter_labelled(table, target)
    result = runs.result(job).sort_by(key)
    assert result[key] == training[key]
    assert result[1].to_pylist() == training[target].to_pylist()
    assert_probabilities(result, encoder.matrix(training), weights)


@pytest.mark.parametrize(
    ("job", "features"),
    [(jobs.score_new_applicants, None), (stream_score_applicants, SCORECARD_FEATURES)],
)
def test_saved_model_scores_new_rows(runs, job, features):
    old = runs.sql("FROM applicants")
    new = runs.sql("FROM new_applicants ORDER BY id")
    continuous, categorical = features or models.choose_features(old, "y")
    encoder, weights = fit_reference_model(old, "y", (continuous, categorical))
    matrix = encoder.matrix(new)
    result = runs.result(job).sort_by("id")
    n_seen = matrix[:, 1 + len(continuous) :].sum(axis=1)
    assert result["id"] == new["id"]
    assert np.array_equal(numbers(result, "n_unseen"), len(categorical) - n_seen)
    assert_probabilities(result, matrix, weights)


@pytest.mark.parametrize("job", [jobs.logistic_coefficients])
def test_reported_coefficients_minimise_objective(runs, job):
    training = filter_labelled(runs.sql("FROM applicants"), "y")
    encoder, optimal_weights = fit_reference_model(training, "y", SCORECARD_FEATURES)
    matrix = encoder.matrix(training)
    labels = numbers(training, "y")

    def format_level(level):
        return level if level is None or isinstance(level, str) else str(level).lower()

    actual = {
        (row["feature"], row["level"]): row for row in runs.result(job).to_pylist()
    }
    terms = [(name, None) for name in ["intercept", *encoder.scales]]
    terms += [(name, format_level(level)) for name, level in encoder.levels]
    assert set(actual) == set(terms)
    assert [actual[term]["n_rows"] for term in terms] == [len(labels)] * 4 + [
        *matrix[:, 4:].sum(0)
    ]
    weights = np.array([actual[term]["weight"] for term in terms])
    minimum = models.objective(matrix, labels, optimal_weights)
    assert models.objective(matrix, labels, weights) <= 1.0001 * minimum


@pytest.mark.parametrize("job", [jobs.fit_logistic_reduced_dummies])
def test_fit_on_reduced_dummies(runs, job):
    table = models.reduced(
        runs.sql("FROM training_rows ORDER BY sample_no"), *TRAINING_FEATURES
    )
    training, matrix, weights = fit_reference_dummy_model(table)
    result = runs.result(job).sort_by("sample_no")
    assert result["sample_no"] == training["sample_no"]
    assert_probabilities(result, matrix, weights)


@pytest.mark.parametrize("job", [jobs.reduction_effect_on_model])
def test_loss_before_and_after_reduction(runs, job):
    raw = runs.sql("FROM training_rows")
    variants = {"raw": raw, "reduced": models.reduced(raw, *TRAINING_FEATURES)}
    result = {row["variant"]: row for row in runs.result(job).to_pylist()}
    assert set(result) == set(variants)
    for variant, table in variants.items():
        training, matrix, weights = fit_reference_dummy_model(table)
        loss = (
            models.log_loss(matrix, numbers(training, "target"), weights)
            / training.num_rows
        )
        assert (
            result[variant]["n_rows"],
            result[variant]["n_features"] + 1,
        ) == matrix.shape
        assert result[variant]["log_loss"] == pytest.approx(loss, rel=1e-3)
