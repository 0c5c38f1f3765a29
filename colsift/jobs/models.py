"""Jobs that fit, inspect, save and apply logistic regression models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colsift.jobs.features import (
    APPLICANT_AMOUNTS,
    TRAINING_CATEGORIES,
    TRAINING_NUMBERS,
    reduced_training_rows,
)
from colsift.jobs.tables import read_table
from colsift.modeling import logistic
from colsift.modeling.logistic import LogisticModel
from colsift.modeling.reduction_effect import compare_loss_after_reduction
from colsift.modeling.unscaled import fit_on_dummies
from colsift.sources.folders import scratch_path

SCORECARD_CATEGORIES = ("housing", "channel", "area", "term_months", "has_guarantor")


def fit_logistic_inferred_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on inferred features and return each labelled application's probability of default."""
    applicants = read_table(spark, data_dir, "applicants")
    model = logistic.fit_on_inferred_features(applicants, "y", keys=["id"])
    return model.fitted.selectExpr("id", "tinyint(y) AS y", "probability")


def fit_logistic_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on thousands of sparse bureau features and return charge-off probability per subject."""
    bureau = read_table(spark, data_dir, "bureau_wide")
    model = logistic.fit_on_inferred_features(
        bureau, "charge_off_flag", keys=["subject_no"]
    )
    return model.fitted.selectExpr(
        "subject_no", "tinyint(charge_off_flag) AS target", "probability"
    )


def fit_logistic_reduced_dummies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on reduced numeric and dummy features and return each training row's probability."""
    training_df = reduced_training_rows(spark, data_dir, output_dir)
    model = fit_on_dummies(
        training_df, "target", TRAINING_NUMBERS, TRAINING_CATEGORIES, keys=["sample_no"]
    )
    return model.fitted.selectExpr(
        "sample_no", "tinyint(target) AS target", "probability"
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application scorecard's coefficients by feature and level."""
    return fit_scorecard(spark, data_dir).coefficients(spark)


def score_new_applicants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model on historical applications, then reload it to score new ones."""
    model_path = output_dir or scratch_path(spark, "applicant-model")
    applicants = read_table(spark, data_dir, "applicants")
    logistic.fit_on_inferred_features(applicants, "y").save(spark, model_path)
    predictions = LogisticModel.load(spark, model_path).score(
        read_table(spark, data_dir, "new_applicants")
    )
    return predictions.selectExpr("id", "n_unseen", "probability")


def reduction_effect_on_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model size and training loss on the raw and reduced training sets."""
    training_df = read_table(spark, data_dir, "training_rows")
    return compare_loss_after_reduction(
        training_df, "target", TRAINING_NUMBERS, TRAINING_CATEGORIES
    )


def fit_scorecard(spark: SparkSession, data_dir: str) -> LogisticModel:
    """Fit the application default-risk scorecard on three numeric and five categorical features."""
    applicants = read_table(spark, data_dir, "applicants")
    return logistic.fit_on_columns(
        applicants, "y", APPLICANT_AMOUNTS, SCORECARD_CATEGORIES
    )
