"""L2-regularised logistic regression, bundled with its preprocessing."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from math import ceil, inf
from typing import Literal

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsift.frames import (
    resolve_columns,
    create_local_df,
    has_enough_splits,
    select_columns,
)
from colsift.functions.sqltext import quoted
from colsift.modeling import newton
from colsift.modeling.design import (
    FEATURES_COL,
    ONE_HOT_COL,
    SCALED_COL,
    FeatureEncoder,
    fit_feature_encoder,
)
from colsift.modeling.feature_types import (
    DEFAULT_FEATURE_RULES,
    FeatureRules,
    select_model_features,
)
from colsift.sources.folders import publish_overwrite
from colsift.sources.parquet import materialized

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 1_000
# Stopping tolerance for the gradient, relative to the mean loss.
TOLERANCE = 1e-5
# A fit has converged if no component of the final per-row gradient exceeds this threshold.
GRADIENT_TOLERANCE = 5e-4

# Minimum number of matrix entries that justifies an extra task in every iteration.
_ENTRIES_PER_TASK = 1_000_000

_LABEL_COL = "_label"
_PROBABILITIES_COL = "_probabilities"
_WEIGHT_SCHEMA = "feature string, level string, n_rows bigint, weight double"
_REPORT_SCHEMA = "n_rows bigint, iterations int, converged boolean"


@dataclass(frozen=True)
class FitReport:
    """Training row count, iteration count and convergence status of a fit."""

    n_rows: int
    iterations: int
    converged: bool


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression and its preprocessing.

    Attributes:
        pipeline: The Spark ML pipeline: a :class:`FeatureEncoder` followed by the regression.
        report: The training summary.
        fitted: The keys, target and ``probability`` of the training rows, available without
            re-encoding them. None for a loaded model.
    """

    pipeline: PipelineModel
    report: FitReport
    fitted: DataFrame | None = None

    @property
    def design(self) -> FeatureEncoder:
        """The feature encoding stage."""
        return self.pipeline.stages[0]

    @property
    def regression(self) -> LogisticRegressionModel:
        """The fitted regression stage."""
        return self.pipeline.stages[1]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``n_unseen`` and the positive-class ``probability`` to batch or streaming ``df``."""
        return _with_probability(self.pipeline.transform(df)).drop(
            SCALED_COL, ONE_HOT_COL
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each ``weight`` with its ``feature``, ``level`` and training count ``n_rows``.

        Weights are reported for non-inverted indicators, even where the encoder inverts one.
        """
        scales = self.design.scales()
        n_rows = self.report.n_rows
        intercept = self.regression.intercept
        weights = self.regression.coefficients.toArray()
        rows = [
            (scale.column, None, n_rows, weight)
            for scale, weight in zip(scales, weights)
        ]
        for indicator, weight in zip(self.design.indicators(), weights[len(scales) :]):
            if indicator.inverted:
                intercept, weight = intercept + weight, -weight
            rows.append((indicator.column, indicator.level, indicator.n_rows, weight))
        return create_local_df(
            spark, [("intercept", None, n_rows, intercept), *rows], _WEIGHT_SCHEMA
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the pipeline and fit report to ``path``, overwriting any existing model."""

        def write(output_dir: str) -> None:
            self.pipeline.save(f"{output_dir}/pipeline")
            report = create_local_df(spark, [astuple(self.report)], _REPORT_SCHEMA)
            report.write.parquet(f"{output_dir}/report")

        publish_overwrite(spark, path, write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load a model written to ``path`` by :meth:`save`."""
        [report] = spark.read.schema(_REPORT_SCHEMA).parquet(f"{path}/report").collect()
        return cls(PipelineModel.load(f"{path}/pipeline"), FitReport(*report))


def filter_labelled(df: DataFrame, target: str) -> DataFrame:
    """Return the rows whose ``target`` is 0 or 1."""
    resolve_columns(df, [target])
    return df.filter(f"{_label(target)} IN (0, 1)")


def evaluate(scored: DataFrame, target: str) -> DataFrame:
    """Aggregate the labelled ``scored`` rows into ``n_rows``, ``target_share`` and ``log_loss``.

    The single result row also has ``baseline_log_loss``, the loss of predicting ``target_share``
    for every row. A useful model has a lower loss than this baseline.
    """
    likelihood = f"if({_label(target)} = 1, probability, 1 - probability)"
    metrics = filter_labelled(scored, target).selectExpr(
        "count(1) AS n_rows",
        f"avg({_label(target)}) AS target_share",
        f"avg(-ln(greatest({likelihood}, 1e-300))) AS log_loss",
    )
    entropy = (
        "-target_share * ln(target_share) - (1 - target_share) * ln(1 - target_share)"
    )
    return metrics.selectExpr("*", f"coalesce({entropy}, 0) AS baseline_log_loss")


def fit_logistic(
    df: DataFrame,
    target: str,
    encoder: FeatureEncoder,
    *,
    keys: Sequence[str] = (),
    penalty: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
    solver: Literal["lbfgs", "newton"] = "lbfgs",
) -> LogisticModel:
    """Fit a model on the rows selected by :func:`filter_labelled`, encoded with ``encoder``.

    ``keys`` are the columns that identify a row. The objective is the summed log loss plus
    ``penalty`` times half the sum of squared weights; the intercept is not penalised. Spark ML's
    ``lbfgs`` suits standardised features, while ``newton`` handles any scale. Convergence is
    checked on the result rather than inferred from solver termination. If there are no labelled
    rows, all weights are zero and the fit is reported as not converged.
    """
    train_df = filter_labelled(df, target)
    n_rows, n_positive = train_df.selectExpr(
        "count(1)", f"count_if({_label(target)} = 1)"
    ).first()
    newton_cols = [SCALED_COL, ONE_HOT_COL] if solver == "newton" else []
    encoded = _materialize_features(
        train_df, n_rows, encoder, [*keys, target, *newton_cols]
    )
    examples = encoded.selectExpr(
        f"{_label(target)} AS {_LABEL_COL}", *(newton_cols or [FEATURES_COL])
    )
    n_features = len(encoder.column_names()) or 1
    if not n_rows:
        solution = newton.Solution(np.zeros(1 + n_features), 0, False)
    elif n_positive in (0, n_rows):
        solution = newton.Solution(
            np.r_[inf if n_positive else -inf, np.zeros(n_features)], 0, True
        )
    elif solver == "newton":
        solution = newton.minimise(examples, n_features, penalty, max_iterations)
    else:
        solution = _fit_lbfgs(examples, n_rows, penalty, max_iterations)

    report = FitReport(n_rows, solution.iterations, solution.converged)
    log_level = logging.INFO if report.converged else logging.WARNING
    logger.log(log_level, "fitted %s: %s", target, report)
    regression = _build_regression_model(solution.weights)
    fitted = _with_probability(regression.transform(encoded)).drop(*newton_cols)
    return LogisticModel(PipelineModel([encoder, regression]), report, fitted)


def fit_on_columns(
    df: DataFrame,
    target: str,
    continuous: Sequence[str],
    categorical: Sequence[str],
    *,
    keys: Sequence[str] = (),
) -> LogisticModel:
    """Fit on standardised ``continuous`` and one-hot ``categorical`` columns of labelled rows."""
    encoder = fit_feature_encoder(
        filter_labelled(df, target), continuous, categorical, invert_dominant=True
    )
    return fit_logistic(df, target, encoder, keys=keys)


def fit_on_inferred_features(
    df: DataFrame,
    target: str,
    rules: FeatureRules = DEFAULT_FEATURE_RULES,
    *,
    keys: Sequence[str] = (),
    approximate: bool = False,
) -> LogisticModel:
    """Fit on the columns inferred as continuous or categorical from all rows of ``df``.

    Identifiers, constants, dates and high-cardinality columns are excluded.
    """
    return fit_on_columns(
        df, target, *select_model_features(df, target, rules, approximate), keys=keys
    )


def _materialize_features(
    train_df: DataFrame,
    n_rows: int,
    encoder: FeatureEncoder,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Materialise ``passthrough_cols`` and the feature vectors in the shared scratch directory.

    This encodes each row only once, lets a lost executor's cache be rebuilt with a plain read, and
    truncates the lineage so each iteration's tasks do not include a thousand-column query plan.
    """
    n_entries = n_rows * (len(encoder.scales()) + len(encoder.categorical()))
    n_tasks = max(ceil(n_entries / _ENTRIES_PER_TASK), 1)
    n_cores = train_df.sparkSession.sparkContext.defaultParallelism
    if n_tasks < n_cores or not has_enough_splits(train_df):
        train_df = train_df.repartition(min(n_tasks, n_cores))
    return materialized(
        select_columns(encoder.transform(train_df), [*passthrough_cols, FEATURES_COL]),
        "matrix",
    )


def _fit_lbfgs(
    examples: DataFrame, n_rows: int, penalty: float, max_iterations: int
) -> newton.Solution:
    """Fit with Spark ML's L-BFGS; report convergence if every gradient component is near zero."""
    regression = LogisticRegression(
        featuresCol=FEATURES_COL,
        labelCol=_LABEL_COL,
        # Spark adds the penalty to the mean loss, and by default penalises standardised weights.
        regParam=penalty / n_rows,
        standardization=False,
        family="binomial",
        maxIter=max_iterations,
        tol=TOLERANCE,
    ).fit(examples)
    weights = np.r_[regression.intercept, regression.coefficients.toArray()]
    abs_error = F.abs(vector_to_array(F.col(_PROBABILITIES_COL))[1] - F.col(_LABEL_COL))
    scored = (
        _build_regression_model(weights)
        .transform(examples)
        .withColumn("miss", abs_error)
    )
    weighted_sum = Summarizer.sum(F.col(FEATURES_COL), F.col("miss"))
    sums = (
        scored.filter("miss > 0").groupBy(_LABEL_COL).agg(F.sum("miss"), weighted_sum)
    )
    gradient = penalty * np.r_[0, weights[1:]]
    for label, error_sum, weighted_feature_sum in sums.collect():
        gradient += (1 - 2 * label) * np.r_[error_sum, weighted_feature_sum.toArray()]
    converged = bool(np.abs(gradient).max() <= GRADIENT_TOLERANCE * n_rows)
    return newton.Solution(weights, regression.summary.totalIterations, converged)


def _build_regression_model(weights: np.ndarray) -> LogisticRegressionModel:
    """Build the regression pipeline stage from a precomputed intercept and weights."""
    stage = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        f"logistic_{uuid.uuid4().hex[:12]}",
        Vectors.dense(weights[1:]),
        float(weights[0]),
    )
    stage._resetUid(stage._java_obj.uid())
    stage.setFeaturesCol(FEATURES_COL).setProbabilityCol(_PROBABILITIES_COL)
    return stage.setRawPredictionCol("").setPredictionCol("")


def _with_probability(predictions: DataFrame) -> DataFrame:
    probability = vector_to_array(F.expr(_PROBABILITIES_COL))[1]
    return predictions.withColumn("probability", probability).drop(
        FEATURES_COL, _PROBABILITIES_COL
    )


def _label(target: str) -> str:
    return f"try_cast({quoted(target)} AS double)"
