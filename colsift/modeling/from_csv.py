"""End-to-end pipeline that trains and saves a model from a raw CSV."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from colsift.frames import resolve_columns
from colsift.functions.sqltext import literal
from colsift.modeling.logistic import LogisticModel, evaluate, fit_on_inferred_features
from colsift.operators.field_sketch import sketch_fields
from colsift.operators.fields import nullify_missing_markers
from colsift.plans.csv_plans import ONE_SHOT, CsvVariant, derive_csv_plan
from colsift.plans.reduce import Reduction, write_reduction
from colsift.quality.gates import GateLog, report
from colsift.quality.rules import NonNull, Outcome, RowCount
from colsift.sources.csv import CsvInput

_LOADER_NAME = "training_csv"
_VIOLATION_COL = "_breaks_the_gate"


@dataclass(frozen=True)
class CsvModelRun:
    """The outputs of each stage of :func:`model_from_csv`."""

    target: str
    outcomes: list[Outcome]
    reduction: Reduction
    model: LogisticModel

    def report(self) -> DataFrame:
        """Return coefficients with the alert count, iterations and training loss on each row."""
        reduced_df = self.reduction.data
        [metrics] = evaluate(self.model.fitted, self.target).collect()
        stats = {
            "n_alerts": sum(not result.passed for result in self.outcomes),
            "n_columns_kept": len(reduced_df.columns),
            "iterations": self.model.report.iterations,
            "converged": self.model.report.converged,
            "log_loss": metrics.log_loss,
            "baseline_log_loss": metrics.baseline_log_loss,
        }
        coefficients = self.model.coefficients(reduced_df.sparkSession)
        return coefficients.selectExpr(
            "*", *(f"{literal(stats[name])} AS {name}" for name in stats)
        )


def model_from_csv(
    spark: SparkSession,
    path: str,
    target: str,
    output_dir: str,
    *,
    required_cols: Sequence[str] = (),
    variant: CsvVariant = ONE_SHOT,
    multiline: bool = False,
) -> CsvModelRun:
    """Validate, cast and reduce the CSV at ``path``, then infer features and fit a model.

    The quality gate requires non-empty input and no nulls in ``target`` or ``required_cols``. The
    target is never dropped, however rare the positive class. Results are written to ``gates``,
    ``reduced`` and ``model`` under ``output_dir``.
    """
    source = CsvInput(spark, path, multiline=multiline)
    cleaned = nullify_missing_markers(source.rows(), variant.marks).apply()
    non_null = NonNull(resolve_columns(cleaned, [*required_cols, target]))
    # Flag violating rows in an extra column so the profiling scan also counts violations.
    flagged = cleaned.selectExpr(
        "*", f"if({non_null.offends}, '1', NULL) AS {_VIOLATION_COL}"
    )
    sketches = sketch_fields(flagged, variant.marks)
    violation_sketch = sketches.pop(_VIOLATION_COL)
    with GateLog(spark, f"{output_dir}/gates"):
        rule_results = [
            report(
                non_null.judge(
                    cleaned, _LOADER_NAME, 1, violation_sketch.without(()).n_cells
                )
            ),
            report(
                RowCount.above(0).judge(
                    cleaned, _LOADER_NAME, 2, violation_sketch.n_cells
                )
            ),
        ]

    protected_variant = variant.with_rules(protected=(*variant.rules.protected, target))
    plan = derive_csv_plan(source, protected_variant, sketches)
    reduction = write_reduction(source.rows(), plan, f"{output_dir}/reduced")
    model = fit_on_inferred_features(reduction.data, target)
    model.save(spark, f"{output_dir}/model")
    return CsvModelRun(target, rule_results, reduction, model)
