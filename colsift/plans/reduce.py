"""End-to-end size reduction: profile, plan, transform, write and verify."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from colsift.frames import create_local_df, select_columns
from colsift.functions.conversions import INTEGER_BITS, OTHER
from colsift.functions.sqltext import literal
from colsift.operators.cells import Cells
from colsift.operators.profile import COUNT_MEASURES
from colsift.plans.csv_plans import ONE_SHOT, CsvVariant, derive_csv_plan
from colsift.plans.derive import derive_plan
from colsift.plans.plan import DROP_OUTCOMES, ReductionPlan
from colsift.plans.rules import DEFAULT_RULES, ReductionRules
from colsift.sources.csv import CsvInput
from colsift.sources.folders import write_json_if_absent
from colsift.sources.parquet import write_parquet

logger = logging.getLogger(__name__)

# Reports are stored in the directories they describe; Parquet readers skip names starting with "_".
OUTCOMES_FILE = "_outcomes.json"
SUMMARY_FILE = "_summary.json"


@dataclass(frozen=True)
class Reduction:
    """A completed reduction: the ``plan``, the ``data`` written to ``path`` and its row count."""

    plan: ReductionPlan
    data: DataFrame
    path: str
    n_rows: int

    @classmethod
    def verified(
        cls,
        plan: ReductionPlan,
        data: DataFrame,
        path: str,
        n_source_rows: int | None = None,
    ) -> Self:
        """Validate ``data`` against the source row count, if known; write and log the summary."""
        n_rows = data.count()
        if n_source_rows not in (None, n_rows):
            raise RuntimeError(
                f"{path} holds {n_rows} rows, but its source has {n_source_rows}"
            )
        summary = {
            "rows": n_rows,
            "files": len(data.inputFiles()),
            "columns_before": len(plan),
            "columns_after": sum(not column.dropped for column in plan),
            "outcomes": {
                outcome: plan.names(outcome) for outcome in plan.outcome_counts()
            },
        }
        write_json_if_absent(data.sparkSession, f"{path}/{SUMMARY_FILE}", summary)
        reduction = cls(plan, data, path, n_rows)
        logger.info(reduction.summary())
        return reduction

    def summary(self) -> str:
        """Summarize the row, column and file counts, and list the dropped and converted columns."""
        lines = [
            f"wrote {self.n_rows:,} rows and {len(self.data.columns)} columns"
            f" in {len(self.data.inputFiles())} files to {self.path}"
        ]
        groups = {f"dropped as {reason}": [reason] for reason in DROP_OUTCOMES}
        groups |= {"narrowed": [*INTEGER_BITS, "float"], "boolean": ["boolean"]}
        groups |= {"category": ["category"]}
        for title, outcomes in groups.items():
            names = self.plan.names(*outcomes)
            lines.append(f"{title} ({len(names)}): {', '.join(names)}")
        return "\n".join(lines)

    def column_report(self) -> DataFrame:
        """Return each source column's outcome and output statistics (null for dropped columns).

        ``n_filled`` counts non-null values, ``n_distinct`` counts distinct values, and ``n_other``
        counts categorical values bucketed as ``OTHER``.
        """
        cells = Cells(self.data)
        stats_df = cells.per_column(
            cells.counts(),
            n_distinct=COUNT_MEASURES["n_distinct"],
            n_other=f"sum(if(text = {literal(OTHER)}, cnt, 0))",
        )
        return (
            self.outcomes()
            .join(stats_df, "column_name", "left")
            .selectExpr(
                "column_name",
                "outcome",
                "n_present AS n_filled",
                "n_distinct",
                "n_other * int(outcome = 'category') AS n_other",
            )
        )

    def outcomes(self) -> DataFrame:
        """Return the ``column_name`` and ``outcome`` of every source column."""
        rows = ((column.name, column.outcome) for column in self.plan)
        return create_local_df(
            self.data.sparkSession, rows, "column_name string, outcome string"
        )


def plan_path_for(output: str) -> str:
    """Return the plan path for the dataset at ``output``."""
    return f"{output.rstrip('/')}.plan"


def reduce_table(
    df: DataFrame,
    output: str,
    *,
    columns: Iterable[str] | None = None,
    rules: ReductionRules = DEFAULT_RULES,
    rows_per_file: int | None = None,
) -> Reduction:
    """Reduce ``columns`` of a typed table and write the result to ``output`` as Parquet.

    Existing output is overwritten, and the plan is saved alongside it as ``<output>.plan``.
    """
    selected_df = select_columns(df, columns)
    return write_reduction(
        selected_df, derive_plan(selected_df, rules), output, rows_per_file
    )


def reduce_csv(
    spark: SparkSession,
    path: str,
    output: str,
    *,
    columns: Iterable[str] | None = None,
    variant: CsvVariant = ONE_SHOT,
    rows_per_file: int | None = None,
    multiline: bool = False,
) -> Reduction:
    """Infer types, reduce ``columns`` of the CSV at ``path`` and write Parquet to ``output``.

    The CSV must have a header row. ``variant`` provides the thresholds; see :class:`CsvInput` for
    ``multiline``. Existing output is overwritten, and the plan is saved as ``<output>.plan``.
    """
    source = CsvInput(spark, path, columns, multiline)
    return write_reduction(
        source.rows(), derive_csv_plan(source, variant), output, rows_per_file
    )


def apply_stored_plan(
    df: DataFrame,
    plan_path: str,
    output: str,
    *,
    lost_count: str | None = None,
    rows_per_file: int | None = None,
) -> Reduction:
    """Apply the plan at ``plan_path`` to ``df`` and write to ``output``, without profiling."""
    plan = ReductionPlan.load(df.sparkSession, plan_path)
    output_df = write_parquet(
        plan.apply(df, lost_count=lost_count), output, rows_per_file
    )
    return Reduction.verified(plan, output_df, output)


def write_reduction(
    df: DataFrame, plan: ReductionPlan, output: str, rows_per_file: int | None = None
) -> Reduction:
    """Save a ``plan`` derived from ``df``, then write, verify and summarize the reduced data.

    Outcome counts are saved with the plan before any data is written. The summary is saved with
    the data only after the output row count has been validated against the profiled row count.
    """
    spark = df.sparkSession
    plan_path = plan_path_for(output)
    plan.save(spark, plan_path)
    write_json_if_absent(spark, f"{plan_path}/{OUTCOMES_FILE}", plan.outcome_counts())
    logger.info("columns per outcome: %s", plan.outcome_counts())
    output_df = write_parquet(plan.apply(df), output, rows_per_file)
    return Reduction.verified(plan, output_df, output, plan.n_profiled)
