"""Jobs that plan, apply and evaluate table size reductions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colsift.frames import aggregate
from colsift.functions.conversions import nan_to_null
from colsift.jobs.tables import cast_to_source_types, read_table, table_path
from colsift.operators.profile import column_ranges
from colsift.plans import reduce
from colsift.plans.derive import derive_plan
from colsift.plans.drift import plan_drift
from colsift.plans.plan import ColumnPlan, ReductionPlan
from colsift.plans.reports import outcome_report
from colsift.plans.resume import ResumableReduction
from colsift.plans.rules import DEFAULT_RULES, LOSSLESS_RULES
from colsift.plans.storage import storage_saving
from colsift.sources.chunks import write_numbered_chunks
from colsift.sources.folders import scratch_path

REPORTED_TABLES = (
    "credit_accounts",
    "applicants",
    "training_rows",
    "lineitem",
    "orders",
)

CHOSEN_NUMBERS = ("account_no", "score", "policy_code", "closed_code", "rate_pct")
CHOSEN_TEXTS = ("paperless", "purpose", "job_title", "review_state")

# The reviewed and approved plan for the daily credit batches.
APPROVED_ARRIVALS_PLAN = ReductionPlan(
    [
        ColumnPlan("arrival_no", "unchanged"),
        ColumnPlan("term_months", "tinyint"),
        ColumnPlan("days_late", "tinyint"),
        ColumnPlan("score", "smallint"),
        ColumnPlan("credit_limit", "int"),
        ColumnPlan("rate_pct", "float"),
        ColumnPlan("debt_ratio", "float"),
        ColumnPlan("autopay", "boolean"),
        ColumnPlan("grade", "category", ("A", "B", "C", "D", "E")),
        ColumnPlan("purpose", "category", ("refinance", "card", "car")),
        ColumnPlan("job_title", "unchanged"),
    ]
)


def reduction_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the ``credit_accounts`` reduction plan and save it for review without applying it."""
    plan = derive_plan(read_table(spark, data_dir, "credit_accounts"))
    return plan.save(spark, output_dir or scratch_path(spark, "credit-plan")).drop(
        "kind", "marks"
    )


def reduction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns in five tables would be dropped, downcast, converted or unchanged."""
    return outcome_report(
        {name: read_table(spark, data_dir, name) for name in REPORTED_TABLES}
    )


def reduce_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce all 1,400 bureau columns and return a per-column report of the output."""
    bureau = read_table(spark, data_dir, "bureau_wide")
    return reduce.reduce_table(
        bureau, output_dir or scratch_path(spark, "bureau")
    ).column_report()


def reduce_lossless(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce ``credit_accounts`` using lossless numeric casts and return a per-column report.

    Integer-valued double columns are cast to integers; others are downcast to float only if exact.
    """
    accounts = read_table(spark, data_dir, "credit_accounts")
    output_path = output_dir or scratch_path(spark, "lossless")
    return reduce.reduce_table(
        accounts, output_path, rules=LOSSLESS_RULES
    ).column_report()


def reduce_chosen_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce nine ``credit_accounts`` columns without dropping any, and return the written rows."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    reduction = reduce.reduce_table(
        accounts,
        output_dir or scratch_path(spark, "chosen-columns"),
        columns=[*CHOSEN_NUMBERS, *CHOSEN_TEXTS],
        rules=DEFAULT_RULES.without_drops(),
    )
    return cast_to_source_types(reduction.data, accounts)


def reduce_resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce ``credit_accounts`` in two runs and return the output's row and non-missing counts.

    The first run stops after one part. The second resumes using only the state persisted in the
    output directory.
    """
    source_path = table_path(data_dir, "credit_accounts")
    output_path = output_dir or scratch_path(spark, "resumed")
    ResumableReduction(spark, source_path, output_path).write(max_parts=1)
    reduction = ResumableReduction(spark, source_path, output_path).finish()
    column_stats = reduction.outcomes().join(
        column_ranges(reduction.data), "column_name", "left"
    )
    row_count_expr = f"bigint({reduction.data.count()}) AS n_rows"
    return column_stats.selectExpr(
        "column_name", "outcome", row_count_expr, "n_present AS n_filled"
    )


def apply_stored_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``credit_arrivals`` using the approved plan, with a per-row count of lost values."""
    output_path = output_dir or scratch_path(spark, "arrivals")
    plan_path = reduce.plan_path_for(output_path)
    APPROVED_ARRIVALS_PLAN.save(spark, plan_path)
    arrivals = read_table(spark, data_dir, "credit_arrivals")
    return reduce.apply_stored_plan(
        arrivals, plan_path, output_path, lost_count="n_lost"
    ).data


def frozen_plan_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per daily batch that do not fit the plan derived from ``credit_accounts``."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    arrivals = read_table(spark, data_dir, "credit_arrivals")
    plan = derive_plan(accounts, DEFAULT_RULES.without_drops())
    return plan_drift(plan, accounts, arrivals, by=["delivered_on"])


def reduction_storage_saving(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the bytes saved by reducing the bureau table per column, per outcome and in total."""
    bureau = read_table(spark, data_dir, "bureau_wide")
    reduction = reduce.reduce_table(bureau, output_dir or scratch_path(spark, "bureau"))
    return storage_saving(bureau, reduction)


def parquet_numbered_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training set as ordered 5,000-row Parquet files and return per-file statistics."""
    training_df = read_table(spark, data_dir, "training_rows")
    return aggregate(
        write_numbered_chunks(
            training_df, "sample_no", output_dir or scratch_path(spark, "chunks")
        ),
        ["chunk_no"],
        n_rows="count(1)",
        first_sample="min(sample_no)",
        last_sample="max(sample_no)",
        n_null_target="count_if(target IS NULL)",
        min_var1=f"min({nan_to_null('num_var1')})",
        max_var1=f"max({nan_to_null('num_var1')})",
    )
