"""Streaming jobs that process all available files of a table and return the result.

When rerun with the same ``folder``, a job processes only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colsift.jobs.gates import CLICK_VOLUME, CLICKS_HAVE_USERS, DELIVERY_SIZE, IS_CLICK
from colsift.jobs.models import fit_scorecard
from colsift.jobs.raw_files import DELIVERY_COLUMNS
from colsift.jobs.tables import (
    STREAM_SCHEMAS,
    cast_to_source_types,
    read_table,
    table_path,
)
from colsift.plans.derive import derive_plan
from colsift.plans.rules import NARROWING_RULES
from colsift.sources.folders import publish_if_absent, scratch_path
from colsift.streaming.appending import FixedPlanStream, ScoringStream
from colsift.streaming.base import read_parquet_stream
from colsift.streaming.gates import (
    EventValidationStream,
    MultiBatchFileValidationStream,
)
from colsift.streaming.profiles import RunningCategories, RunningProfile

# Cap the files per micro-batch so that a restart reprocesses only a small part of a backlog.
FILES_PER_BATCH = 10_000

FROZEN_COLUMNS = ("term_months", "days_late", "score", "rate_pct", "lender", "purpose")
EVENT_CATEGORIES = ("event_type", "app", "page")


def stream_apply_frozen_plan(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply a fixed reduction plan, derived from the historical extract, to new credit records."""
    folder = folder or scratch_path(spark, "arrivals")
    accounts = read_table(spark, data_dir, "credit_accounts", FROZEN_COLUMNS)
    plan_path = f"{folder}/plan"
    publish_if_absent(
        spark,
        plan_path,
        lambda path: derive_plan(accounts, NARROWING_RULES).save(spark, path),
    )

    job = FixedPlanStream(spark, folder, plan_path, carry=["arrival_no"])
    job.drain(_read_table_stream(spark, data_dir, "credit_arrivals"))
    return cast_to_source_types(job.data(), accounts)


def stream_score_applicants(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score incoming applications with a previously fitted and saved scorecard."""
    folder = folder or scratch_path(spark, "scores")
    model_path = f"{folder}/model"
    publish_if_absent(
        spark, model_path, lambda path: fit_scorecard(spark, data_dir).save(spark, path)
    )

    job = ScoringStream(spark, folder, model_path, carry=["id"])
    return job.drain(_read_table_stream(spark, data_dir, "new_applicants")).data()


def stream_click_gates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate each micro-batch and return total and null-user click counts per event day."""
    job = EventValidationStream(
        spark,
        folder or scratch_path(spark, "click-gates"),
        STREAM_SCHEMAS["web_events"],
        loader="clicks",
        event_time="event_ts",
        non_null=CLICKS_HAVE_USERS,
        row_count=CLICK_VOLUME,
    )
    totals = job.drain(
        _read_table_stream(spark, data_dir, "web_events").filter(IS_CLICK)
    ).daily_totals()
    return totals.withColumnsRenamed(
        {"n_rows": "n_clicks", "n_null_rows": "n_null_user"}
    )


def stream_source_file_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None, complete: bool = True
) -> DataFrame:
    """Return null and row-count alerts for the source CSV files, one per file and failed rule.

    A file's lines may arrive across several runs. Pass ``complete=False`` while more are expected
    to update the counts only and avoid validating a partially ingested file.
    """
    folder = folder or scratch_path(spark, "file-gates")
    job = MultiBatchFileValidationStream(spark, folder, DELIVERY_COLUMNS, DELIVERY_SIZE)
    job.drain(_read_table_stream(spark, data_dir, "source_lines"))
    if complete:
        job.close()
    return job.alerts().selectExpr("loader AS file_name", "rule", "observed", "subject")


def stream_running_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Profile each ``credit_arrivals`` column: row and missing counts, range and integer type."""
    folder = folder or scratch_path(spark, "running-profile")
    job = RunningProfile(spark, folder, STREAM_SCHEMAS["credit_arrivals"])
    return job.drain(_read_table_stream(spark, data_dir, "credit_arrivals")).profile()


def stream_kept_categories(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the event types, apps and pages that bucketing would retain, with running counts."""
    job = RunningCategories(
        spark, folder or scratch_path(spark, "categories"), EVENT_CATEGORIES
    )
    return (
        job.drain(_read_table_stream(spark, data_dir, "web_events"))
        .kept()
        .drop("fallback")
    )


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    path = table_path(data_dir, table)
    return read_parquet_stream(spark, path, STREAM_SCHEMAS[table], FILES_PER_BATCH)
