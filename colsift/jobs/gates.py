"""Data quality gate jobs. Failed rules are recorded as alerts and do not block the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colsift.jobs.raw_files import DELIVERY_COLUMNS
from colsift.jobs.tables import read_table
from colsift.quality import nulls
from colsift.quality.deliveries import load_validated_files
from colsift.quality.gates import (
    GateLog,
    assert_non_null,
    expect_row_count,
    validate_output,
)
from colsift.quality.groups import GroupValidator
from colsift.quality.reduction import reduce_with_validation
from colsift.quality.rules import NonNull, RowCount
from colsift.sources.csv import CsvInput
from colsift.sources.folders import scratch_path
from colsift.sources.parquet import write_parquet

IS_CLICK = "event_type = 'click'"
CLICKS_HAVE_USERS = NonNull(["user_id"])
CLICK_VOLUME = RowCount.above(1_000_000)
DELIVERY_SIZE = RowCount(10)

MANDATORY_ON_LOAD = (
    "account_no",
    "lender",
    "opened_on",
    "rate_pct",
    "dependents",
    "purpose",
    "charge_off_flag",
)
MANDATORY_FOR_RATING = ("lender", "score", "grade")
MANDATORY_IN_REDUCTION = (
    "account_no",
    "lender",
    "score",
    "rate_pct",
    "job_title",
    "recovery",
    "review_state",
)


@validate_output(CLICK_VOLUME)
@validate_output(CLICKS_HAVE_USERS)
def clicks(spark: SparkSession, data_dir: str, table: str = "web_events") -> DataFrame:
    """Load click events, expecting non-null user IDs and more than one million rows."""
    return read_table(spark, data_dir, table).filter(IS_CLICK)


@validate_output(DELIVERY_SIZE)
@assert_non_null(DELIVERY_COLUMNS)
def delivery(spark: SparkSession, path: str) -> DataFrame:
    """Load one source CSV as strings, expecting five non-null columns and exactly ten rows."""
    return CsvInput(spark, path).rows()


@expect_row_count(25)
@assert_non_null(["n_name"])
def nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nation lookup table."""
    return read_table(spark, data_dir, "nation")


@expect_row_count(10)
@assert_non_null(["o_custkey", "o_orderdate"])
def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders table."""
    return read_table(spark, data_dir, "orders")


@expect_row_count(lambda n_rows: n_rows > 0, "at least one")
@assert_non_null(["id", "email", "y"])
def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled applications."""
    return read_table(spark, data_dir, "applicants")


@validate_output(NonNull([]), RowCount.above(1_000_000))
def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw web events, allowing nulls in any column."""
    return read_table(spark, data_dir, "web_events")


def gated_click_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the click events and return all of them, even if validation fails."""
    with _create_gate_log(spark, output_dir):
        return clicks(spark, data_dir)


def click_gate_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run both click validation rules and return the rows appended to the results table."""
    with _create_gate_log(spark, output_dir) as gate_log:
        clicks(spark, data_dir)
    return gate_log.results().selectExpr(
        "rule", "position", "observed", "passed", "subject"
    )


def gate_many_loaders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run five loaders, each with its own rules, and return their combined alerts."""
    with _create_gate_log(spark, output_dir) as gate_log:
        clicks(spark, data_dir, table="events")
        for loader in (nation, orders, applicants, web_events):
            loader(spark, data_dir)
    return gate_log.alerts().selectExpr(
        "loader", "rule", "observed", "size(evidence) AS n_evidence", "subject", "body"
    )


def gated_source_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each source CSV has five non-null columns and exactly ten rows."""
    lines = read_table(spark, data_dir, "source_lines")
    load_result = load_validated_files(
        lines, DELIVERY_COLUMNS, DELIVERY_SIZE, _create_gate_log(spark, output_dir)
    )
    return load_result.verdicts


def gate_daily_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate clicks by load date and app to locate null user IDs."""
    events = read_table(spark, data_dir, "web_events")
    dated_events = events.selectExpr("*", "date(loaded_at) AS load_day")
    validator = GroupValidator(
        ["load_day", "app"], CLICKS_HAVE_USERS, RowCount.above(0), counted=IS_CLICK
    )
    checks = validator.verdicts(validator.counts(dated_events)).drop("n_alerts")
    results = checks.withColumnsRenamed(
        {"n_rows": "n_clicks", "n_null_rows": "n_null_user"}
    )
    return write_parquet(results, f"{output_dir or scratch_path(spark, 'gates')}/daily")


def gate_null_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count nulls per required column of ``credit_accounts``, and rows with any such null."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    with _create_gate_log(spark, output_dir):
        return nulls.validate_and_count_nulls(
            accounts, "credit_accounts", MANDATORY_ON_LOAD
        )


def gate_null_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return up to ten accounts with a null lender, score or grade, and the total failure count."""
    accounts = read_table(
        spark, data_dir, "credit_accounts", ["account_no", *MANDATORY_FOR_RATING]
    )
    with _create_gate_log(spark, output_dir):
        return nulls.validate_and_sample_nulls(
            accounts, "credit_accounts", MANDATORY_FOR_RATING
        )


def gated_reduce(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the ``credit_accounts`` row count and required columns before and after reduction."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    output_dir = output_dir or scratch_path(spark, "gated-credit")
    with _create_gate_log(spark, output_dir):
        _, checks = reduce_with_validation(
            accounts, "credit_accounts", f"{output_dir}/reduced", MANDATORY_IN_REDUCTION
        )
    return checks


def _create_gate_log(spark: SparkSession, output_dir: str | None) -> GateLog:
    return GateLog(spark, f"{output_dir or scratch_path(spark, 'gates')}/results")
