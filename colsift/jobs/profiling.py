"""Jobs that compute exact or approximate profiles of the typed tables.

``bureau_wide`` has 1,400 sparse columns of credit attributes, ``credit_accounts`` is an extract
with wider data types than it needs, and ``credit_arrivals`` holds its incremental daily batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colsift.functions.sqltext import literal
from colsift.jobs.tables import read_table
from colsift.operators import categories, estimates, profile
from colsift.operators.profile_store import ProfileStore
from colsift.plans.reports import drop_reasons_by_group
from colsift.sources.folders import scratch_path


def column_profile_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of all bureau columns."""
    return profile.column_profile(
        read_table(spark, data_dir, "bureau_wide")
    ).selectExpr(
        "column_name",
        "n_rows",
        "n_missing",
        "n_distinct",
        "mode_count",
        "min_value",
        "max_value",
    )


def modal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each bureau column and its share of the non-missing values."""
    return profile.modal_values(read_table(spark, data_dir, "bureau_wide"))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each value in the ``credit_accounts`` string columns."""
    return categories.value_frequencies(read_table(spark, data_dir, "credit_accounts"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 values per ``credit_accounts`` string column, with cumulative coverage."""
    return categories.top_categories(read_table(spark, data_dir, "credit_accounts"))


def low_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bureau string columns with low enough cardinality to be treated as categorical."""
    return categories.low_cardinality_columns(
        read_table(spark, data_dir, "bureau_wide")
    )


def profile_by_lender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile by lender to find columns that are empty or constant for only some lenders."""
    return drop_reasons_by_group(
        read_table(spark, data_dir, "credit_accounts"), ["lender"]
    )


def profile_merge_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each daily batch into the stored ``credit_accounts`` profile and return the result.

    The last batch is submitted twice to simulate a scheduler retry; the store skips the duplicate.
    """
    accounts = read_table(spark, data_dir, "credit_accounts")
    arrivals = read_table(
        spark, data_dir, "credit_arrivals", ["delivered_on", *accounts.columns]
    )
    store = ProfileStore(spark, output_dir or scratch_path(spark, "credit-profile"))
    store.merge(accounts, "initial extract")
    for day in store.merge_each(arrivals, "delivered_on")[-1:]:
        store.merge(
            arrivals.filter(f"delivered_on = {literal(day)}").drop("delivered_on"), day
        )
    return store.profile()


def approx_distinct_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each bureau column using sketches."""
    distinct_counts = estimates.approx_distinct(
        read_table(spark, data_dir, "bureau_wide")
    )
    return distinct_counts.selectExpr("column_name", "n_present", "distinct_estimate")


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, pages, apps and event types with a frequency of at least 0.1% in web events."""
    events = read_table(spark, data_dir, "web_events")
    heavy_hitters = estimates.heavy_hitters(
        events, ["user_id", "page", "app", "event_type"]
    )
    return heavy_hitters.withColumnRenamed("cnt", "cnt_estimate")


def approx_drop_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the missing rate and mode share of each bureau column to within 0.02."""
    return estimates.estimate_drop_metrics(read_table(spark, data_dir, "bureau_wide"))
