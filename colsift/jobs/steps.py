"""Jobs that run a single size reduction step or sweep its parameters.

Each step job returns a report. If ``output_dir`` is set, it also writes the transformed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colsift.jobs.tables import read_table
from colsift.operators import categories, steps
from colsift.plans import reports

BUCKETED_COLUMNS = ("lender", "purpose", "branch", "job_title", "promo_code")


def drop_mostly_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which bureau columns are dropped for having at least 98% missing values."""
    return steps.drop_mostly_missing(read_table(spark, data_dir, "bureau_wide")).run(
        output_dir
    )


def drop_near_constant(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which ``credit_accounts`` columns each rule drops for a mode share of 99.5% or more."""
    return steps.drop_near_constant(read_table(spark, data_dir, "credit_accounts")).run(
        output_dir
    )


def normalize_boolean_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which bureau string columns contain only boolean literals and are cast to boolean."""
    return steps.normalize_boolean_text(read_table(spark, data_dir, "bureau_wide")).run(
        output_dir
    )


def narrow_integer_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The smallest signed and unsigned type for each integer column of the extract."""
    return steps.narrow_integers(read_table(spark, data_dir, "credit_accounts")).run(
        output_dir
    )


def promote_whole_floats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which bureau double columns are integer-valued, and their target integer types."""
    return steps.promote_whole_floats(read_table(spark, data_dir, "bureau_wide")).run(
        output_dir
    )


def narrow_floats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the precision and range lost by downcasting ``credit_accounts`` doubles to float32."""
    return steps.narrow_floats(read_table(spark, data_dir, "credit_accounts")).run(
        output_dir
    )


def kept_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values retained after bucketing low-cardinality ``credit_accounts`` string columns."""
    return categories.kept_categories(read_table(spark, data_dir, "credit_accounts"))


def bucket_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace rare and missing values in five ``credit_accounts`` string columns with ``OTHER``."""
    accounts = read_table(
        spark, data_dir, "credit_accounts", ["account_no", *BUCKETED_COLUMNS]
    )
    return categories.bucket_rare_categories(accounts, BUCKETED_COLUMNS)


def drop_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bureau columns dropped under each of twenty threshold combinations."""
    return reports.drop_threshold_sweep(
        read_table(spark, data_dir, "bureau_wide"),
        missing_permilles=[500, 900, 950, 980, 995],
        constant_permilles=[900, 990, 995, 1000],
    )


def category_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained categories and bucketed rows in ``credit_accounts`` under nine settings."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    return categories.category_rule_sweep(
        accounts, top_ks=[10, 100, 500], min_counts=[1, 50, 200]
    )
