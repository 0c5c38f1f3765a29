"""Paths and readers for the lender's tables, and explicit schemas for the streaming sources."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from colsift.frames import rewrite_columns
from colsift.functions.sqltext import quoted
from colsift.sources.lines import LINE_SCHEMA
from colsift.sources.parquet import read_parquet

STREAM_SCHEMAS = {
    "credit_arrivals": """
        arrival_no bigint, delivered_on date, account_no bigint, lender string, opened_on date,
        updated_at timestamp_ntz, term_months bigint, days_late bigint, inquiries bigint,
        util_pct bigint, score bigint, credit_limit bigint, paid_cents bigint, balance_cents bigint,
        policy_code bigint, closed_code bigint, rate_pct double, fee double, dependents double,
        debt_ratio double, recovery double, settlement double, secured boolean, autopay string,
        paperless string, co_signer string, grade string, purpose string, branch string,
        job_title string, promo_code string, currency string, statement_form string,
        review_state string, charge_off_flag bigint""",
    "new_applicants": """
        id bigint, income double, debt_ratio double, savings double, housing string, channel string,
        area string, term_months bigint, has_guarantor boolean""",
    "source_lines": LINE_SCHEMA,
    "web_events": """
        event_id bigint, user_id bigint, event_type string, event_ts timestamp_ntz, app string,
        page string, loaded_at timestamp_ntz""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to the Parquet file or directory of table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read table ``name``, optionally selecting only ``columns``."""
    return read_parquet(spark, table_path(data_dir, name), columns)


def cast_to_source_types(reduced_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Cast columns to their source types (double as float), however the data was narrowed."""
    casts = {
        name: f"cast({quoted(name)} AS {'float' if dtype == 'double' else dtype})"
        for name, dtype in source_df.dtypes
    }
    return rewrite_columns(reduced_df, casts)
