"""Jobs for parsing, type inference and profiling of raw CSV data.

``loan_file`` is one large CSV split into string columns, with its row order in ``row_no``.
``source_lines`` holds the unparsed lines of many small source CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colsift.jobs.tables import read_table
from colsift.operators import fields
from colsift.plans.csv_plans import TOLERANT, TWO_PASS
from colsift.sources.lines import parse_rows

DELIVERY_COLUMNS = ("c1", "c2", "c3", "c4", "c5")

DECLARED_LOAN_KINDS = {
    "issued_on": "date",
    "booked_at": "timestamp",
    "score": "integer",
    "open_lines": "integer",
    "years_employed": "integer",
    "income": "number",
    "debt_ratio": "number",
    "purpose": "text",
}


def csv_parse_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each source row into five string columns and a parse status (``shape``)."""
    return parse_rows(read_table(spark, data_dir, "source_lines"), DELIVERY_COLUMNS)


def csv_infer_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each loan field's type from all rows and report the value counts per type."""
    return fields.infer_kinds(_read_loan_fields(spark, data_dir)).report


def csv_read_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast eight loan fields to their declared types and list each row's unparseable fields."""
    loans = read_table(spark, data_dir, "loan_file")
    return fields.parse_fields(
        loans, DECLARED_LOAN_KINDS, keep=["row_no"], bad_fields="bad_fields"
    )


def csv_head_sample_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type hint for each loan field from the first 25,000 rows."""
    sample_df = fields.first_rows(
        read_table(spark, data_dir, "loan_file"), "row_no", TWO_PASS.head_rows
    )
    return fields.type_hints(sample_df).drop("kind")


def csv_late_type_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values lost by inferring loan field types from the first 10,000 or 25,000 rows."""
    loans = read_table(spark, data_dir, "loan_file")
    return fields.type_inference_losses(
        loans, "row_no", [TOLERANT.head_rows, TWO_PASS.head_rows]
    )


def missing_mark_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count occurrences of each missing-value marker per loan field.

    If ``output_dir`` is set, also write the loans there with the markers replaced by nulls.
    """
    return fields.nullify_missing_markers(read_table(spark, data_dir, "loan_file")).run(
        output_dir
    )


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, missing, distinct and mode counts and numeric range of each loan field."""
    return fields.field_profile(_read_loan_fields(spark, data_dir))


def capped_category_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category counts per loan field, or a flag if it exceeds 10,000 distinct values."""
    return fields.capped_category_counts(_read_loan_fields(spark, data_dir))


def _read_loan_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_file").drop("row_no")
