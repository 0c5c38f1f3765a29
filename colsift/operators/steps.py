"""Individual size reduction steps that can be run independently.

Each step profiles a table once and returns a :class:`Step`: a report with one row per inspected
column, and a function that applies the transformation. To run all steps from a single profile
and in a single projection, use :mod:`colsift.plans`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from colsift.frames import get_columns_by_type, rewrite_columns, select_columns
from colsift.functions import conversions as convert
from colsift.functions.sqltext import literal, quoted
from colsift.operators.cells import Cells
from colsift.operators.profile import column_profile, column_ranges
from colsift.sources.parquet import write_parquet

# A column is dropped when its share of missing values, or of its mode, reaches these thresholds.
DROP_MISSING_SHARE = 0.98
DROP_MODE_SHARE = 0.995


@dataclass(frozen=True)
class Step:
    """A lazy ``report`` and an ``apply`` function that evaluates it and transforms the table."""

    report: DataFrame
    apply: Callable[[], DataFrame]

    def run(self, output: str | None = None) -> DataFrame:
        """Write the transformed table to the ``output`` directory, if set; return the report."""
        if output:
            write_parquet(self.apply(), output)
        return self.report


def meets_share_threshold(
    numerator: str, denominator: str, threshold: float | None
) -> str:
    """Return SQL for ``numerator / denominator >= threshold``.

    The predicate is false if the denominator is zero or the threshold is disabled (None or 0).
    """
    if not threshold:
        return "false"
    return f"coalesce(try_divide({numerator}, {denominator}) >= {literal(threshold)}, false)"


def drop_mostly_missing(
    df: DataFrame, threshold: float | None = DROP_MISSING_SHARE
) -> Step:
    """Drop columns whose missing share is at least ``threshold``; None or 0 disables the rule."""
    report = (
        Cells(df)
        .stats()
        .selectExpr(
            "column_name",
            "n_missing",
            "n_missing / greatest(n_rows, 1) AS missing_share",
            f"{meets_share_threshold('n_missing', 'n_rows', threshold)} AS dropped",
        )
    )
    return Step(report, lambda: _drop_flagged_columns(df, report))


def drop_near_constant(
    df: DataFrame, threshold: float | None = DROP_MODE_SHARE
) -> Step:
    """Drop columns whose mode accounts for at least ``threshold`` of the non-missing values.

    None or 0 disables the rule. The report also includes the result of a more conservative rule
    that only checks string columns and divides the mode count by the total row count.
    """
    all_rows_condition = meets_share_threshold("mode_count", "n_rows", threshold)
    report = column_profile(df).selectExpr(
        "column_name",
        "n_present",
        "mode_count",
        f"{meets_share_threshold('mode_count', 'n_present', threshold)} AS dropped",
        f"dtype = 'string' AND {all_rows_condition} AS dropped_all_rows_rule",
    )
    return Step(report, lambda: _drop_flagged_columns(df, report))


def normalize_boolean_text(df: DataFrame, any_case: bool = True) -> Step:
    """Convert string columns that contain only true, false, 1 and 0 to boolean."""
    stats_df = Cells(df, get_columns_by_type(df, "string")).stats(
        n_offending=f"count_if(NOT {convert.is_boolean_text('text', any_case)})",
        n_true=f"count_if({convert.to_boolean('text')})",
        n_loose=f"count_if(NOT {convert.is_boolean_text('text', any_case=False)})",
    )
    report = stats_df.selectExpr(
        "column_name",
        "n_offending",
        "n_offending = 0 AS converted",
        "if(n_offending = 0, n_true, NULL) AS n_true",
        "if(n_offending = 0, n_present - n_true, NULL) AS n_false",
        "n_loose = 0 AS strict_spelling",
    )

    def apply() -> DataFrame:
        names = _collect_column_names(report.filter("converted"))
        return rewrite_columns(
            df, {name: convert.to_boolean(quoted(name)) for name in names}
        )

    return Step(report, apply)


def narrow_integers(df: DataFrame) -> Step:
    """Downcast each integer column to the smallest signed type that fits its range.

    Spark has no unsigned types, but the report lists the smallest one for systems that do.
    """
    report = column_ranges(
        df, get_columns_by_type(df, *convert.INTEGER_BITS)
    ).selectExpr(
        "column_name",
        "min_int AS min_value",
        "max_int AS max_value",
        f"{convert.smallest_integer_type('min_int', 'max_int')} AS signed_type",
        f"{convert.smallest_unsigned_type('min_int', 'max_int')} AS unsigned_type",
    )
    return Step(
        report, lambda: _cast_columns(df, report, "signed_type", convert.to_integer)
    )


def promote_whole_floats(df: DataFrame) -> Step:
    """Cast floating-point columns of whole numbers (often nullable integers) to integer types."""
    stats_df = Cells(df, get_columns_by_type(df, *convert.FLOATING_TYPES)).stats(
        n_not_whole=f"count_if(NOT {convert.is_whole_number('real')})",
        low="min(real)",
        high="max(real)",
    )
    is_promoted = "n_present > 0 AND n_not_whole = 0"
    report = stats_df.selectExpr(
        "column_name",
        "n_present",
        "n_not_whole",
        f"{is_promoted} AS promoted",
        f"if({is_promoted}, {convert.smallest_integer_type('low', 'high')}, dtype) AS stored_type",
    )
    return Step(
        report,
        lambda: _cast_columns(
            df, report.filter("promoted"), "stored_type", convert.whole_to_integer
        ),
    )


def narrow_floats(df: DataFrame) -> Step:
    """Downcast all doubles to 32-bit floats and report precision loss, overflow and underflow."""
    double_columns = get_columns_by_type(df, "double")
    narrowed = "double(float(real))"
    is_finite = f"abs({narrowed}) < double('inf')"
    stats_df = Cells(df, double_columns).stats(
        n_changed=f"count_if(NOT {convert.is_exact_float32('real')})",
        n_overflow=f"count_if(NOT {is_finite} AND {narrowed} != real)",
        n_underflow=f"count_if({narrowed} = 0 AND real != 0)",
        max_rel_error=(
            f"max(if({is_finite} AND {narrowed} != 0, abs({narrowed} - real) / abs(real), NULL))"
        ),
    )
    report = stats_df.selectExpr(
        "column_name",
        "n_present AS n_values",
        "n_changed",
        "n_overflow",
        "n_underflow",
        "max_rel_error",
        "n_changed = 0 AS lossless",
    )
    cast_exprs = {name: convert.to_float32(quoted(name)) for name in double_columns}
    return Step(report, lambda: rewrite_columns(df, cast_exprs))


def _collect_column_names(report: DataFrame) -> set[str]:
    return {row.column_name for row in report.select("column_name").collect()}


def _drop_flagged_columns(df: DataFrame, report: DataFrame) -> DataFrame:
    dropped = _collect_column_names(report.filter("dropped"))
    return select_columns(df, [name for name in df.columns if name not in dropped])


def _cast_columns(
    df: DataFrame,
    report: DataFrame,
    type_column: str,
    cast_fn: Callable[[str, str], str],
) -> DataFrame:
    types = report.select("column_name", type_column).collect()
    return rewrite_columns(
        df, {name: cast_fn(quoted(name), dtype) for name, dtype in types}
    )
