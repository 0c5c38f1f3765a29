"""Exact column profiles. Null and NaN are missing; numbers compare by value and strings exactly."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from colsift.functions.conversions import INTEGER_BITS
from colsift.functions.sqltext import is_in
from colsift.operators.cells import CELL_LABEL, IS_PRESENT, SLOT_TYPES, Cells

RANGE_MEASURES = {
    "min_whole": "min(whole)",
    "max_whole": "max(whole)",
    "min_double": "min(real)",
    "max_double": "max(real)",
}
COUNT_MEASURES = {
    "n_distinct": f"count_if({IS_PRESENT})",
    "mode_count": f"coalesce(max(cnt) FILTER (WHERE {IS_PRESENT}), 0)",
}


def column_profile(
    df: DataFrame, columns: Iterable[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of statistics per column, or per ``by`` group and column.

    Each row has ``column_name``, ``dtype``, ``position``, ``n_rows``, ``n_present``, ``n_missing``,
    ``n_distinct``, ``mode_count`` and the min and max columns described in :func:`with_min_max`.
    """
    cells = Cells(df, columns, by=by)
    return with_min_max(
        cells.per_column(cells.counts(), **COUNT_MEASURES, **RANGE_MEASURES)
    )


def column_ranges(
    df: DataFrame, columns: Iterable[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`column_profile`, but skip distinct and mode counts to avoid shuffling values."""
    return with_min_max(Cells(df, columns, by=by).stats(**RANGE_MEASURES))


def with_min_max(stats_df: DataFrame) -> DataFrame:
    """Convert ``RANGE_MEASURES`` to min and max values, which are null for non-numeric columns.

    ``min_int`` and ``max_int`` are exact for integers, ``min_double`` and ``max_double`` for
    floating-point columns, and ``min_value`` and ``max_value`` give either as a double.
    """
    exprs = []
    for agg in ("min", "max"):
        int_expr = f"if({is_in('dtype', INTEGER_BITS)}, {agg}_whole, NULL)"
        exprs += [
            f"{int_expr} AS {agg}_int",
            f"nvl({agg}_double, double({int_expr})) AS {agg}_value",
        ]
    return stats_df.selectExpr("* EXCEPT (min_whole, max_whole)", *exprs)


def modal_values(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Return each column's mode with its count and share, breaking ties by the smallest value.

    The mode is in ``mode_double`` for floating-point columns and in ``mode_text`` otherwise.
    ``mode_share`` is a fraction of the non-missing cells.
    """
    cells = Cells(df, columns)
    modes_df = cells.per_column(
        cells.counts(),
        mode=f"min(struct(-cnt AS rarity, {', '.join(SLOT_TYPES)})) FILTER (WHERE {IS_PRESENT})",
    )
    return modes_df.selectExpr(
        "column_name", "dtype", "n_present", "mode.*"
    ).selectExpr(
        "column_name",
        f"if(real IS NULL, {CELL_LABEL}, NULL) AS mode_text",
        "real + 0.0D AS mode_double",
        "coalesce(-rarity, 0) AS mode_count",
        "try_divide(-rarity, n_present) AS mode_share",
    )
