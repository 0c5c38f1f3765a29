"""Cheap estimates with known error bounds, for screening columns before an exact profile."""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsift.frames import aggregate, estimated_bytes, resolve_columns, select_columns
from colsift.functions.sqltext import quoted
from colsift.operators.cells import COLUMNS_PER_SCAN, SLOT_TYPES, Cells, value_label_sql

# HyperLogLog with 2^14 registers: 16 KiB per column and a standard error of 0.8%.
_REGISTER_BITS = 14
# At low cardinality the sketch stores individual hashes, so its count is exact in practice.
EXACT_UP_TO = 100
# More than five standard errors, so the relative error practically never exceeds this.
DISTINCT_TOLERANCE = 0.045

# Above this size, an extra scan is cheaper than shuffling the values of nearly unique columns.
SCREEN_ABOVE_BYTES = 4 * 2**30
# Thirty standard errors of the distinct count estimate.
_SCREEN_MARGIN = 1.25

TRACKED_VALUES = 10_000
# The frequent-items sketch overcounts by at most this many cells per ``tracked`` input cells.
_SKETCH_ERROR = 3.5
MODE_TOLERANCE = 0.02

# Sketches are merged in two stages, so that no task receives one from every input split.
_SPLITS_PER_MERGE = 1_000

_CELL_HASH = f"xxhash64({', '.join(SLOT_TYPES)})"


def approx_distinct(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Return each column's exact ``n_present`` and ``distinct_estimate``, shuffling no values."""
    # A task that builds more than 128 sketches at once falls back to sort-based aggregation.
    cells = Cells(df, columns, columns_per_scan=COLUMNS_PER_SCAN)
    estimates_df = aggregate(
        _partial_sketches(cells, f"hll_sketch_agg({_CELL_HASH}, {_REGISTER_BITS})"),
        ["column_id"],
        n_present="sum(cnt)",
        estimate="least(hll_sketch_estimate(hll_union_agg(sketch)), sum(cnt))",
    )
    all_columns_df = cells.column_ids().join(estimates_df, "column_id", "left")
    return cells.named(
        all_columns_df.selectExpr(
            "column_id",
            "nvl(n_present, 0) AS n_present",
            "nvl(estimate, 0) AS distinct_estimate",
        )
    )


def is_worth_screening(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough to justify :func:`find_low_cardinality_candidates`."""
    return estimated_bytes(df) > SCREEN_ABOVE_BYTES


def find_low_cardinality_candidates(
    df: DataFrame, columns: Iterable[str], max_distinct: float
) -> list[str]:
    """Return ``columns``, except those whose estimated cardinality far exceeds ``max_distinct``."""
    threshold = _SCREEN_MARGIN * (max_distinct + EXACT_UP_TO)
    estimates = approx_distinct(df, columns).collect()
    return [row.column_name for row in estimates if row.distinct_estimate <= threshold]


def find_near_constant_candidates(
    df: DataFrame, columns: Iterable[str], min_share: float
) -> list[str]:
    """Use a sketch to find ``columns`` whose mode may cover ``min_share`` of non-missing cells."""
    metrics = estimate_drop_metrics(
        select_columns(df, columns), MODE_TOLERANCE
    ).collect()
    threshold = min_share - MODE_TOLERANCE
    return [
        m.column_name
        for m in metrics
        if m.mode_share >= threshold * (1 - m.missing_share)
    ]


def heavy_hitters(
    df: DataFrame,
    columns: Iterable[str],
    one_in_n: int = 1_000,
    tracked: int = TRACKED_VALUES,
) -> DataFrame:
    """Return, as strings, the values in at least ``1 / one_in_n`` of a column's non-missing cells.

    A frequent-items sketch with ``tracked`` counters per column finds candidates, and a second
    scan counts only those. The values and ``cnt`` are therefore exact for any row order, while a
    column's long tail is never held in memory or shuffled.
    """
    if tracked < 2 * _SKETCH_ERROR * one_in_n:
        raise ValueError(f"track at least {ceil(2 * _SKETCH_ERROR * one_in_n)} values")
    dtypes = dict(df.dtypes)
    label_exprs = (
        f"{value_label_sql(n, dtypes[n])} AS {quoted(n)}"
        for n in resolve_columns(df, columns)
    )
    cells = Cells(df.selectExpr(*label_exprs))
    # With the error below half the threshold, at most 2 * one_in_n values can reach the threshold.
    # This also bounds the broadcast size.
    top_k_df = aggregate(
        _partial_sketches(cells, f"approx_top_k_accumulate(text, {tracked})"),
        ["column_id"],
        n_present="sum(cnt)",
        nominees=f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {2 * one_in_n})",
    )
    candidates_df = top_k_df.selectExpr(
        "column_id", "n_present", "explode(nominees.item) AS text"
    )
    counts_df = aggregate(
        cells.rows().join(F.broadcast(candidates_df), ["column_id", "text"]),
        ["column_id", "text", "n_present"],
        cnt="count(1)",
    )
    frequent_df = cells.named(counts_df.filter(f"cnt * {one_in_n} >= n_present"))
    return frequent_df.selectExpr("column_name", "text AS value", "n_present", "cnt")


def estimate_drop_metrics(
    df: DataFrame, tolerance: float = MODE_TOLERANCE
) -> DataFrame:
    """Return each column's ``missing_share`` and ``mode_share`` as fractions of all rows.

    Scans every row but shuffles no values. ``missing_share`` is exact. ``mode_share`` comes from a
    frequent-items sketch and is accurate to within ``tolerance`` for any input size and row order.
    """
    # The sketch may omit a value whose count is below twice the error bound.
    tracked = ceil(2 * _SKETCH_ERROR / tolerance)
    cells = Cells(df, columns_per_scan=COLUMNS_PER_SCAN)
    mode_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), 1)"
    estimates_df = aggregate(
        _partial_sketches(cells, f"approx_top_k_accumulate({_CELL_HASH}, {tracked})"),
        ["column_id"],
        n_present="sum(cnt)",
        mode_count=f"get({mode_expr}, 0).count",
    )
    n_rows = df.count()
    return cells.named(
        cells.column_ids().join(estimates_df, "column_id", "left")
    ).selectExpr(
        "column_name",
        f"bigint({n_rows}) AS n_rows",
        f"({n_rows} - nvl(n_present, 0)) / {max(n_rows, 1)} AS missing_share",
        f"least(nvl(mode_count, 0), n_present) / {max(n_rows, 1)} AS mode_share",
    )


def _partial_sketches(cells: Cells, sketch: str) -> DataFrame:
    """Compute the ``sketch`` aggregate and cell count per column and group of input splits."""
    split_group_expr = f"spark_partition_id() div {_SPLITS_PER_MERGE} AS stretch"
    cells_df = cells.rows().selectExpr("*", split_group_expr)
    return aggregate(cells_df, ["column_id", "stretch"], cnt="count(1)", sketch=sketch)
