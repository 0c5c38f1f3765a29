"""Compute row positions in a global order without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from colsift.frames import aggregate
from colsift.functions.sqltext import literal_list, quoted
from colsift.sources.parquet import materialized

_HISTOGRAM_BITS = 10
_SURPLUS_ROWS = 5_000_000


def number_rows(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``df`` with a 0-based row number ``rank`` in the given order, and the row count.

    Range partitions are sorted and numbered in parallel, then materialized so that a retried task
    cannot see different partition boundaries. Only each partition's size and first id are collected.
    """
    sort_columns = [quoted(name) for name in order_by]
    sorted_df = materialized(
        df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        ),
        "ranges",
    )
    stats = aggregate(
        sorted_df, ["_range"], size="count(1)", first_id="min(_id)"
    ).collect()
    offsets = [0] * (1 + max((row["_range"] for row in stats), default=0))
    n_rows = 0
    for partition_id, size, first_id in sorted(stats):
        offsets[partition_id] = n_rows - first_id
        n_rows += size
    rank_expr = f"_id + array({literal_list(offsets)})[_range] AS rank"
    return sorted_df.selectExpr("* EXCEPT (_range, _id)", rank_expr), n_rows


def range_index(key: str, bounds: Sequence[object]) -> str:
    """Return SQL that counts the ascending ``bounds`` at or below ``key`` using binary search."""
    if not bounds:
        return "0"
    steps = literal_list(2**bit for bit in reversed(range(len(bounds).bit_length())))
    probe_expr = f"try_element_at(array({literal_list(bounds)}), _below + _step)"
    advance_expr = f"if({probe_expr} <= {key}, _below + _step, _below)"
    return f"aggregate(array({steps}), 0, (_below, _step) -> {advance_expr})"


def find_head_end_positions(
    df: DataFrame, position_col: str, sizes: Sequence[int]
) -> dict[int, int | None]:
    """Map each N in ``sizes`` to the last position in the first N rows, or None if ``df`` is empty.

    ``position_col`` is a unique integer column that may have gaps.
    """
    positions_df = df.selectExpr(f"bigint({quoted(position_col)}) AS position")
    max_size = max(sizes)
    candidates_df = positions_df.filter(
        f"position <= {_find_position_upper_bound(positions_df, max_size)}"
    )
    head_df = aggregate(
        candidates_df.orderBy("position").limit(max_size),
        [],
        head="sort_array(collect_list(position))",
    )
    ends_df = head_df.selectExpr(
        *(f"get(head, least({size}, size(head)) - 1)" for size in sizes)
    )
    return dict(zip(sizes, ends_df.collect()[0]))


def _find_position_upper_bound(positions_df: DataFrame, n_rows: int) -> int:
    """Find a cutoff position covering the first ``n_rows`` rows and at most ``_SURPLUS_ROWS`` more.

    Without this cutoff, every task of an ordered limit would send its top rows to a single task.
    Each pass narrows the search to one histogram bin, so seven passes suffice for 64-bit positions.
    """
    low, high = -(2**63), 2**63 - 1
    while True:
        shift = max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
        binned_df = positions_df.filter(
            f"position >= {low} AND position <= {high}"
        ).selectExpr("position", f"shiftright(position, {shift}) AS bin")
        histogram_df = aggregate(
            binned_df,
            ["bin"],
            low="min(position)",
            high="max(position)",
            size="count(1)",
        )
        for _, low, high, size in sorted(histogram_df.collect()):
            if size >= n_rows:
                break
            n_rows -= size
        else:
            return high
        if size <= n_rows + _SURPLUS_ROWS:
            return high
