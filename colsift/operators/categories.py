"""Counting, ranking and bucketing the values of text columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsift.frames import (
    aggregate,
    get_columns_by_type,
    resolve_columns,
    rewrite_columns,
)
from colsift.functions.conversions import bucket_category
from colsift.functions.sqltext import literal, quoted
from colsift.operators.cells import Cells
from colsift.operators.estimates import (
    is_worth_screening,
    find_low_cardinality_candidates,
)

# A text column is categorical if its distinct count is at most this fraction of the row count.
MAX_DISTINCT_SHARE = 0.01
# A categorical column retains its TOP_K most frequent values that occur at least MIN_COUNT times.
TOP_K = 500
MIN_COUNT = 50

_RANKING_SALTS = 256


def count_text_values(
    df: DataFrame, columns: Iterable[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``column_name``, ``value`` and ``cnt`` per non-null value of the text ``columns``."""
    cells = Cells(df, _resolve_text_columns(df, columns), by=by)
    counts = cells.named(cells.counts())
    return counts.selectExpr(*map(quoted, by), "column_name", "text AS value", "cnt")


def value_frequencies(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Return :func:`count_text_values` plus each value's ``share`` of its column's non-nulls."""
    counts = count_text_values(df, columns)
    # Broadcast one total per column; a window would put all of a column's values in one task.
    totals = F.broadcast(aggregate(counts, ["column_name"], n_present="sum(cnt)"))
    return counts.join(totals, "column_name").selectExpr(
        "column_name", "value", "cnt", "cnt / n_present AS share"
    )


def top_values(counts: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Return the ``top_k`` most frequent values per column, with their one-based ``position``.

    Ties go to the smaller value by code point, so the result does not depend on row order.
    """
    order_by = "ORDER BY cnt DESC, value"
    # Below this threshold, Spark's window group limit prunes each column's values before the shuffle.
    if top_k >= int(
        counts.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_window = (
            f"PARTITION BY column_name, pmod(hash(value), {_RANKING_SALTS}) {order_by}"
        )
        salted_ranks = counts.selectExpr(
            "*", f"row_number() OVER ({salted_window}) AS heat_position"
        )
        counts = salted_ranks.filter(f"heat_position <= {top_k}").drop("heat_position")
    position = f"row_number() OVER (PARTITION BY column_name {order_by}) AS position"
    return counts.selectExpr("*", position).filter(f"position <= {top_k}")


def retained_categories(
    counts: DataFrame, top_k: int = TOP_K, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the :func:`top_values` that are retained after bucketing.

    If no value in a column reaches ``min_count``, the most frequent is retained as ``fallback``.
    """
    retained = top_values(counts, top_k).filter(_is_retained_sql(top_k, min_count))
    return retained.selectExpr("*", f"cnt < {min_count} AS fallback")


def retained_category_lists(
    counts: DataFrame, top_k: int = TOP_K, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return a ``kept`` array of up to ``top_k`` values per column, most frequent first."""
    return aggregate(
        retained_categories(counts, top_k, min_count),
        ["column_name"],
        kept="sort_array(collect_list(struct(position, value))).value",
    )


def top_categories(
    df: DataFrame, columns: Iterable[str] | None = None, top_k: int = TOP_K
) -> DataFrame:
    """Return the :func:`top_values` of ``df`` with the cumulative share of all rows ``covered``."""
    top_df = _with_row_count(top_values(count_text_values(df, columns), top_k), df)
    running_total = "sum(cnt) OVER (PARTITION BY column_name ORDER BY position)"
    return top_df.selectExpr(
        "column_name",
        "position",
        "value",
        "cnt",
        f"{running_total} / n_rows AS covered",
    )


def is_low_cardinality(n_distinct: str, n_rows: str, max_share: float) -> str:
    """Build a SQL predicate for a non-zero distinct count of at most ``max_share`` of the rows."""
    return f"({n_distinct} > 0 AND {n_distinct} / greatest({n_rows}, 1) <= {literal(max_share)})"


def low_cardinality_columns(
    df: DataFrame, max_share: float = MAX_DISTINCT_SHARE
) -> DataFrame:
    """Report whether each text column is low-cardinality, with and without null as a value."""
    cells = Cells(df, get_columns_by_type(df, "string"))
    n_distinct_with_null = "(n_distinct + int(n_missing > 0))"
    return cells.per_column(cells.counts(), n_distinct="count(text)").selectExpr(
        "column_name",
        "n_distinct",
        "n_distinct / greatest(n_rows, 1) AS distinct_share",
        f"{is_low_cardinality('n_distinct', 'n_rows', max_share)} AS low_card",
        f"{is_low_cardinality(n_distinct_with_null, 'n_rows', max_share)} AS low_card_with_null",
    )


def kept_categories(
    df: DataFrame,
    max_share: float = MAX_DISTINCT_SHARE,
    top_k: int = TOP_K,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Return the :func:`retained_categories` of every low-cardinality text column."""
    columns = get_columns_by_type(df, "string")
    if is_worth_screening(df):
        columns = find_low_cardinality_candidates(df, columns, max_share * df.count())
    counts = count_text_values(df, columns)
    # Referencing ``cnt`` keeps the shuffle identical on both join sides, enabling exchange reuse.
    cardinalities = _with_row_count(
        aggregate(counts, ["column_name"], n_distinct="count_if(cnt > 0)"), df
    )
    low_cardinality_df = cardinalities.filter(
        is_low_cardinality("n_distinct", "n_rows", max_share)
    )
    # Safe to broadcast: ``low_cardinality_df`` has at most one row per column.
    retained = retained_categories(counts, top_k, min_count).join(
        F.broadcast(low_cardinality_df), "column_name"
    )
    return retained.selectExpr("column_name", "value", "cnt", "position", "fallback")


def bucket_rare_categories(
    df: DataFrame,
    columns: Iterable[str],
    top_k: int = TOP_K,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Replace rare and missing values in ``columns`` with ``OTHER``.

    All-null columns stay null. The retained values, at most ``top_k`` per column, are inlined as
    hash sets in a single projection, so the rows are neither joined nor shuffled.
    """
    category_lists = retained_category_lists(
        count_text_values(df, columns), top_k, min_count
    ).collect()
    return rewrite_columns(
        df,
        {
            name: bucket_category(quoted(name), retained)
            for name, retained in category_lists
        },
    )


def category_rule_sweep(
    df: DataFrame, top_ks: Sequence[int], min_counts: Sequence[int]
) -> DataFrame:
    """Count retained values and bucketed rows per text column and ``(top_k, min_count)`` pair.

    Value counts are computed once, and every pair is evaluated against the same ranking.
    """
    param_grid = ", ".join(
        f"struct({k}, {count})" for k, count in product(top_ks, min_counts)
    )
    candidates = top_values(count_text_values(df), max(top_ks)).selectExpr(
        "*", f"inline(array({param_grid})) AS (top_k, min_count)"
    )
    retained_stats = aggregate(
        candidates.filter(_is_retained_sql("top_k", "min_count")),
        ["column_name", "top_k", "min_count"],
        n_kept="int(count(1))",
        n_covered="sum(cnt)",
    )
    return _with_row_count(retained_stats, df).selectExpr(
        "* EXCEPT (n_covered, n_rows)",
        "n_rows - n_covered AS n_bucketed",
        "(n_rows - n_covered) / n_rows AS bucketed_share",
    )


def _is_retained_sql(top_k: int | str, min_count: int | str) -> str:
    return f"position <= {top_k} AND (cnt >= {min_count} OR position = 1)"


def _resolve_text_columns(df: DataFrame, columns: Iterable[str] | None) -> list[str]:
    text_cols = get_columns_by_type(df, "string")
    if columns is None:
        return text_cols
    selected_cols = resolve_columns(df, columns)
    if non_text_cols := sorted(set(selected_cols) - set(text_cols)):
        raise ValueError(f"not text columns: {', '.join(non_text_cols)}")
    return selected_cols


def _with_row_count(report: DataFrame, table: DataFrame) -> DataFrame:
    return report.withColumn("n_rows", table.selectExpr("count(1)").scalar())
