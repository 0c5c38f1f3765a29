"""Category level dictionaries of any cardinality, for ordinal and one-hot encoding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from colsift.frames import aggregate, resolve_columns, create_local_df, select_columns
from colsift.functions.sqltext import count_true, literal, map_lookup, quoted
from colsift.operators.cells import (
    CELL_LABEL,
    IS_PRESENT,
    SLOT_TYPES,
    Cells,
    value_label_sql,
)
from colsift.operators.estimates import heavy_hitters
from colsift.operators.ordering import number_rows

# Maximum number of levels to index on the driver; larger sets are indexed by range partition.
LOCAL_LEVELS = 10_000
# Broadcast threshold for a column's dictionary; larger dictionaries use a shuffle join.
BROADCAST_BYTES = 16 * 2**20

_LEVEL_ORDER = ["position", "is_missing", *SLOT_TYPES]
_RANKED_SCHEMA = "column_name string, level string, n_rows bigint, rank bigint"
_ENTRY_OVERHEAD_BYTES = 96


@dataclass(frozen=True)
class Levels:
    """Category levels fitted on the columns of a training table.

    Attributes:
        table: The dictionary, with one row per ``column_name`` and ``level`` (the value as a
            string, null for missing). Each row holds the training count ``n_rows``, the zero-based
            ``code`` within the column, the indicator's zero-based ``slot`` across all columns
            (null if dropped), and the indicator's ``name``.
        n_bytes: The measured dictionary size for each column, in encoding order.
        n_slots: The number of one-hot indicators.
    """

    table: DataFrame
    n_bytes: Mapping[str, int]
    n_slots: int

    def dictionary(self, column: str) -> DataFrame:
        """Return the ``code`` and ``value`` of each level of ``column``."""
        entries = self.table.filter(f"column_name = {literal(column)}")
        return entries.selectExpr("code", "level AS value")

    def codes(self, df: DataFrame, suffix: str = "_code") -> DataFrame:
        """Add an ordinal code for each fitted column; unseen values get null."""
        joined, entry_cols = self.look_up(df)
        codes = (
            f"{e}.code AS {quoted(name + suffix)}"
            for name, e in zip(self.n_bytes, entry_cols)
        )
        return joined.selectExpr("*", *codes).drop(*entry_cols)

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add ``hot`` (active slots, ascending) and ``n_unseen`` (the count of unseen values)."""
        joined, entry_cols = self.look_up(df)
        slots = ", ".join(f"{entry_col}.slot" for entry_col in entry_cols)
        return joined.selectExpr(
            "*",
            f"array_compact(cast(array({slots}) AS array<int>)) AS hot",
            f"{count_true(f'{entry_col} IS NULL' for entry_col in entry_cols)} AS n_unseen",
        ).drop(*entry_cols)

    def look_up(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return ``df`` with a (code, slot, name) struct per column, and the new column names."""
        dtypes = dict(df.dtypes)
        joined, entry_cols = df, []
        for index, column in enumerate(resolve_columns(df, self.n_bytes)):
            entry_col = f"_entry_{index}"
            key = _join_key(value_label_sql(column, dtypes[column]))
            lookup_df = self.table.filter(
                f"column_name = {literal(column)}"
            ).selectExpr(
                f"{_join_key('level')} AS _key",
                f"struct(code, slot, name) AS {entry_col}",
            )
            if self.n_bytes[column] <= BROADCAST_BYTES:
                joined = _left_join(joined, key, F.broadcast(lookup_df))
            else:
                joined = _salted_join(
                    joined, key, lookup_df, entry_col, _find_hot_keys(df, column)
                )
            entry_cols.append(entry_col)
        return joined, entry_cols


def fit_levels(
    df: DataFrame,
    columns: Iterable[str],
    *,
    null_level: bool = False,
    drop_first: bool = False,
) -> Levels:
    """Index the distinct values of ``columns`` in ascending order.

    Strings sort by code point, and false sorts before true. With ``null_level``, columns with
    missing values get a final level for them. With ``drop_first``, each column's smallest value
    gets no slot.
    """
    names = resolve_columns(df, columns)
    counts = level_counts(df, names, null_level)
    if (levels := collect_ordered_levels(counts, LOCAL_LEVELS)) is not None:
        numbered = (
            (row.column_name, row.level, row.n_rows, i) for i, row in enumerate(levels)
        )
        ranked = create_local_df(df.sparkSession, numbered, _RANKED_SCHEMA)
    else:
        ranked, _ = number_rows(counts, _LEVEL_ORDER)

    entry_bytes = "octet_length(column_name) + 2 * coalesce(octet_length(level), 0)"
    column_stats = aggregate(
        ranked,
        ["column_name"],
        first_rank="min(rank)",
        n_levels="count(1)",
        n_values="count(level)",
        n_bytes=f"sum({_ENTRY_OVERHEAD_BYTES} + {entry_bytes})",
    ).collect()
    n_bytes = dict.fromkeys(names, 0)
    first_ranks, slot_offsets, n_slots = {}, {}, 0
    for stats in sorted(column_stats, key=lambda row: row.first_rank):
        n_dropped = int(drop_first and stats.n_values > 0)
        n_bytes[stats.column_name] = stats.n_bytes
        first_ranks[stats.column_name] = stats.first_rank
        slot_offsets[stats.column_name] = n_slots - n_dropped
        n_slots += stats.n_levels - n_dropped

    code = f"int(rank - {map_lookup('column_name', first_ranks)})"
    is_dropped = f"{drop_first} AND code = 0 AND level IS NOT NULL"
    table = ranked.selectExpr(
        "column_name", "level", "n_rows", f"{code} AS code"
    ).selectExpr(
        "*",
        f"if({is_dropped}, NULL, int(code + {map_lookup('column_name', slot_offsets)})) AS slot",
        "concat(column_name, '_', coalesce(level, 'null')) AS name",
    )
    return Levels(table, n_bytes, n_slots)


def level_counts(df: DataFrame, columns: Sequence[str], null_level: bool) -> DataFrame:
    """Return ``column_name``, ``level``, ``n_rows`` and the sort keys for each level."""
    cells = Cells(select_columns(df, columns), keep_missing=null_level)
    return cells.named(cells.counts().filter("cnt > 0")).selectExpr(
        "column_name",
        f"{CELL_LABEL} AS level",
        "cnt AS n_rows",
        "position",
        f"NOT {IS_PRESENT} AS is_missing",
        *SLOT_TYPES,
    )


def collect_ordered_levels(
    counts: DataFrame, max_levels: int | None
) -> list[Row] | None:
    """Collect :func:`level_counts` rows in slot order, or return None if over ``max_levels``."""
    # Unlike an ordered limit, take() stops scanning partitions once the maximum is exceeded.
    levels = counts.collect() if max_levels is None else counts.take(max_levels + 1)
    if max_levels is not None and len(levels) > max_levels:
        return None
    return sorted(levels, key=itemgetter(*_LEVEL_ORDER))


def _join_key(label_sql: str) -> str:
    """Build SQL for a non-null join key: empty for missing, else the value prefixed with ``=``."""
    return f"coalesce(concat('=', {label_sql}), '')"


def _left_join(df: DataFrame, key: str, lookup_df: DataFrame) -> DataFrame:
    return df.join(lookup_df, F.expr(f"{key} = _key"), "left").drop("_key")


def _find_hot_keys(df: DataFrame, column: str) -> DataFrame:
    """Return join keys for missing values and up to 1,000 heavy hitters (0.1% of the column)."""
    frequent_keys = heavy_hitters(df, [column]).selectExpr(
        f"{_join_key('value')} AS _key"
    )
    return frequent_keys.union(df.sparkSession.sql("SELECT '' AS _key"))


def _salted_join(
    df: DataFrame, key: str, lookup_df: DataFrame, entry_col: str, hot_keys: DataFrame
) -> DataFrame:
    """Resolve hot keys with a broadcast join, then salt them to avoid skew in the shuffle join."""
    hot_lookup = hot_keys.join(lookup_df, "_key", "left")
    hot_lookup = hot_lookup.selectExpr(
        "_key", f"{entry_col} AS _hot_entry", "true AS _is_hot"
    )
    salted = _left_join(df, key, F.broadcast(hot_lookup)).selectExpr(
        "*", f"if(_is_hot, concat('#', spark_partition_id()), {key}) AS _salted_key"
    )
    return _left_join(salted, "_salted_key", lookup_df).selectExpr(
        f"* EXCEPT (_hot_entry, _is_hot, _salted_key, {entry_col})",
        f"coalesce(_hot_entry, {entry_col}) AS {entry_col}",
    )
