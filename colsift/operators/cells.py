"""Unpivot a table into long format, one row per cell, for computing all column statistics.

One aggregate per statistic and column does not scale to 1,400 columns: distinct counts multiply
the rows and the generated code exceeds JVM limits. Instead, the columns are exploded into cells,
and a single small aggregate, grouped by column, handles any table width. Map-side aggregation
combines a column's frequent values before the shuffle, so a dominant value causes no skew.

A cell stores its value in one of three typed columns (slots), keeping comparisons exact and cheap:

``whole``  integers, booleans (0 or 1), dates (days) and timestamps (microseconds)
``real``   floats and doubles; NaN is treated as missing
``text``   strings, and decimals as exact strings

Columns of other types (arrays, maps, structs, binary) have no cells and are excluded by default.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame

from colsift.frames import (
    aggregate,
    estimated_bytes,
    is_columnar,
    resolve_columns,
    union_all,
)
from colsift.functions.conversions import FLOATING_TYPES, nan_to_null
from colsift.functions.sqltext import constant_array, is_in, quoted

SLOT_TYPES = {"whole": "bigint", "real": "double", "text": "string"}
IS_PRESENT = "(whole IS NOT NULL OR real IS NOT NULL OR text IS NOT NULL)"

# The widest scan that still gets vectorized reads in Spark and JIT compilation in the JVM.
COLUMNS_PER_SCAN = 100
# Smaller tables use one scan per slot, as planning more scans would take longer than the read.
_SMALL_TABLE_BYTES = 2 * 2**20

_OWN_NAMES = {"column_id", "column_name", "dtype", "position", "cnt", *SLOT_TYPES}
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Formats a cell as a string based on its column's ``dtype``. Matches :func:`value_label_sql`.
CELL_LABEL = f"""CASE dtype
    WHEN 'boolean' THEN string(boolean(whole))
    WHEN 'date' THEN string(date_from_unix_date(whole))
    WHEN 'timestamp' THEN string(timestamp_micros(whole))
    WHEN 'timestamp_ntz' THEN string({_EPOCH} + whole * {_MICROSECOND})
    ELSE coalesce(text, string(whole), string(real + 0.0D)) END"""


class _SlotMapping(NamedTuple):
    """The slot for a column type, and the SQL template that converts values to the slot's type."""

    slot: str
    template: str = "{}"


_ROUTES = {
    "bigint": _SlotMapping("whole"),
    **dict.fromkeys(
        ["boolean", "tinyint", "smallint", "int"], _SlotMapping("whole", "bigint({})")
    ),
    "date": _SlotMapping("whole", "bigint(unix_date({}))"),
    "timestamp": _SlotMapping("whole", "unix_micros({})"),
    "timestamp_ntz": _SlotMapping("whole", f"({{}} - {_EPOCH}) div {_MICROSECOND}"),
    "double": _SlotMapping("real"),
    "float": _SlotMapping("real", "double({})"),
    "string": _SlotMapping("text"),
    **dict.fromkeys(["decimal", "void"], _SlotMapping("text", "string({})")),
}
_NO_CELLS = _SlotMapping("text", "string(NULL)")


def value_label_sql(column: str, dtype: str) -> str:
    """Return SQL for a column's value as a canonical string, or null if it is missing."""
    quoted_column = quoted(column)
    if dtype in FLOATING_TYPES:
        # Adding zero normalizes -0.0 to 0.0.
        return f"string({nan_to_null(quoted_column)} + 0.0D)"
    return quoted_column if dtype == "string" else f"string({quoted_column})"


def is_countable_type(dtype: str) -> bool:
    """Return whether value counts are supported for this column type."""
    return _get_slot_mapping(dtype) is not _NO_CELLS


class Cells:
    """A long-format view of ``columns`` of ``df`` (all by default), optionally grouped by ``by``.

    Missing cells are dropped, which saves most of the work on a sparse table, and rows are counted
    separately. With ``keep_missing`` they are retained, and no extra scan is needed for the count.

    Columnar files are read in column batches, each column once; ``columns_per_scan`` overrides the
    batch size. Any other source is evaluated once per slot, so materialize expensive inputs first.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Iterable[str] | None = None,
        *,
        by: Sequence[str] = (),
        keep_missing: bool = False,
        columns_per_scan: int | None = None,
    ) -> None:
        self.df = df
        self.by = resolve_columns(df, by)
        if conflicts := sorted(_OWN_NAMES.intersection(map(str.lower, self.by))):
            raise ValueError(
                f"rename the grouping columns {', '.join(conflicts)} first"
            )
        self._keep_missing = keep_missing
        self._keys = [quoted(name) for name in self.by]
        self._dtypes = dict(df.dtypes)
        if columns is None:
            columns = [name for name, dtype in df.dtypes if is_countable_type(dtype)]
        value_columns = [
            name for name in resolve_columns(df, columns) if name not in self.by
        ]
        # A column's id is its index in this list. Sorting keeps columns of one slot adjacent.
        self._names = sorted(value_columns, key=self._route_of)
        self._scan_width = columns_per_scan or _scan_width(df)

    def rows(self) -> DataFrame:
        """Return one row per cell: the ``by`` columns, ``column_id``, the slots and a ``cnt`` of 1.

        With ``keep_missing``, an ungrouped table also gets one missing cell per column with a
        ``cnt`` of 0, so that every column appears even if the table is empty.
        """
        return union_all(
            self._in_slots(cells, slot)
            for slot, cells in self._by_slot(self._keep_missing)
        )

    def counts(self) -> DataFrame:
        """Like :meth:`rows`, but with one row per distinct value and its count in ``cnt``."""
        keys = [*self.by, "column_id", "_value"]
        return union_all(
            self._in_slots(aggregate(cells, keys, cnt="sum(cnt)"), slot)
            for slot, cells in self._by_slot(self._keep_missing)
        )

    def per_column(self, cells: DataFrame, /, **measures: str) -> DataFrame:
        """Aggregate :meth:`rows` or :meth:`counts` to one :meth:`named` row per group and column.

        Each row has ``n_rows``, ``n_present`` and ``n_missing`` in addition to ``measures``. A
        column with no values still gets a row, with its measures computed over missing cells only.
        """
        if self._keep_missing:
            return self.named(self._measured(cells, "sum(cnt)", measures))
        row_counts_df = aggregate(self.df, self.by, _size="count(1)").selectExpr(
            *self._keys,
            f"posexplode(array_repeat(_size, {len(self._names)})) AS (column_id, _n_rows)",
        )
        padded_df = cells.unionByName(row_counts_df, allowMissingColumns=True)
        return self.named(self._measured(padded_df, "max(_n_rows)", measures))

    def stats(self, **measures: str) -> DataFrame:
        """Compute :meth:`per_column` directly from the cells, shuffling only partial aggregates."""
        # Aggregate each slot before the union, so cells are consumed in the same generated loop
        # that produces them.
        return self.named(
            union_all(
                self._measured(self._in_slots(cells, slot), "sum(cnt)", measures)
                for slot, cells in self._by_slot(keep_missing=True)
            )
        )

    def named(self, rows: DataFrame) -> DataFrame:
        """Replace ``column_id`` with ``column_name``, ``dtype`` and the 1-based ``position``."""
        positions = {
            name: position for position, name in enumerate(self._dtypes, start=1)
        }
        return rows.selectExpr(
            # Make the column non-nullable. Otherwise a join on it would push a filter into one
            # side's scan and prevent Spark from reusing the shuffle that both sides share.
            f"coalesce({constant_array(self._names, 'string')}[column_id], '') AS column_name",
            f"{constant_array(map(self._dtypes.get, self._names), 'string')}[column_id] AS dtype",
            f"{constant_array(map(positions.get, self._names), 'int')}[column_id] AS position",
            "* EXCEPT (column_id)",
        )

    def column_ids(self) -> DataFrame:
        """Return one row per ``column_id`` without scanning the table."""
        ids_df = self.df.sparkSession.range(len(self._names), numPartitions=1)
        return ids_df.selectExpr("int(id) AS column_id")

    def is_one_of(self, columns: Iterable[str]) -> str:
        """Return a SQL predicate that matches cells belonging to any of ``columns``."""
        selected = set(columns)
        return is_in(
            "column_id", (i for i, name in enumerate(self._names) if name in selected)
        )

    def _route_of(self, name: str) -> _SlotMapping:
        return _get_slot_mapping(self._dtypes[name])

    def _by_slot(self, keep_missing: bool) -> Iterator[tuple[str, DataFrame]]:
        """Yield each slot and its cells: the ``by`` columns, ``column_id``, ``_value``, ``cnt``."""
        slot_groups = groupby(self._names, lambda name: self._route_of(name).slot)
        columns_by_slot = {slot: list(names) for slot, names in slot_groups} or {
            "text": []
        }
        first_id = 0
        for slot, names in columns_by_slot.items():
            dfs = []
            if keep_missing and not self.by and not self.df.isStreaming:
                dfs.append(self._padding(slot, first_id, len(names)))
            for batch in self._scans(names):
                dfs.append(self._packed(slot, first_id, batch))
                first_id += len(batch)
            exploded_df = union_all(dfs).selectExpr(
                "*", "posexplode(_cells) AS (_offset, _cell)"
            )
            value_expr = nan_to_null("_cell") if slot == "real" else "_cell"
            cells = exploded_df.selectExpr(
                *self._keys,
                "_first_id + _offset AS column_id",
                f"{value_expr} AS _value",
                "cnt",
            )
            yield slot, cells if keep_missing else cells.filter("_value IS NOT NULL")

    def _scans(self, names: Sequence[str]) -> list[Sequence[str]]:
        """Split the columns of one slot into batches, one per scan."""
        batches, remaining_width = [[]], self._scan_width
        for name in names:
            # A column that needs a conversion generates about twice as much code.
            cost = 1 if self._route_of(name).template == "{}" else 2
            if cost > remaining_width and batches[-1]:
                batches.append([])
                remaining_width = self._scan_width
            batches[-1].append(name)
            remaining_width -= cost
        return batches

    def _packed(self, slot: str, first_id: int, names: Sequence[str]) -> DataFrame:
        values = ", ".join(
            self._route_of(name).template.format(quoted(name)) for name in names
        )
        return self.df.selectExpr(
            *self._keys,
            f"{first_id} AS _first_id",
            f"cast(array({values}) AS array<{SLOT_TYPES[slot]}>) AS _cells",
            "1L AS cnt",
        )

    def _padding(self, slot: str, first_id: int, n_columns: int) -> DataFrame:
        null_array = f"array_repeat({SLOT_TYPES[slot]}(NULL), {n_columns})"
        return self.df.sparkSession.sql(
            f"SELECT {first_id} AS _first_id, {null_array} AS _cells, 0L AS cnt"
        )

    def _in_slots(self, cells: DataFrame, filled: str) -> DataFrame:
        slot_exprs = (
            f"{'_value' if slot == filled else f'{dtype}(NULL)'} AS {slot}"
            for slot, dtype in SLOT_TYPES.items()
        )
        return cells.selectExpr(*self._keys, "column_id", *slot_exprs, "cnt")

    def _measured(
        self, cells: DataFrame, n_rows: str, measures: Mapping[str, str]
    ) -> DataFrame:
        n_present = f"sum(if({IS_PRESENT}, cnt, 0))"
        return aggregate(
            cells,
            [*self.by, "column_id"],
            n_rows=n_rows,
            n_present=n_present,
            n_missing=f"{n_rows} - {n_present}",
            **measures,
        )


def _scan_width(df: DataFrame) -> float:
    is_wide = len(df.columns) > COLUMNS_PER_SCAN // 2
    should_batch = (
        is_wide and is_columnar(df) and estimated_bytes(df) >= _SMALL_TABLE_BYTES
    )
    return COLUMNS_PER_SCAN if should_batch else inf


def _get_slot_mapping(dtype: str) -> _SlotMapping:
    return _ROUTES.get(dtype.partition("(")[0], _NO_CELLS)
