"""Drop-first dummy encoding of a training table, with float32 features and an int8 target."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from colsift.frames import resolve_columns, create_local_df
from colsift.functions.conversions import to_float32, whole_to_integer
from colsift.functions.sqltext import count_true, quoted
from colsift.modeling.levels import Levels, fit_levels
from colsift.sources.parquet import write_parquet

_MAX_NAME_LENGTH = 100


class DenseColumn(NamedTuple):
    """A dummy column ``name`` that is 1 where ``feature`` equals ``level`` (None for missing)."""

    name: str
    feature: str
    level: str | None


@dataclass(frozen=True)
class DummyMatrix:
    """A matrix of the numeric columns ``numbers`` followed by one indicator per slot in ``levels``.

    ``rows`` contains the passthrough columns, the target, the numeric columns, ``dummies`` (the
    names of the active indicators) and ``matrix``, a sparse vector with ``size``, ``indices`` and
    float ``values``. Missing numeric values are NaN in ``matrix``.
    """

    rows: DataFrame
    numbers: Sequence[str]
    levels: Levels

    @property
    def n_dummies(self) -> int:
        """The number of indicators."""
        return self.levels.n_slots

    def column_names(self) -> DataFrame:
        """Return the ``index`` and ``name`` of every matrix column."""
        spark = self.rows.sparkSession
        numeric_names = create_local_df(
            spark, enumerate(self.numbers), "index int, name string"
        )
        indicators = self.levels.table.filter("slot IS NOT NULL")
        return numeric_names.union(
            indicators.selectExpr(f"slot + {len(self.numbers)}", "name")
        )

    def dense_columns(self) -> list[DenseColumn]:
        """Return the indicators in matrix order, with portable, unique column names.

        Names are sanitized to ASCII letters, digits and underscores. Names that then collide,
        ignoring case, are each suffixed with their indicator's index.
        """
        indicators = self.levels.table.filter("slot IS NOT NULL")
        rows = sorted(
            indicators.select("slot", "name", "column_name", "level").collect()
        )
        sanitized = [
            re.sub(r"[^A-Za-z0-9]+", "_", row.name)[:_MAX_NAME_LENGTH] for row in rows
        ]
        counts = Counter(name.lower() for name in [*sanitized, *self.rows.columns])
        return [
            DenseColumn(
                name if counts[name.lower()] == 1 else f"{name}__{slot}", feature, level
            )
            for name, (slot, _, feature, level) in zip(sanitized, rows)
        ]

    def dense(self, max_width: int | None = None) -> DataFrame:
        """Return the rows with the sparse form expanded into float :meth:`dense_columns`."""
        if max_width is not None and self.n_dummies > max_width:
            raise ValueError(
                f"{self.n_dummies} indicators exceed {max_width}; use the sparse rows"
            )
        return self.rows.selectExpr("*", "matrix.indices AS _indices").selectExpr(
            "* EXCEPT (dummies, matrix, _indices)",
            *(
                f"float(array_contains(_indices, {index})) AS {quoted(column.name)}"
                for index, column in enumerate(
                    self.dense_columns(), start=len(self.numbers)
                )
            ),
        )

    def write_dense(self, path: str) -> DataFrame:
        """Write :meth:`dense` to ``path`` and return it; metadata goes to ``<path>.columns``."""
        metadata = (
            (position, *column) for position, column in enumerate(self.dense_columns())
        )
        schema = "position int, column_name string, feature string, level string"
        write_parquet(
            create_local_df(self.rows.sparkSession, metadata, schema), f"{path}.columns"
        )
        return write_parquet(self.dense(), path)


def dummy_matrix(
    df: DataFrame,
    target: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str] = (),
    *,
    carry: Sequence[str] = (),
    null_level: bool = False,
) -> DummyMatrix:
    """Dummy-encode ``categorical_cols``, dropping the first level of each column.

    Categorical columns may have any primitive type. Missing values set no indicator unless
    ``null_level`` is enabled. Target values that do not fit in 8 bits become null.

    Each categorical column requires one join and may have any cardinality. For hundreds of
    low-cardinality columns, use ``fit_feature_encoder`` with ``drop_first``.
    """
    resolve_columns(df, [target, *numeric_cols, *carry])
    levels = fit_levels(df, categorical_cols, null_level=null_level, drop_first=True)
    joined, entries = levels.look_up(df)
    names = ", ".join(
        f"if({entry}.slot IS NULL, NULL, {entry}.name)" for entry in entries
    )
    floats = [to_float32(quoted(name)) for name in numeric_cols]
    int8_target = whole_to_integer(f"try_cast({quoted(target)} AS double)", "tinyint")
    encoded = joined.selectExpr(
        *map(quoted, carry),
        f"{int8_target} AS {quoted(target)}",
        *(f"{value} AS {quoted(name)}" for name, value in zip(numeric_cols, floats)),
        f"array_compact(cast(array({names}) AS array<string>)) AS dummies",
        f"{_sparse_row_sql(floats, [f'{entry}.slot' for entry in entries], levels.n_slots)} AS matrix",
    )
    return DummyMatrix(encoded, tuple(numeric_cols), levels)


def _sparse_row_sql(floats: Sequence[str], slots: Sequence[str], n_slots: int) -> str:
    """Build SQL for a sparse row of ``floats`` followed by a 1 in each non-null slot."""
    indices = [
        *map(str, range(len(floats))),
        *(f"{slot} + {len(floats)}" for slot in slots),
    ]
    numeric_values = ", ".join(f"coalesce({value}, float('nan'))" for value in floats)
    n_active = count_true(f"{slot} IS NOT NULL" for slot in slots)
    return f"""named_struct(
        'size', {len(floats) + n_slots},
        'indices', array_compact(cast(array({", ".join(indices)}) AS array<int>)),
        'values', array({numeric_values}) || array_repeat(1F, {n_active}))"""
