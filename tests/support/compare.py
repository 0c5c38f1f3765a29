"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

from __future__ import annotations

import math

import pyarrow as pa


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, column types and rows."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, exp_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            row, exp_row
        ), f"{actual.column_names}: {row!r} instead of {exp_row!r}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"{dtype.value_type}[]" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def get_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, (float, list))])

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=get_sort_key
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
