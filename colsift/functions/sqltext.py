"""Identifier quoting and literal escaping for Spark SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime

# The dollar sign is escaped so that Spark does not expand ${...} inside a value.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})
# Longer addition chains are slow to analyse, and a thousand terms cause a stack overflow.
_MAX_SUM_TERMS = 16


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a Python scalar as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int)):
        return str(value)
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value}'"
    if isinstance(value, date):
        return f"DATE'{value}'"
    raise TypeError(f"no SQL constant for a value of type {type(value).__name__}")


def literal_list(values: Iterable[object]) -> str:
    """Format ``values`` as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def constant_array(values: Iterable[str | float | None], dtype: str) -> str:
    """Build a constant array from one JSON literal, as thousands of literals are slow to plan."""
    return f"from_json({literal(json.dumps(list(values)))}, 'array<{dtype}>')"


def is_in(expr: str, values: Iterable[object]) -> str:
    """Build an ``IN`` predicate that supports empty ``values``; null input returns null."""
    literals = literal_list(values)
    return (
        f"({expr} IN ({literals}))" if literals else f"if({expr} IS NULL, NULL, false)"
    )


def map_lookup(key: str, mapping: Mapping[object, object]) -> str:
    """Look up ``key`` in a small constant ``mapping``, returning null if it is absent."""
    entries = literal_list(part for entry in mapping.items() for part in entry)
    return f"try_element_at(map({entries}), {key})" if mapping else "NULL"


def count_true(conditions: Iterable[str]) -> str:
    """Count the ``conditions`` that are true for each row, treating null as false."""
    flags = [f"if({condition}, 1, 0)" for condition in conditions] or ["0"]
    if len(flags) <= _MAX_SUM_TERMS:
        return f"({' + '.join(flags)})"
    return f"size(array_remove(array({', '.join(flags)}), 0))"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build a sorted array of the names whose condition is true for each row."""
    exprs = (
        f"if({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    )
    return f"array_compact(cast(array({', '.join(exprs)}) AS array<string>))"
