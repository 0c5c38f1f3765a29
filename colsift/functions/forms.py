"""Null marker handling, type inference and parsing for raw CSV fields.

The entire field must match a pattern. Nothing is trimmed or rounded, so `` 7`` is text and ``1.0``
is a number but not an integer. Spark's casts are more lenient, so a regex check guards parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from colsift.functions.sqltext import is_in, literal

# Null markers that spreadsheets, databases and dataframe libraries write to CSV files.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
EMPTY_ONLY_MARKERS = ("",)

# Spark SQL type for each field kind, narrowest first.
KIND_TYPES = {
    "integer": "bigint",
    "number": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "text": "string",
}
NUMERIC_KINDS = ("integer", "number")

# Any integer with up to this many digits fits in a bigint.
_SAFE_DIGITS = 18

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS = {
    "integer": r"[+-]?[0-9]++",
    "number": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def nullify_markers(cell: str, null_markers: Sequence[str] = NULL_MARKERS) -> str:
    """Replace null markers with null, leaving other values unchanged."""
    return f"if({is_in(cell, null_markers)}, NULL, {cell})"


def parse_as_kind(
    cell: str, kind: str, null_markers: Sequence[str] = NULL_MARKERS
) -> str:
    """Parse ``cell`` as ``kind``, returning null for null markers and non-matching values."""
    if kind not in KIND_TYPES:
        raise ValueError(f"unknown kind {kind!r}; choose from {', '.join(KIND_TYPES)}")
    if kind == "text":
        return nullify_markers(cell, null_markers)
    is_parseable = _matches_kind_pattern(cell, kind)
    # Standard null markers never match a type pattern, so only check custom ones such as -999.
    if custom_markers := [
        marker for marker in null_markers if marker not in NULL_MARKERS
    ]:
        is_parseable += f" AND NOT {is_in(cell, custom_markers)}"
    return f"if({is_parseable}, try_cast({cell} AS {KIND_TYPES[kind]}), NULL)"


def infer_cell_kind(cell: str) -> str:
    """Infer the narrowest kind that fits ``cell``; null input returns null."""
    # Every non-text value starts with a character below ':', so most text skips the regex checks.
    return f"""CASE
        WHEN {cell} IS NULL THEN NULL
        WHEN {cell} >= ':' THEN 'text'
        WHEN {_matches_kind_pattern(cell, "integer")} THEN if(
            octet_length({cell}) <= {_SAFE_DIGITS} OR try_cast({cell} AS bigint) IS NOT NULL,
            'integer', 'number')
        WHEN {_matches_kind_pattern(cell, "number")} THEN 'number'
        WHEN {parse_as_kind(cell, "date")} IS NOT NULL THEN 'date'
        WHEN {parse_as_kind(cell, "timestamp")} IS NOT NULL THEN 'timestamp'
        ELSE 'text' END"""


def is_compatible_kind(cell_kind: str, kind: str) -> str:
    """Check whether a value of ``cell_kind`` can be parsed as ``kind`` without loss."""
    return f"({kind} IN ('text', {cell_kind}) OR {kind} = 'number' AND {cell_kind} = 'integer')"


def infer_group_kind(cell_kind: str) -> str:
    """Aggregate non-null ``cell_kind`` values to the narrowest common kind, defaulting to text."""
    cases = (
        f"WHEN bool_and({is_compatible_kind(cell_kind, literal(kind))}) THEN {literal(kind)}"
        for kind in _PATTERNS
    )
    return f"CASE {' '.join(cases)} ELSE 'text' END"


def _matches_kind_pattern(cell: str, kind: str) -> str:
    anchored_pattern = rf"\A{_PATTERNS[kind]}\z"
    return f"{cell} RLIKE {literal(anchored_pattern)}"
