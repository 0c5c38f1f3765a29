"""SQL expressions that convert values to compact storage types without raising errors.

Expressions are kept as short as possible: a wide table evaluates a thousand of them per row, so
the size of the generated code determines performance.
"""

from __future__ import annotations

from collections.abc import Sequence

from colsift.functions.sqltext import is_in, literal, map_lookup

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
FLOATING_TYPES = ("float", "double")
DATETIME_TYPES = ("date", "timestamp", "timestamp_ntz")

# Strings accepted as booleans in case-sensitive matching.
BOOLEAN_STRINGS = {
    "True": True,
    "true": True,
    "1": True,
    "False": False,
    "false": False,
    "0": False,
}

# Catch-all category for rare and missing values.
OTHER = "OTHER"


def smallest_integer_type(min_value: str, max_value: str) -> str:
    """Return the name of the smallest signed type that fits both bounds, or bigint if null."""
    cases = (
        f"WHEN {_in_range(min_value, dtype)} AND {_in_range(max_value, dtype)} THEN '{dtype}'"
        for dtype in INTEGER_BITS
    )
    return f"CASE {' '.join(cases)} ELSE 'bigint' END"


def smallest_unsigned_type(min_value: str, max_value: str) -> str:
    """The name of the smallest unsigned type that holds both bounds; null if there is none."""
    cases = (
        f"WHEN {max_value} < {2 ** bits} THEN 'uint{bits}'"
        for bits in INTEGER_BITS.values()
    )
    return f"CASE WHEN {min_value} IS NULL OR {min_value} < 0 THEN NULL {' '.join(cases)} END"


def to_integer(value: str, integer_type: str) -> str:
    """Downcast an integer to ``integer_type``, returning null on overflow."""
    return f"try_cast({value} AS {integer_type})"


def is_whole_number(value: str) -> str:
    """Check whether a floating-point value is a whole number within the bigint range."""
    limit = literal(2.0**63)
    return f"({value} = rint({value}) AND {value} >= -{limit} AND {value} < {limit})"


def whole_to_integer(value: str, integer_type: str) -> str:
    """Cast a floating-point value to an integer, or null if it is fractional or out of range."""
    return f"if({is_whole_number(value)}, {to_integer(value, integer_type)}, NULL)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, since both represent a missing value."""
    return f"nanvl({value}, NULL)"


def finite_or_null(value: str) -> str:
    """Cast a number to double, returning null if it is NaN or infinite."""
    return f"if(abs(double({value})) < double('inf'), double({value}), NULL)"


def to_float32(value: str) -> str:
    """Cast to the nearest 32-bit float. Overflow becomes infinity and NaN becomes null."""
    return f"float({nan_to_null(value)})"


def is_exact_float32(value: str) -> str:
    """Check whether a double is exactly representable as a 32-bit float."""
    return f"(double(float({value})) = {value})"


def is_boolean_text(value: str, any_case: bool = True) -> str:
    """Check whether a string represents a boolean; null input returns null."""
    return is_in(f"lower({value})" if any_case else value, BOOLEAN_STRINGS)


def to_boolean(value: str) -> str:
    """Parse a boolean case-insensitively, or return null. A cast would also accept ``yes``."""
    lookup = {text.lower(): parsed for text, parsed in BOOLEAN_STRINGS.items()}
    return map_lookup(f"lower({value})", lookup)


def bucket_category(value: str, categories: Sequence[str]) -> str:
    """Keep values in ``categories`` and map all others, including null, to ``OTHER``."""
    return f"if({is_in(value, categories)}, {value}, {literal(OTHER)})"


def _in_range(value: str, integer_type: str) -> str:
    limit = 2 ** (INTEGER_BITS[integer_type] - 1)
    return f"({value} >= {-limit} AND {value} <= {limit - 1})"
