"""Configuration for a size reduction."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

from colsift.operators.categories import MAX_DISTINCT_SHARE, MIN_COUNT, TOP_K
from colsift.operators.steps import DROP_MISSING_SHARE, DROP_MODE_SHARE


@dataclass(frozen=True)
class ReductionRules:
    """Thresholds and flags that control how each column is reduced. All bounds are inclusive.

    Attributes:
        drop_missing_share: Drop columns with this share of missing values; None or 0 disables.
        drop_mode_share: Drop columns whose mode reaches this share; None or 0 disables.
        mode_rule: Compute the mode share over the non-missing values of every column
            (``any_column``), or over all rows of string columns only (``text_only``).
        booleans: Cast boolean strings case-insensitively (``any_case``), only for the standard
            spellings (``exact``), or not at all (``off``).
        max_distinct_share: Maximum ratio of distinct values to rows for a categorical column.
        null_is_distinct: Count null as an additional distinct value in that ratio.
        max_categories: Maximum cardinality for a string column to be treated as categorical.
        top_k: Number of most frequent values to keep in a categorical column.
        min_count: Minimum count for a top value. All other values and nulls become ``OTHER``.
        promote_whole_floats: Store floating-point columns of whole numbers as integers.
        lossless_floats: Downcast a double column only if no value changes.
        protected: Columns that are never dropped, such as a rare label.
    """

    drop_missing_share: float | None = DROP_MISSING_SHARE
    drop_mode_share: float | None = DROP_MODE_SHARE
    mode_rule: Literal["any_column", "text_only"] = "any_column"
    booleans: Literal["any_case", "exact", "off"] = "any_case"
    max_distinct_share: float = MAX_DISTINCT_SHARE
    null_is_distinct: bool = False
    max_categories: int | None = None
    top_k: int = TOP_K
    min_count: int = MIN_COUNT
    promote_whole_floats: bool = False
    lossless_floats: bool = False
    protected: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for name in ("drop_missing_share", "drop_mode_share", "max_distinct_share"):
            if not 0 <= (getattr(self, name) or 0) <= 1:
                raise ValueError(f"{name} must lie between 0 and 1")
        if self.top_k < 1:
            raise ValueError("top_k must be at least 1")
        if self.mode_rule not in ("any_column", "text_only"):
            raise ValueError(f"unknown mode_rule {self.mode_rule!r}")
        if self.booleans not in ("any_case", "exact", "off"):
            raise ValueError(f"unknown setting {self.booleans!r} for booleans")

    @property
    def drops_constant_numbers(self) -> bool:
        """Whether value counts are also needed for non-string columns."""
        return bool(self.drop_mode_share) and self.mode_rule == "any_column"

    def without_drops(self) -> ReductionRules:
        """Return a copy with both drop rules disabled."""
        return replace(self, drop_missing_share=None, drop_mode_share=None)


DEFAULT_RULES = ReductionRules()
# Retained numeric columns are stored without loss of precision.
LOSSLESS_RULES = ReductionRules(promote_whole_floats=True, lossless_floats=True)
# Keep all columns and leave strings as strings, for consumers that depend on those columns.
NARROWING_RULES = ReductionRules(booleans="off").without_drops()
