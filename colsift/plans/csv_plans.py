"""Infer the column types of a raw CSV and derive its reduction plan.

The first scan sketches every field, without shuffling values, to determine kinds, missing counts
and ranges. The second computes value counts only for fields that may be boolean, categorical or
near-constant. Keys, timestamps, amounts and free text are never shuffled or materialized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import inf

from pyspark.sql import DataFrame, Row, SparkSession

from colsift.actions import run_concurrently
from colsift.frames import aggregate, resolve_columns, create_local_df, select_columns
from colsift.functions import forms
from colsift.functions.forms import EMPTY_ONLY_MARKERS, KIND_TYPES, NULL_MARKERS
from colsift.functions.sqltext import is_in
from colsift.operators.cells import SLOT_TYPES, Cells
from colsift.operators.field_sketch import FieldSketch, sketch_fields
from colsift.operators.fields import MAX_TRACKED_VALUES, unpivot_fields, type_hints
from colsift.plans.derive import (
    profile_aggregates,
    outcome_sql,
    with_retained_categories,
)
from colsift.plans.plan import ReductionPlan
from colsift.plans.rules import ReductionRules
from colsift.sources.csv import CsvInput
from colsift.sources.parquet import materialized

# Number of distinct boolean strings: every casing of true and false, plus 1 and 0.
_BOOLEAN_TEXTS = 50
_FACTS_SCHEMA = """column_name string, position int, dtype string, head_share double,
    n_rows bigint, n_present bigint, n_missing bigint, n_marks bigint,
    min_whole bigint, max_whole bigint, min_double double, max_double double,
    all_whole boolean, all_float32 boolean"""
# Default statistics for fields whose value counts were skipped.
_UNCOUNTED = {"n_distinct": 0, "mode_count": 0, "all_boolean": False}


@dataclass(frozen=True)
class CsvVariant:
    """Type inference and reduction settings for a CSV.

    Attributes:
        rules: Reduction thresholds and options.
        marks: Null markers, the strings treated as missing values.
        head_rows: Number of leading rows used to infer kinds, or None for all rows. Later
            values that cannot be parsed as the inferred kind become null.
        misfits_are_missing: Whether unparseable values count towards the missing-share threshold.
        categories_from_head: Whether to compute the distinct share from the leading rows only.
    """

    rules: ReductionRules
    marks: tuple[str, ...] = NULL_MARKERS
    head_rows: int | None = None
    misfits_are_missing: bool = True
    categories_from_head: bool = False

    def with_rules(self, **overrides: object) -> CsvVariant:
        """Return a copy of this variant with the given :class:`ReductionRules` overrides."""
        return replace(self, rules=replace(self.rules, **overrides))


# Infers types from all rows, so parsing loses no values.
ONE_SHOT = CsvVariant(ReductionRules(booleans="exact"))
# Infers types and category candidates from the leading rows; never drops numbers as constant.
TWO_PASS = CsvVariant(
    ReductionRules(
        mode_rule="text_only", booleans="exact", max_categories=MAX_TRACKED_VALUES
    ),
    head_rows=25_000,
    misfits_are_missing=False,
    categories_from_head=True,
)
# Infers types from the leading rows; only empty fields are missing, so NA is a regular value.
TOLERANT = CsvVariant(
    ReductionRules(null_is_distinct=True), marks=EMPTY_ONLY_MARKERS, head_rows=10_000
)

VARIANTS = {"two_pass": TWO_PASS, "one_shot": ONE_SHOT, "tolerant": TOLERANT}


def derive_csv_plan(
    source: CsvInput,
    variant: CsvVariant = ONE_SHOT,
    sketches: dict[str, FieldSketch] | None = None,
) -> ReductionPlan:
    """Infer types, profile ``source`` and return a plan that applies to its raw rows.

    Pass precomputed ``sketches``, built with the variant's null markers, to skip the first scan.
    """
    return derive_csv_plans(source, [variant], sketches)[0]


def derive_csv_plans(
    source: CsvInput,
    variants: Sequence[CsvVariant],
    sketches: dict[str, FieldSketch] | None = None,
) -> list[ReductionPlan]:
    """Derive one plan per variant using shared scans; see :func:`derive_csv_plan`."""
    raw_df = source.rows()
    resolve_columns(
        raw_df, (name for variant in variants for name in variant.rules.protected)
    )
    null_markers = sorted({marker for variant in variants for marker in variant.marks})
    # Read the leading rows in single-task jobs that run concurrently with the full scan.
    sketches, *head_hints = run_concurrently(
        source.spark,
        sketches.copy if sketches else partial(sketch_fields, raw_df, null_markers),
        *(partial(_infer_head_type_hints, source, variant) for variant in variants),
    )
    variant_types = [
        _VariantTypes(variant, sketches, hints)
        for variant, hints in zip(variants, head_hints)
    ]
    columns_to_count = [
        name for name in sketches if any(t.needs_counts(name) for t in variant_types)
    ]
    cells = unpivot_fields(
        select_columns(raw_df, columns_to_count).filter(str(bool(columns_to_count)))
    )
    counts = materialized(cells.counts(), "field-counts")
    return run_concurrently(
        source.spark, *(partial(_build_plan, t, cells, counts) for t in variant_types)
    )


def _infer_head_type_hints(source: CsvInput, variant: CsvVariant) -> dict[str, Row]:
    if variant.head_rows is None:
        return {}
    hints = type_hints(source.head(variant.head_rows), variant.marks)
    return {row.column_name: row for row in hints.collect()}


class _VariantTypes:
    """One variant's inferred field types and sketch statistics, before values are counted."""

    def __init__(
        self,
        variant: CsvVariant,
        sketches: Mapping[str, FieldSketch],
        head: Mapping[str, Row],
    ) -> None:
        self.variant = variant
        self.n_rows = max((sketch.n_cells for sketch in sketches.values()), default=0)
        self._filled = {
            name: sketch.without(variant.marks) for name, sketch in sketches.items()
        }
        self.kinds = {name: sketch.kind() for name, sketch in self._filled.items()}
        self.kinds |= {name: hint.kind for name, hint in head.items()}
        head_hints = head.items() if variant.categories_from_head else ()
        self.head_shares = {
            name: hint.n_distinct / max(hint.n_sampled, 1) for name, hint in head_hints
        }

    def needs_counts(self, name: str) -> bool:
        """Return whether the field may be near-constant, boolean or categorical."""
        rules, kind = self.variant.rules, self.kinds[name]
        valid_sketch = self._filled[name].fitting(kind)
        check_mode = rules.drop_mode_share and (
            kind == "text" or rules.drops_constant_numbers
        )
        max_mode_share = valid_sketch.most_in_one_value() / max(valid_sketch.n_cells, 1)
        if check_mode and max_mode_share >= rules.drop_mode_share:
            return True
        max_distinct = rules.max_distinct_share * self.n_rows
        if name in self.head_shares:
            max_distinct = self.n_rows * (
                self.head_shares[name] <= rules.max_distinct_share
            )
        max_distinct = max(
            min(max_distinct, rules.max_categories or inf), _BOOLEAN_TEXTS
        )
        return kind == "text" and valid_sketch.fewest_values() <= max_distinct

    def facts(self, spark: SparkSession) -> DataFrame:
        """Return the statistics derived from the sketches, with one row per field."""
        rows = []
        for position, (name, kind) in enumerate(self.kinds.items(), start=1):
            non_null_sketch = self._filled[name]
            valid_sketch = non_null_sketch.fitting(kind)
            metadata = (name, position, KIND_TYPES[kind], self.head_shares.get(name))
            missing_counts = (
                self.n_rows - valid_sketch.n_cells,
                self.n_rows - non_null_sketch.n_cells,
            )
            numeric_stats = valid_sketch.number_facts().values()
            rows.append(
                (
                    *metadata,
                    self.n_rows,
                    valid_sketch.n_cells,
                    *missing_counts,
                    *numeric_stats,
                )
            )
        return create_local_df(spark, rows, _FACTS_SCHEMA)


def _build_plan(
    typing: _VariantTypes, cells: Cells, counts: DataFrame
) -> ReductionPlan:
    variant = typing.variant
    rules = typing.variant.rules
    kinds = typing.kinds
    agg_exprs = {
        name: sql
        for name, sql in profile_aggregates(rules).items()
        if name in _UNCOUNTED
    }
    typed_counts = _typed_counts(cells, counts, kinds, variant.marks)
    stats_df = cells.named(aggregate(typed_counts, ["column_id"], **agg_exprs)).drop(
        "dtype", "position"
    )
    profile_df = typing.facts(counts.sparkSession).join(stats_df, "column_name", "left")
    n_missing = "n_missing" if variant.misfits_are_missing else "n_marks"
    outcome_expr = outcome_sql(
        rules, n_missing, "head_share" if typing.head_shares else None
    )
    outcomes_df = profile_df.fillna(_UNCOUNTED).selectExpr(
        "column_name", "position", f"{outcome_expr} AS outcome"
    )
    is_text_field = cells.is_one_of(
        name for name, kind in kinds.items() if kind == "text"
    )
    text_counts = cells.named(
        counts.filter(f"{is_text_field} AND NOT {is_in('text', variant.marks)}")
    )
    columns = (
        replace(
            column,
            outcome=(
                kinds[column.name] if column.outcome == "unchanged" else column.outcome
            ),
            kind=kinds[column.name],
            marks=variant.marks,
        )
        for column in ReductionPlan.from_table(
            with_retained_categories(outcomes_df, text_counts, rules)
        )
    )
    return ReductionPlan(columns, typing.n_rows)


def _typed_counts(
    cells: Cells, counts: DataFrame, kinds: Mapping[str, str], marks: Sequence[str]
) -> DataFrame:
    """Regroup counts by parsed value: 1, 01 and +1 merge, and unparseable values become null."""

    def parse_sql(kind: str) -> str:
        is_of_kind = cells.is_one_of(name for name in kinds if kinds[name] == kind)
        return f"if({is_of_kind}, {forms.parse_as_kind('text', kind, marks)}, NULL)"

    # Each date or timestamp has a single string representation, which can serve as its value.
    parse_checks = (
        f"{parse_sql(kind)} IS NOT NULL" for kind in ("date", "timestamp", "text")
    )
    parsed_df = counts.selectExpr(
        "column_id",
        f"{parse_sql('integer')} AS whole",
        f"{parse_sql('number')} AS real",
        f"if({' OR '.join(parse_checks)}, text, NULL) AS text",
        "cnt",
    )
    is_numeric = cells.is_one_of(
        name for name in kinds if kinds[name] in forms.NUMERIC_KINDS
    )
    numeric_counts = aggregate(
        parsed_df.filter(is_numeric), ["column_id", *SLOT_TYPES], cnt="sum(cnt)"
    )
    return numeric_counts.unionByName(parsed_df.filter(f"NOT {is_numeric}"))
