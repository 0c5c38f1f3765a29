"""Compare the results of CSV reduction variants on the same input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import combinations, compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsift.frames import aggregate, create_local_df, select_columns
from colsift.functions.conversions import OTHER
from colsift.functions.forms import NUMERIC_KINDS, parse_as_kind
from colsift.functions.sqltext import is_in, literal, quoted
from colsift.operators.fields import unpivot_fields
from colsift.plans.csv_plans import VARIANTS, CsvVariant, derive_csv_plans
from colsift.plans.plan import ColumnPlan
from colsift.sources.csv import CsvInput
from colsift.sources.parquet import materialized

# The column plans for a single field, one per variant.
type Field = Sequence[ColumnPlan]


def compare_variants(
    source: CsvInput, variants: Mapping[str, CsvVariant] = VARIANTS
) -> DataFrame:
    """Return the CSV fields and cells whose results differ between reduction ``variants``.

    Rows with ``scope = 'column'`` describe a field whose outcomes or stored values differ;
    ``n_cells`` counts its conflicting cells. Rows with ``scope = 'cell'`` describe one
    ``source_text`` of such a field, with each variant's stored value and the number of
    occurrences. Variants that drop a field are excluded from its cell comparison.

    Instead of writing and joining the outputs, this evaluates all plans on the distinct raw values
    of the fields that they convert differently.
    """
    fields = list(zip(*derive_csv_plans(source, list(variants.values()))))
    outcome_columns = [quoted(f"{variant}_outcome") for variant in variants]
    outcomes_df = create_local_df(
        source.spark,
        ([field[0].name, *(plan.outcome for plan in field)] for field in fields),
        ", ".join(f"{name} string" for name in ["column_name", *outcome_columns]),
    )
    conflicting_fields = [field for field in fields if _has_variant_conflict(field)]
    conflicts_df = materialized(
        _find_conflicting_values(source, conflicting_fields, list(variants)), "disputed"
    )

    totals_df = aggregate(conflicts_df, ["column_name"], n_cells="sum(n_cells)")
    column_diffs = (
        outcomes_df.join(totals_df, "column_name", "left")
        .fillna({"n_cells": 0})
        .filter(
            f"n_cells > 0 OR size(array_distinct(array({', '.join(outcome_columns)}))) > 1"
        )
        .selectExpr("'column' AS scope", "*")
    )
    # Safe to broadcast: ``outcomes_df`` has one row per field.
    cell_diffs = conflicts_df.join(F.broadcast(outcomes_df), "column_name").selectExpr(
        "'cell' AS scope", "*"
    )
    return column_diffs.unionByName(cell_diffs, allowMissingColumns=True)


def _has_variant_conflict(field: Field) -> bool:
    return len({plan.stored("string") for plan in field if not plan.dropped}) > 1


def _find_conflicting_values(
    source: CsvInput, fields: Sequence[Field], variants: Sequence[str]
) -> DataFrame:
    """Return the raw values of ``fields`` that the variants store differently."""
    cells = unpivot_fields(
        select_columns(source.rows(), [field[0].name for field in fields])
    )
    counts = cells.named(cells.counts().filter("cnt > 0"))
    # Safe to broadcast: each plan retains at most ``top_k`` values per field.
    joined_df = counts.join(
        F.broadcast(_variants_retaining_category(source, fields)),
        ["column_name", "text"],
        "left",
    )
    variant_indices = range(len(variants))
    values_df = joined_df.selectExpr(
        "*", *(f"{_stored_value_sql(fields, i)} AS value{i}" for i in variant_indices)
    )

    def field_filter_sql(mask: Sequence[bool]) -> str:
        return is_in("column_name", (field[0].name for field in compress(fields, mask)))

    is_numeric = field_filter_sql(
        [any(plan.kind in NUMERIC_KINDS for plan in field) for field in fields]
    )
    diff_conditions = (
        f"{field_filter_sql([not field[a].dropped and not field[b].dropped for field in fields])}"
        f" AND {_values_equal_sql(f'value{a}', f'value{b}', is_numeric)} IS NOT TRUE"
        for a, b in combinations(variant_indices, 2)
    )
    value_exprs = ", ".join(
        f"value{i} AS {quoted(f'{variants[i]}_value')}" for i in variant_indices
    )
    # Avoid a filter: predicate pushdown would duplicate the conversions for every reference.
    conflict_expr = f"inline(if({' OR '.join(diff_conditions) or 'false'}, array(struct({value_exprs})), NULL))"
    return values_df.selectExpr(
        "column_name", "text AS source_text", conflict_expr, "cnt AS n_cells"
    )


def _variants_retaining_category(
    source: CsvInput, fields: Sequence[Field]
) -> DataFrame:
    """Map each field and raw value to the indices of the variants that retain it as a category."""
    variants_by_value: dict[tuple[str, str], list[int]] = {}
    for field in fields:
        for variant_idx, plan in enumerate(field):
            for value in plan.kept:
                variants_by_value.setdefault((plan.name, value), []).append(variant_idx)
    rows = (
        (*key, variant_indices) for key, variant_indices in variants_by_value.items()
    )
    return create_local_df(
        source.spark, rows, "column_name string, text string, keepers array<int>"
    )


def _stored_value_sql(fields: Sequence[Field], variant_idx: int) -> str:
    """Return SQL for a variant's stored value, with one CASE branch per distinct conversion."""
    columns_by_expr: dict[str, list[str]] = {}
    for plan in (
        field[variant_idx] for field in fields if not field[variant_idx].dropped
    ):
        if plan.outcome == "category":
            expr = f"if(array_contains(keepers, {variant_idx}), text, {literal(OTHER)})"
        else:
            expr = f"string({replace(plan, name='text').stored('string')})"
        columns_by_expr.setdefault(expr, []).append(plan.name)
    cases = (
        f"WHEN {is_in('column_name', names)} THEN {expr}"
        for expr, names in columns_by_expr.items()
    )
    return f"CASE {' '.join(cases)} END" if columns_by_expr else "string(NULL)"


def _values_equal_sql(left: str, right: str, is_numeric: str) -> str:
    """Return SQL for null-safe equality; in numeric fields, 1, 1.0 and "1.00" compare equal."""
    numeric_equality = (
        f"{parse_as_kind(left, 'number')} = {parse_as_kind(right, 'number')}"
    )
    return f"({left} <=> {right} OR {is_numeric} AND {numeric_equality})"
