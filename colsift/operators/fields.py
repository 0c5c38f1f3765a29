"""Type inference and profiling for raw fields: CSV columns that are still unparsed strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from colsift.frames import (
    aggregate,
    get_columns_by_type,
    materialize_report,
    resolve_columns,
    create_local_df,
    rewrite_columns,
    select_columns,
)
from colsift.functions import forms
from colsift.functions.conversions import is_boolean_text
from colsift.functions.forms import KIND_TYPES, NULL_MARKERS
from colsift.functions.sqltext import is_in, literal, names_where, quoted
from colsift.operators.categories import MAX_DISTINCT_SHARE, MIN_COUNT
from colsift.operators.cells import Cells
from colsift.operators.estimates import (
    is_worth_screening,
    find_low_cardinality_candidates,
)
from colsift.operators.ordering import find_head_end_positions
from colsift.operators.profile import COUNT_MEASURES
from colsift.operators.steps import Step

# A field with more distinct values than this is not tracked as categorical.
MAX_TRACKED_VALUES = 10_000


@dataclass(frozen=True)
class FieldKinds:
    """The inferred types of a CSV's fields.

    Attributes:
        kinds: Each field's kind, in field order, as expected by :func:`parse_fields`.
        report: One row per field with its ``kind`` and the cell count for each format.
    """

    kinds: Mapping[str, str]
    report: DataFrame

    @property
    def schema(self) -> StructType:
        """The schema used to read the fields."""
        fields = (
            f"{quoted(name)} {KIND_TYPES[kind]}" for name, kind in self.kinds.items()
        )
        return StructType.fromDDL(", ".join(fields))


def unpivot_fields(raw: DataFrame, by: Sequence[str] = ()) -> Cells:
    """Unpivot raw fields, keeping missing cells so that a statistic parses the CSV only once."""
    return Cells(raw, by=by, keep_missing=True)


def with_value_formats(
    cells: DataFrame, marks: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Replace null markers with null and add the format of each remaining value as ``form``."""
    nullified_df = rewrite_columns(
        cells, {"text": forms.nullify_markers("text", marks)}
    )
    return nullified_df.selectExpr("*", f"{forms.infer_cell_kind('text')} AS form")


def nullify_missing_markers(
    raw: DataFrame, marks: Sequence[str] = NULL_MARKERS
) -> Step:
    """Replace every null marker with null and leave all other cells unchanged.

    The report counts each ``mark`` per field, with nulls reported as the empty string.
    """
    string_columns = get_columns_by_type(raw, "string")
    cells = unpivot_fields(select_columns(raw, string_columns))
    text_df = (
        cells.rows()
        .filter("cnt > 0")
        .selectExpr("column_id", "coalesce(text, '') AS mark")
    )
    counts_df = aggregate(
        text_df.filter(is_in("mark", marks)), ["column_id", "mark"], cnt="count(1)"
    )
    report = cells.named(counts_df).selectExpr(
        "column_name",
        "mark",
        "cnt",
        "sum(cnt) OVER (PARTITION BY column_name) AS n_missing",
    )
    rewrites = {
        name: forms.nullify_markers(quoted(name), marks) for name in string_columns
    }
    return Step(report, lambda: rewrite_columns(raw, rewrites))


def infer_kinds(raw: DataFrame, marks: Sequence[str] = NULL_MARKERS) -> FieldKinds:
    """Infer the narrowest kind for each field that is compatible with all of its values."""
    cells = unpivot_fields(raw)
    kinds_df = aggregate(
        _aggregate_by_format(cells, marks),
        ["column_id"],
        kind=forms.infer_group_kind("form"),
        n_missing="sum(if(form IS NULL, cnt, 0))",
        n_integer="sum(if(form = 'integer', cnt, 0))",
        n_number="sum(if(form IN ('integer', 'number'), cnt, 0))",
        n_date="sum(if(form = 'date', cnt, 0))",
        n_timestamp="sum(if(form = 'timestamp', cnt, 0))",
        n_text="sum(if(form = 'text', cnt, 0))",
    )
    report = materialize_report(cells.named(kinds_df).drop("dtype", "position"))
    kind_by_field = {row.column_name: row.kind for row in report.collect()}
    return FieldKinds({name: kind_by_field[name] for name in raw.columns}, report)


def parse_fields(
    raw: DataFrame,
    kinds: Mapping[str, str],
    marks: Sequence[str] = NULL_MARKERS,
    *,
    keep: Sequence[str] = (),
    bad_fields: str | None = None,
) -> DataFrame:
    """Return the ``keep`` columns, followed by the fields in ``kinds`` parsed to their types.

    Null markers and values that fail to parse become null. ``bad_fields`` names an extra column
    that lists the fields that failed to parse in each row.
    """
    names = resolve_columns(raw, kinds)
    aliases = {name: f"_parsed_{index}" for index, name in enumerate(names)}
    parsed_df = raw.selectExpr(
        "*",
        *(
            f"{forms.parse_as_kind(quoted(n), kinds[n], marks)} AS {aliases[n]}"
            for n in names
        ),
    )
    output_exprs = [
        *map(quoted, keep),
        *(f"{aliases[name]} AS {quoted(name)}" for name in names),
    ]
    if bad_fields:
        is_invalid = {
            n: f"{aliases[n]} IS NULL AND NOT {is_in(quoted(n), marks)}" for n in names
        }
        output_exprs.append(f"{names_where(is_invalid)} AS {quoted(bad_fields)}")
    return parsed_df.selectExpr(*output_exprs)


def first_rows(raw: DataFrame, position_col: str, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows by ``position_col``, dropping that unique integer column."""
    end = find_head_end_positions(raw, position_col, [n_rows])[n_rows]
    return raw.filter(f"{quoted(position_col)} <= {literal(end)}").drop(position_col)


def type_hints(
    head: DataFrame,
    marks: Sequence[str] = NULL_MARKERS,
    max_distinct_share: float = MAX_DISTINCT_SHARE,
) -> DataFrame:
    """Infer each field's ``kind`` and a storage type ``hint`` from a file's first rows.

    Hints are int, float, datetime, bool, text_lowcard and text_highcard.
    """
    cells = unpivot_fields(head)
    stats_df = cells.per_column(
        with_value_formats(cells.counts(), marks),
        kind=forms.infer_group_kind("form"),
        n_distinct="count(text)",
        all_boolean=f"bool_and({is_boolean_text('text', any_case=False)})",
    )
    hint_expr = f"""CASE
        WHEN kind = 'integer' THEN 'int'
        WHEN kind = 'number' THEN 'float'
        WHEN kind != 'text' THEN 'datetime'
        WHEN all_boolean THEN 'bool'
        WHEN n_distinct / greatest(n_rows, 1) <= {literal(max_distinct_share)} THEN 'text_lowcard'
        ELSE 'text_highcard' END"""
    return stats_df.selectExpr(
        "column_name",
        "kind",
        f"{hint_expr} AS hint",
        "n_rows AS n_sampled",
        "n_distinct",
    )


def type_inference_losses(
    raw: DataFrame,
    position_col: str,
    head_sizes: Sequence[int],
    marks: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Report values lost by inferring types from the first N rows, for each N in ``head_sizes``.

    Each row has a field's kind inferred from the head and from all rows, the number of cells that
    fail to parse as the head's kind, and the first such cell. One scan finds the count and first
    occurrence of every format in every field; a format appears in a head if and only if its first
    occurrence does.
    """
    cells = unpivot_fields(
        raw.withColumnRenamed(position_col, "_position"), by=["_position"]
    )
    formats_df = _aggregate_by_format(
        cells, marks, first_row="min(_position)"
    ).unionByName(cells.column_ids(), allowMissingColumns=True)
    ends = find_head_end_positions(raw, position_col, head_sizes)
    heads_sql = ", ".join(
        f"struct({size}, bigint({literal(end)}))" for size, end in ends.items()
    )
    per_head_df = aggregate(
        formats_df.selectExpr(
            "*", f"inline(array({heads_sql})) AS (head_rows, head_end)"
        ),
        ["column_id", "head_rows"],
        head_kind=forms.infer_group_kind("if(first_row <= head_end, form, NULL)"),
        full_kind=forms.infer_group_kind("form"),
        seen="collect_list(struct(form, cnt, first_row))",
    )
    lost_expr = f"filter(seen, entry -> NOT {forms.is_compatible_kind('entry.form', 'head_kind')})"
    losses_df = per_head_df.selectExpr(
        "* EXCEPT (seen)",
        f"aggregate({lost_expr}, 0L, (total, entry) -> total + entry.cnt) AS n_lost",
        f"array_min({lost_expr}.first_row) AS first_lost_row",
    )
    return cells.named(_with_first_unparsed_value(losses_df, cells)).drop(
        "dtype", "position"
    )


def field_profile(raw: DataFrame, marks: Sequence[str] = NULL_MARKERS) -> DataFrame:
    """Return each field's row and missing counts, numeric range, distinct count and mode count."""
    cells = unpivot_fields(raw)
    counts_df = with_value_formats(cells.counts(), marks).selectExpr(
        "*", f"{forms.parse_as_kind('text', 'number')} AS number"
    )
    profile_df = cells.per_column(
        counts_df, min_value="min(number)", max_value="max(number)", **COUNT_MEASURES
    )
    return profile_df.drop("dtype", "position", "n_present")


def capped_category_counts(
    raw: DataFrame,
    cap: int = MAX_TRACKED_VALUES,
    min_count: int = MIN_COUNT,
    marks: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Flag fields with over ``cap`` distinct values and return exact category counts for the rest.

    On large inputs, exact counting is skipped for fields whose cardinality is far above the cap.
    """
    candidates = raw.columns
    if is_worth_screening(raw):
        candidates = find_low_cardinality_candidates(raw, candidates, cap + len(marks))
    cells = unpivot_fields(select_columns(raw, candidates))
    stats_df = cells.per_column(
        with_value_formats(cells.counts(), marks),
        n_frequent=f"count_if(text IS NOT NULL AND cnt >= {min_count})",
        **COUNT_MEASURES,
    )
    all_fields_df = create_local_df(
        raw.sparkSession, zip(raw.columns), "column_name string"
    )
    counts_df = all_fields_df.join(
        stats_df.filter(f"n_distinct <= {cap}"), "column_name", "left"
    )
    return counts_df.selectExpr(
        "column_name",
        "n_distinct IS NULL AS over_cap",
        "n_distinct",
        "n_frequent",
        "mode_count",
    )


def _aggregate_by_format(
    cells: Cells, marks: Sequence[str], **measures: str
) -> DataFrame:
    """Compute ``cnt`` and ``measures`` per field and ``form``, which is null for missing cells."""
    # Spark's fast hash map does not support null keys, so group missing cells under ''.
    formats_df = rewrite_columns(
        with_value_formats(cells.rows(), marks), {"form": "coalesce(form, '')"}
    )
    counts_df = aggregate(formats_df, ["column_id", "form"], cnt="sum(cnt)", **measures)
    return rewrite_columns(counts_df, {"form": "nullif(form, '')"})


def _with_first_unparsed_value(losses_df: DataFrame, cells: Cells) -> DataFrame:
    """Add ``first_lost_text``, fetching the few rows needed with a pushed-down position filter."""
    materialized_df = materialize_report(losses_df)
    positions = {
        row.first_lost_row for row in materialized_df.filter("n_lost > 0").collect()
    }
    text_df = (
        cells.rows()
        .filter(is_in("_position", sorted(positions)))
        .selectExpr(
            "column_id", "_position AS first_lost_row", "text AS first_lost_text"
        )
    )
    joined_df = materialized_df.join(text_df, ["column_id", "first_lost_row"], "left")
    return joined_df.select(*losses_df.columns, "first_lost_text")
