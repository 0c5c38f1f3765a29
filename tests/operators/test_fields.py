from __future__ import annotations

from datetime import date

import pytest

from colsift.operators import fields, ordering
from tests.support.frames import by_column, rows, sorted_rows, table


def test_inferred_schema_matches_parsed_schema(spark):
    columns = {
        "n string": ["1", "NA", "+2"],
        "x string": ["1", "2.5"],
        "`the day` string": ["2024-02-29"],
        "mixed string": ["2024-02-29", "2024-02-29 00:00:00"],
        "nothing string": ["", "null"],
    }
    raw_df = table(spark, columns)
    inferred = fields.infer_kinds(raw_df)
    assert list(inferred.kinds.values()) == [
        "integer",
        "number",
        "date",
        "text",
        "text",
    ]
    parsed_df = fields.parse_fields(raw_df, inferred.kinds)
    assert parsed_df.schema == inferred.schema
    assert rows(parsed_df)[0] == (1, 1.0, date(2024, 2, 29), "2024-02-29", None)


def test_bad_fields_reports_malformed_but_not_missing_values(spark):
    raw_df = table(
        spark, {"z string": ["2.5", "NA", None], "a string": ["x", "1", " 1"]}
    )
    parsed_df = fields.parse_fields(
        raw_df, {"z": "integer", "a": "number"}, bad_fields="bad"
    )
    assert rows(parsed_df) == [
        (None, None, ["a", "z"]),
        (None, 1.0, []),
        (None, None, ["a"]),
    ]


def test_only_exact_missing_markers_are_nullified(spark):
    step = fields.nullify_missing_markers(
        table(spark, {"x string": ["NA", "na", " NA", "", None]})
    )
    assert rows(step.apply()) == [(None,), ("na",), (" NA",), (None,), (None,)]
    assert sorted_rows(step.report) == [("x", "", 2, 3), ("x", "NA", 1, 3)]


def test_type_inference_losses_are_reported_per_head_size(spark):
    columns = {
        "row_no bigint": [90, -5, 40, 7, 41],
        "x string": ["?", "1", "2.5", "NA", "3"],
    }
    assert sorted_rows(
        fields.type_inference_losses(table(spark, columns), "row_no", [2, 3, 9])
    ) == [
        ("x", 2, "integer", "text", 2, 40, "2.5"),
        ("x", 3, "number", "text", 1, 90, "?"),
        ("x", 9, "text", "text", 0, None, None),
    ]


def test_rows_after_the_head_do_not_affect_type_hints(spark):
    columns = {
        "row_no bigint": range(101),
        "n string": ["1"] * 100 + ["many"],
        "flag string": ["True", "0"] * 50 + ["TRUE"],
        "one_value string": ["a"] * 100 + ["b"],
        "two_values string": ["a", "b"],
    }
    head_df = fields.first_rows(table(spark, columns), "row_no", 100)
    assert by_column(fields.type_hints(head_df), "hint") == {
        "n": "int",
        "flag": "bool",
        "one_value": "text_lowcard",
        "two_values": "text_highcard",
    }


@pytest.mark.parametrize("screened", [False, True])
def test_cardinality_cap_is_inclusive(spark, monkeypatch, screened):
    monkeypatch.setattr(fields, "is_worth_screening", lambda df: screened)
    columns = {
        "at string": ["a", "a", "b", "NA"],
        "far string": map(str, range(500)),
        "over string": ["a", "b", "c"],
    }
    counts = fields.capped_category_counts(table(spark, columns), cap=2, min_count=2)
    assert sorted_rows(counts) == [
        ("at", False, 2, 1, 2),
        ("far", True, None, None, None),
        ("over", True, None, None, None),
    ]


def test_finds_head_end_positions_in_dense_range_with_outliers(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_SURPLUS_ROWS", 3)
    positions = [-(2**63), *range(10**15, 10**15 + 3_000), 10**15 + 10**9, 2**63 - 1]
    end_positions = ordering.find_head_end_positions(
        table(spark, {"p bigint": positions}), "p", [1, 700]
    )
    assert end_positions == {1: positions[0], 700: positions[699]}
