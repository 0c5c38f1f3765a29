from __future__ import annotations

import re

import pytest

from colsift.operators import categories
from colsift.sources.parquet import write_parquet
from tests.support.frames import (
    executed_plan,
    expand_counts,
    rows,
    scanned_columns,
    sorted_rows,
    table,
)


@pytest.mark.parametrize("top_k", [500, 1_200])
def test_top_values_breaks_ties_by_ascending_value(spark, top_k):
    values = [f"{n:04d}" for n in range(1_500)]
    counts = categories.count_text_values(
        table(spark, {"x string": [*reversed(values), "1499"]})
    )
    ranked = sorted_rows(categories.top_values(counts, top_k), "position", "value")
    assert ranked == list(enumerate(["1499", *values[: top_k - 1]], start=1))


def test_top_values_applies_partial_limit_before_shuffle(spark):
    counts = categories.count_text_values(
        spark.range(100).selectExpr("string(id) AS x")
    )
    assert re.search(
        r"WindowGroupLimit .*Partial", executed_plan(categories.top_values(counts))
    )


@pytest.mark.parametrize("screened", [False, True])
def test_kept_categories_require_min_count_or_top_rank(spark, monkeypatch, screened):
    monkeypatch.setattr(categories, "is_worth_screening", lambda df: screened)
    columns = {
        "edge string": expand_counts({"common": 201, "fifty": 50, "rare": 49}),
        "all_rare string": expand_counts({"b": 7, "a": 7}),
        "too_varied string": expand_counts({"a": 297, "b": 1, "c": 1, "d": 1}),
        "unique string": map(str, range(300)),
        "nothing string": [],
    }
    assert sorted_rows(categories.kept_categories(table(spark, columns))) == [
        ("all_rare", "a", 7, 1, True),
        ("edge", "common", 201, 1, False),
        ("edge", "fifty", 50, 2, False),
    ]


def test_rare_and_missing_values_are_bucketed_as_other(spark):
    df = table(
        spark, {"x string": ["a", "a", "A", None, "b", "b"], "nothing string": []}
    )
    bucketed_df = categories.bucket_rare_categories(
        df, df.columns, top_k=1, min_count=2
    )
    assert rows(bucketed_df) == [("a", None)] * 2 + [("OTHER", None)] * 4


def test_bucketing_rejects_non_string_columns(spark):
    with pytest.raises(ValueError, match="not text columns: id"):
        categories.bucket_rare_categories(spark.range(1), ["id"])


@pytest.mark.parametrize(
    "report", [categories.value_frequencies, categories.kept_categories]
)
def test_report_reads_only_string_columns_in_a_single_scan(spark, tmp_path, report):
    df = write_parquet(
        spark.range(500).selectExpr("id", "string(id % 2) AS x"), f"{tmp_path}/t"
    )
    assert scanned_columns(executed_plan(report(df))) == ["x"]
