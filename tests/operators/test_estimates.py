from __future__ import annotations

import pytest

from colsift.operators import estimates
from tests.support.frames import by_column, sorted_rows


@pytest.fixture(autouse=True)
def several_merges(monkeypatch):
    monkeypatch.setattr(estimates, "_SPLITS_PER_MERGE", 2)


def test_approx_distinct_is_within_tolerance_on_large_columns(spark):
    df = spark.range(200_000, numPartitions=6).selectExpr(
        "id", "string(id % 30000) AS text", "if(id % 2 = 0, 0.0D, -0.0D) AS zero"
    )
    assert by_column(
        estimates.approx_distinct(df), "distinct_estimate"
    ) == pytest.approx(
        {"id": 200_000, "text": 30_000, "zero": 1}, rel=estimates.DISTINCT_TOLERANCE
    )


def test_heavy_hitters_are_exact_when_long_tail_overflows_sketch(spark):
    value_expr = """CASE
        WHEN id % 1000 = 1 THEN 'thin but frequent'
        WHEN id % 1000 = 2 AND id > 2 THEN 'one short'
        WHEN id >= 200000 THEN 'late robot'
        ELSE string(id) END AS x"""
    df = spark.range(300_000, numPartitions=6).selectExpr(value_expr)
    heavy_hitters = sorted_rows(estimates.heavy_hitters(df, ["x"]), "value", "cnt")
    assert heavy_hitters == [("late robot", 99_800), ("thin but frequent", 300)]


def test_heavy_hitters_rejects_too_few_counters(spark):
    with pytest.raises(ValueError, match="track at least"):
        estimates.heavy_hitters(spark.range(1), ["id"], tracked=100)


def test_drop_metric_estimates_are_within_tolerance_on_sorted_table(spark):
    df = spark.range(1_000_000).selectExpr(
        "if(id < 300000, NULL, greatest(id, 700000)) AS x"
    )
    metrics = by_column(
        estimates.estimate_drop_metrics(df), "n_rows", "missing_share", "mode_share"
    )
    assert metrics["x"] == (1_000_000, 0.3, pytest.approx(0.4, abs=0.02))
