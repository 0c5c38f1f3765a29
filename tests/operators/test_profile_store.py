from __future__ import annotations

from unittest.mock import Mock

import pytest

from colsift.operators.profile_store import ProfileStore
from colsift.sources import folders
from tests.support.frames import NAN, sorted_rows, table


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    columns = {
        "day string": ["mon", "mon", "tue", "tue", "wed"],
        "grade string": ["A", None, "A", "B", "A"],
        "rate double": [2.0, NAN, -1.0, None, 7.0],
    }
    deliveries_df = table(spark, columns)
    monday_df = deliveries_df.filter("day = 'mon'").drop("day")
    store = ProfileStore(spark, str(tmp_path))
    assert store.merge(monday_df, "mon")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "_rename", Mock(side_effect=InterruptedError))
        store.merge_each(deliveries_df, "day")
    assert store.deliveries() == ["mon"]

    reopened_store = ProfileStore(spark, str(tmp_path))
    assert reopened_store.merge_each(deliveries_df, "day") == ["tue", "wed"]
    assert not reopened_store.merge(monday_df, "mon")
    assert sorted_rows(reopened_store.value_counts()) == [
        ("grade", "A", 3),
        ("grade", "B", 1),
    ]
    assert sorted_rows(reopened_store.profile()) == [
        ("grade", 5, 1, None, None, 2, 3),
        ("rate", 5, 2, -1.0, 7.0, None, None),
    ]


def test_merge_writes_incrementally_and_snapshots_preserve_results(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path), changes_per_snapshot=3)
    store.merge(spark.range(5_000).selectExpr("string(id) AS name"), "extract")
    for day in range(1, 4):
        store.merge(table(spark, {"name string": ["7", f"new {day}"]}), f"day {day}")
    change_counts = spark.read.parquet(f"{tmp_path}/changes").groupBy("version").count()
    assert sorted_rows(change_counts) == [(0, 5_002), (1, 4), (2, 4), (3, 4)]
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == [
        "version=0000000002"
    ]
    assert store.deliveries() == ["day 1", "day 2", "day 3", "extract"]
    assert sorted_rows(store.profile()) == [("name", 5_006, 0, None, None, 5_003, 4)]
