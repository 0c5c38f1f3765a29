from __future__ import annotations

import pyarrow.parquet as pq

from colsift.plans.reduce import reduce_table
from colsift.plans.reports import drop_threshold_sweep
from colsift.plans.storage import storage_saving
from colsift.sources.parquet import write_parquet
from tests.support.frames import by_column, expand_counts, sorted_rows, table


def test_sweep_thresholds_are_inclusive(spark):
    df = table(
        spark,
        {"half_missing int": range(5), "nine_in_ten int": expand_counts({0: 9, 1: 1})},
    )
    assert sorted_rows(drop_threshold_sweep(df, [500, 501], [900, 901])) == [
        (500, 900, 1, 1, 0, 0),
        (500, 901, 1, 0, 1, 10),
        (501, 900, 0, 1, 1, 5),
        (501, 901, 0, 0, 2, 15),
    ]


def test_storage_report_matches_parquet_column_chunk_sizes(spark, tmp_path):
    def sum_chunk_bytes(folder):
        row_groups = [
            pq.read_metadata(file).row_group(0) for file in folder.glob("*.parquet")
        ]
        return sum(
            c["total_compressed_size"]
            for g in row_groups
            for c in g.to_dict()["columns"]
        )

    df = spark.range(1_000, numPartitions=2).selectExpr(
        "id", "'EUR' AS `a.b`", "array(id) AS a"
    )
    source_df = write_parquet(df, f"{tmp_path}/the source")
    savings_df = storage_saving(source_df, reduce_table(source_df, f"{tmp_path}/out"))
    sizes = by_column(
        savings_df.filter("scope != 'outcome'"), "bytes_before", "bytes_after"
    )
    assert sizes[None] == (
        sum_chunk_bytes(tmp_path / "the source"),
        sum_chunk_bytes(tmp_path / "out"),
    )
    assert sizes["a.b"][0] > sizes["a.b"][1] == 0
