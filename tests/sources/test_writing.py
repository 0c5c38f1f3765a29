from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from colsift.sources import chunks
from colsift.sources.chunks import write_numbered_chunks
from colsift.sources.folders import publish_if_absent, publish_overwrite, scratch_path
from colsift.sources.numbered import NumberedParts
from colsift.sources.parquet import read_parquet, write_parquet
from tests.support.frames import rows, sorted_rows, table


def stop_half_way(folder: str) -> None:
    Path(folder).mkdir(parents=True)
    Path(folder, "part-0.parquet").write_text("half a file")
    raise InterruptedError


def test_parquet_files_have_compression_row_limit_and_statistics(spark, tmp_path):
    write_parquet(
        spark.range(25, numPartitions=1), f"{tmp_path}/new/out", rows_per_file=10
    )
    groups = [
        pq.read_metadata(file).row_group(0)
        for file in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert [row_group.num_rows for row_group in groups] == [10, 10, 5]
    assert [row_group.column(0).statistics.max for row_group in groups] == [9, 19, 24]
    assert {row_group.column(0).compression for row_group in groups} == {"ZSTD"}


def test_overwrite_keeps_backup_of_previous_output(spark, tmp_path):
    path = f"{tmp_path}/out"
    original_df = write_parquet(spark.range(3), path)
    assert sorted_rows(write_parquet(original_df.filter("id > 0"), path)) == [
        (1,),
        (2,),
    ]
    [backup_dir] = tmp_path.glob(".replaced-out-*")
    assert (
        sum(pq.read_metadata(file).num_rows for file in backup_dir.glob("*.parquet"))
        == 3
    )


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path = f"{tmp_path}/out"
    write_parquet(spark.range(3), path)
    with pytest.raises(InterruptedError):
        publish_overwrite(spark, path, stop_half_way)
    assert read_parquet(spark, path).count() == 3


def test_zero_column_write_preserves_row_count(spark, tmp_path):
    assert write_parquet(spark.range(3).drop("id"), f"{tmp_path}/out").count() == 3


def test_part_commit_is_atomic_and_idempotent(spark, tmp_path):
    parts = NumberedParts(spark, str(tmp_path), "id bigint")
    with pytest.raises(InterruptedError):
        publish_if_absent(spark, f"{tmp_path}/batch_id=0000000009", stop_half_way)
    assert rows(parts.read()) == []
    assert parts.commit(10, spark.range(1, 2)) and parts.commit(9, spark.range(1))
    assert not parts.commit(9, spark.range(100))
    assert parts.numbers() == [9, 10]
    assert (rows(parts.latest()), rows(parts.latest(before=10))) == ([(1,)], [(0,)])
    assert read_parquet(spark, str(tmp_path)).count() == 2


def test_chunks_contain_sorted_keys_in_path_order(spark, tmp_path):
    keys = random.Random(1).sample(range(-(10**12), 10**12), 103)
    df = table(
        spark, {"`the key` bigint": keys, "memo string": map(str, keys)}
    ).repartition(3)
    output_df = write_numbered_chunks(df, "the key", f"{tmp_path}/chunks", chunk_rows=5)
    files = [
        pq.ParquetFile(file).read() for file in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert [file.num_rows for file in files] == [5] * 20 + [3]
    assert [key for file in files for key in file["the key"].to_pylist()] == sorted(
        keys
    )
    assert sorted_rows(output_df) == [
        (key, str(key), i // 5) for i, key in enumerate(sorted(keys))
    ]


def test_limits_chunks_per_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(chunks, "_MAX_RUNS", 2)
    monkeypatch.setattr(chunks, "_CHUNKS_PER_FOLDER", 12)
    output_df = write_numbered_chunks(
        spark.range(59), "id", f"{tmp_path}/chunks", chunk_rows=2
    )
    folders = sorted(tmp_path.glob("chunks/first_chunk=*"))
    assert [len(list(folder.glob("*.parquet"))) for folder in folders] == [12, 3, 12, 3]
    files = [
        pq.ParquetFile(file).read() for file in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert [key for file in files for key in file["id"].to_pylist()] == list(range(59))
    assert sorted_rows(output_df) == [(key, key // 2) for key in range(59)]


def test_scratch_path_on_cluster_requires_shared_directory():
    mock_spark = Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": "hdfs:///shared/"}
    )
    assert scratch_path(mock_spark, "job").startswith("hdfs:///shared/colsift-")
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "job")


@pytest.mark.parametrize("n_parts", [1, 2, 13, 16])
def test_finds_last_consecutive_part_without_directory_listing(
    spark, tmp_path, monkeypatch, n_parts
):
    for batch_id in range(n_parts):
        (tmp_path / f"batch_id={batch_id:010d}").mkdir()
    monkeypatch.delattr(NumberedParts, "numbers")
    parts = NumberedParts(spark, str(tmp_path), "n int")
    assert parts.last_number() == parts.last_number(before=n_parts) == n_parts - 1
