from __future__ import annotations

from unittest.mock import Mock

import pytest

from colsift.plans.resume import ResumableReduction
from colsift.plans.rules import NARROWING_RULES
from colsift.sources import folders
from tests.support.frames import sorted_rows


@pytest.fixture
def source(spark, tmp_path):
    path = f"{tmp_path}/the source"
    spark.range(100, numPartitions=3).selectExpr(
        "id", "'EUR' AS currency"
    ).write.parquet(path)
    return path


def test_restart_reuses_plan_and_writes_rows_exactly_once(
    spark, source, tmp_path, monkeypatch
):
    output_path = tmp_path / "out"
    first_run = ResumableReduction(spark, source, str(output_path), n_parts=4)
    assert first_run.write(max_parts=1) == 3
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "_rename", Mock(side_effect=InterruptedError))
        first_run.write()
    assert spark.read.parquet(str(output_path)).count() == 25

    resumed_run = ResumableReduction(
        spark, source, str(output_path), NARROWING_RULES, n_parts=7
    )
    assert resumed_run.outstanding() == [1, 2, 3]
    reduced_df = resumed_run.finish().data
    assert reduced_df.dtypes == [("id", "tinyint")]
    assert sorted_rows(reduced_df) == [(n,) for n in range(100)]

    files = set(output_path.rglob("*"))
    ResumableReduction(spark, source, str(output_path)).finish()
    assert set(output_path.rglob("*")) == files


def test_resume_rejects_modified_source(spark, source, tmp_path):
    ResumableReduction(spark, source, f"{tmp_path}/out")
    spark.read.parquet(source).limit(1).write.mode("append").parquet(source)
    with pytest.raises(RuntimeError, match="has changed"):
        ResumableReduction(spark, source, f"{tmp_path}/out")
