"""Check that stateful jobs skip completed work when rerun on the same directory."""

from __future__ import annotations

import pytest

from colsift.jobs.reduction import reduce_resume_after_stop
from colsift.jobs.steps import drop_near_constant
from colsift.jobs.streams import stream_apply_frozen_plan, stream_click_gates
from colsift.jobs.tables import read_table
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "job", [reduce_resume_after_stop, stream_apply_frozen_plan, stream_click_gates]
)
def test_rerun_is_idempotent(spark, sample_root, tmp_path, job):
    def run_job():
        result = job(spark, str(sample_root / "sf0.001"), f"{tmp_path}/job").toArrow()
        return result, set(tmp_path.rglob("*.parquet"))

    (first, files_before), (second, files_after) = run_job(), run_job()
    assert_same_rows(second, first)
    assert files_after == files_before


def test_step_job_overwrites_output_on_rerun(spark, sample_root, tmp_path):
    for _ in range(2):
        report = drop_near_constant(
            spark, str(sample_root / "sf0.001"), f"{tmp_path}/job"
        )
    output = spark.read.parquet(f"{tmp_path}/job")
    assert (
        output.count()
        == read_table(spark, f"{sample_root}/sf0.001", "credit_accounts").count()
    )
    assert set(output.columns) < {row.column_name for row in report.collect()}
