"""Test that streaming output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from colsift.frames import create_local_df
from colsift.modeling.logistic import fit_on_columns
from colsift.plans.plan import ColumnPlan, ReductionPlan
from colsift.quality.rules import NonNull, RowCount
from colsift.sources.lines import LINE_SCHEMA
from colsift.sources.numbered import NumberedParts
from colsift.streaming.appending import FixedPlanStream, ScoringStream
from colsift.streaming.base import read_lines_stream, read_parquet_stream
from colsift.streaming.gates import (
    EventValidationStream,
    FileValidationStream,
    MultiBatchFileValidationStream,
)
from colsift.streaming.profiles import RunningCategories, RunningProfile
from tests.support.frames import NAN, by_column, sorted_rows, table


class Inbox:
    """A streaming source directory where each Parquet file is read as a separate micro-batch."""

    def __init__(self, spark, tmp_path, schema):
        self.spark = spark
        self.path = f"{tmp_path}/inbox"
        self.schema = schema

    def deliver(self, *batches):
        for rows in batches:
            batch_df = create_local_df(self.spark, rows, self.schema)
            batch_df.coalesce(1).write.mode("append").parquet(self.path)
        return read_parquet_stream(
            self.spark, self.path, self.schema, files_per_batch=1
        )


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a stream and fails its first batch after the first table commit."""
    original_commit = NumberedParts.commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise RuntimeError("stopped by the test")

    def run_until_failure(job, stream_df):
        with monkeypatch.context() as patch:
            patch.setattr(NumberedParts, "commit", commit_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job.drain(stream_df)

    return run_until_failure


def fail_mid_batch(job, inbox, rows):
    """Stream ``rows`` as one batch and fail on the last row, after earlier rows are written."""
    failing_filter = f"assert_true(id != {rows[-1][0]}, 'stopped by the test') IS NULL"
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.drain(inbox.deliver(rows).filter(failing_filter))


def test_fixed_plan_stream_appends_rows_exactly_once(spark, tmp_path, folder):
    inbox = Inbox(spark, tmp_path, "id int, n bigint")
    plan_path = f"{tmp_path}/plan"
    ReductionPlan([ColumnPlan("n", "tinyint")]).save(spark, plan_path)
    fail_mid_batch(
        FixedPlanStream(spark, folder, plan_path, ["id"]), inbox, [(3, 3), (4, 4)]
    )
    for batches in ([[(1, 5)], [(1, 5)]], [[(2, 999)]], []):
        FixedPlanStream(spark, folder, plan_path, ["id"]).drain(inbox.deliver(*batches))
    output_df = FixedPlanStream(spark, folder, plan_path).data()
    assert dict(output_df.dtypes)["n"] == "tinyint"
    assert sorted_rows(output_df) == [
        (1, 5, 0),
        (1, 5, 0),
        (2, None, 1),
        (3, 3, 0),
        (4, 4, 0),
    ]


def test_streaming_scores_match_batch_scores(spark, tmp_path, folder):
    model = fit_on_columns(
        table(spark, {"y int": [0, 1, 1], "x string": "aab"}), "y", [], ["x"]
    )
    model.save(spark, f"{tmp_path}/model")
    inbox = Inbox(spark, tmp_path, "id int, x string")
    failing_job = ScoringStream(spark, folder, f"{tmp_path}/model", ["id"])
    fail_mid_batch(failing_job, inbox, [(4, "a"), (5, "b")])
    for batch in ([(1, "a")], [(2, "b"), (3, "unseen")]):
        job = ScoringStream(spark, folder, f"{tmp_path}/model", ["id"]).drain(
            inbox.deliver(batch)
        )
    batch_scores_df = model.score(spark.read.parquet(inbox.path)).drop("x")
    assert sorted_rows(job.data()) == sorted_rows(batch_scores_df)


def test_event_validation_counts_and_alerts_once_per_batch(
    spark, tmp_path, folder, crash
):
    inbox = Inbox(spark, tmp_path, "user_id int, at timestamp_ntz")
    options = {
        "non_null": NonNull(["user_id"]),
        "row_count": RowCount.above(3),
        "notify": Mock(),
    }
    job = EventValidationStream(
        spark, folder, inbox.schema, loader="clicks", event_time="at", **options
    )
    on_time_ts = datetime(2025, 3, 1, 23, 59)
    late_ts = datetime(2020, 1, 1)
    crash(job, inbox.deliver([(None, on_time_ts), (1, on_time_ts)]))
    job.drain(inbox.deliver([(2, late_ts), (2, on_time_ts)], [(None, None)]))
    assert job.rows.read().count() == 5
    assert sorted_rows(job.alerts.read(), "batch", "observed") == [(0, 1), (2, 1)]
    assert job.notify.call_count == 2
    assert sorted_rows(job.daily_totals()) == [
        (date(2020, 1, 1), 1, 0, True, True),
        (date(2025, 3, 1), 3, 1, False, True),
        (None, 1, 1, False, True),
    ]


def test_file_validation_alerts_once_per_invalid_file(spark, tmp_path, folder, crash):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    job = FileValidationStream(spark, folder, ["c1", "c2"], RowCount(1))
    lines_df = read_lines_stream(spark, str(landing_dir))
    (landing_dir / "gap.csv").write_text("c1,c2\n1,\n")
    crash(job, lines_df)
    (landing_dir / "good.csv").write_text("c1,c2\n1,2\n")
    (landing_dir / "bare.csv").write_text("c1,c2\n")
    alerts = sorted_rows(job.drain(lines_df).alerts(), "loader", "rule", "observed")
    assert alerts == [("bare.csv", "row_count", 0), ("gap.csv", "non_null", 1)]


def test_validates_complete_file_across_batches_and_restarts(
    spark, tmp_path, folder, crash
):
    def create_job():
        return MultiBatchFileValidationStream(
            spark, folder, ["c1"], RowCount(2), notify
        )

    inbox = Inbox(spark, tmp_path, LINE_SCHEMA)
    notify = Mock()
    crash(create_job(), inbox.deliver([("a", 1, "c1"), ("a", 2, "x"), ("b", 2, ",")]))
    job = create_job().drain(inbox.deliver([("b", 3, '""'), ("b", 1, "c1")]))
    assert job.alerts().count() == 0
    assert sorted_rows(job.provisional_verdicts(), "file_name", "n_rows") == [
        ("a", 1),
        ("b", 2),
    ]
    create_job().drain(inbox.deliver([("a", 3, "y")])).close().close()
    create_job().drain(inbox.deliver([("c", 1, "c1"), ("b", 4, ",too late")])).close()
    saved_alerts = sorted_rows(
        spark.read.parquet(f"{folder}/alerts"), "loader", "rule", "observed"
    )
    assert saved_alerts == [("b", "non_null", 2), ("c", "row_count", 0)]
    assert notify.call_count == 2


def test_running_stream_validates_file_once_end_marker_is_reached(
    spark, tmp_path, folder
):
    inbox = Inbox(spark, tmp_path, LINE_SCHEMA)
    job = MultiBatchFileValidationStream(spark, folder, ["c1"], RowCount(2))
    query = job.start(inbox.deliver([("a", 1, "c1"), ("a", 2, None)]), "0 seconds")
    try:
        for lines, n_alerts in [([], 0), ([("a", 2, "x")], 1), ([("b", 1, "c1")], 1)]:
            inbox.deliver(lines)
            query.processAllAvailable()
            assert job.alerts().count() == n_alerts
    finally:
        query.stop()
    assert sorted_rows(job.provisional_verdicts(), "file_name") == [("b",)]


def test_running_profile_widens_types_as_data_arrives(spark, tmp_path, folder, crash):
    inbox = Inbox(spark, tmp_path, "n bigint, x double")
    job = RunningProfile(spark, folder, inbox.schema)
    crash(job, inbox.deliver([(1, NAN)]))
    profile = by_column(job.profile(), "int_type", "mostly_missing")
    assert profile == {"n": ("tinyint", False), "x": (None, True)}
    job.drain(inbox.deliver([(-200, 0.5), (None, None)]))
    profile = by_column(job.profile(), "n_rows", "n_missing", "int_type", "max_double")
    assert profile == {"n": (3, 1, "smallint", None), "x": (3, 2, None, 0.5)}


def test_initially_rare_value_enters_top_k_with_cumulative_count(
    spark, tmp_path, folder, crash
):
    inbox = Inbox(spark, tmp_path, "x string")
    job = RunningCategories(spark, folder, ["x"], top_k=2, min_count=2)
    crash(job, inbox.deliver(zip("aaabbc")))
    job.drain(inbox.deliver(zip("cccd")))
    assert sorted_rows(job.kept(), "position", "value", "cnt") == [
        (1, "c", 4),
        (2, "a", 3),
    ]
    assert sorted_rows(job.counts(), "value", "cnt") == [
        ("a", 3),
        ("b", 2),
        ("c", 4),
        ("d", 1),
    ]
