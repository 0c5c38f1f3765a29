from __future__ import annotations

import json
from unittest.mock import Mock

import pytest

from colsift.actions import run_concurrently
from colsift.jobs.gates import delivery
from colsift.quality.deliveries import build_file_validator, load_gated_folder
from colsift.quality.gates import GateLog, assert_non_null, expect_row_count, gate
from colsift.quality.rules import NonNull, RowCount
from colsift.sources.lines import LINE_SCHEMA, parse_lines
from tests.support.frames import NAN, executed_plan, rows, sorted_rows, table


@pytest.fixture
def log(spark, tmp_path):
    return GateLog(spark, f"{tmp_path}/results")


def test_failed_rules_alert_innermost_first_and_return_input_unchanged(spark, log):
    df = table(spark, {"id int": range(30), "`user.id` int": [1] * 5})

    @expect_row_count(10)
    @assert_non_null(["id", "user.id"])
    def clicks(source_df):
        """The clicks."""
        return source_df

    with log:
        assert clicks(df) is df
    assert clicks.__doc__ == "The clicks."
    null_alert, row_count_alert = log.alerts().orderBy("position").collect()
    assert (null_alert.subject, null_alert.observed) == (
        "[DQ-FAIL] NULLs detected in clicks",
        25,
    )
    assert [json.loads(row)["user.id"] for row in null_alert.evidence] == [None] * 10
    assert null_alert.body.endswith("\n".join(null_alert.evidence))
    assert row_count_alert.subject == "[DQ-FAIL] Row count check in clicks"
    for expected_text in ("exactly 10", "rows: 30", spark.sparkContext.applicationId):
        assert expected_text in row_count_alert.body


def test_stacked_rules_share_one_scan(spark):
    def count_jobs(job_group, loader):
        spark.sparkContext.setJobGroup(job_group, job_group)
        loader()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    single = assert_non_null(["id"])(lambda: spark.range(100))
    stacked = expect_row_count(lambda n_rows: n_rows > 1)(expect_row_count(100)(single))
    assert count_jobs("stacked", stacked) == count_jobs("single", single)


def test_non_null_fails_only_on_nulls_or_missing_columns(spark):
    df = table(spark, {"x double": [NAN], "text string": [""], "gap int": []})
    rules = [NonNull(["x", "text"]), NonNull([]), NonNull(["gap"]), NonNull(["absent"])]
    outcomes = [
        (outcome.observed, outcome.passed) for outcome in gate(df, "load", rules)
    ]
    assert outcomes == [(0, True), (0, True), (1, False), (None, False)]


def test_notifier_error_does_not_fail_job(spark, log):
    log.notify = Mock(side_effect=ConnectionError)
    with log:
        gate(spark.range(3), "load", [RowCount(3), RowCount(4)])
    assert log.notify.call_count == 1
    assert sorted_rows(log.results(), "position", "passed") == [(1, True), (2, False)]


def test_results_are_appended_even_if_job_fails_later(spark, log):
    assert rows(log.results()) == []
    for loader in ("first", "second"):
        with pytest.raises(InterruptedError), log:
            gate(spark.range(3), loader, [RowCount(4)])
            raise InterruptedError
    assert sorted_rows(log.alerts(), "loader") == [("first",), ("second",)]


def test_assert_non_null_rejects_bare_string():
    with pytest.raises(TypeError, match="list of names"):
        assert_non_null("user_id")


def test_single_file_is_read_as_strings_and_validated(spark, tmp_path, log):
    (tmp_path / "in.csv").write_text(
        "c1,c2,c3,c4,c5\n" + "1,NA,2,x,y\n" * 9 + "1,,2,x,y\n"
    )
    with log:
        assert rows(delivery(spark, f"{tmp_path}/in.csv"))[0] == (
            "1",
            "NA",
            "2",
            "x",
            "y",
        )
    outcomes = sorted_rows(log.results(), "rule", "observed", "passed")
    assert outcomes == [("non_null", 1, False), ("row_count", 10, True)]


def test_each_input_file_is_validated_independently(spark, tmp_path, log):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    for name, body in {
        "good": "1,a\n2,b\n",
        "empty": "",
        "runaway": "1,\n" * 500,
    }.items():
        (landing_dir / name).write_text(f"c1,c2\n{body}")
    log.notify = Mock()
    result = load_gated_folder(str(landing_dir), ["c1", "c2"], RowCount(2), log)
    sent_subjects = sorted(
        (call.args[0].subject,) for call in log.notify.call_args_list
    )
    assert sent_subjects == sorted_rows(log.alerts(), "subject")
    assert result.rows.count() == 502
    n_alerts = dict(rows(result.verdicts, "file_name", "n_alerts"))
    assert n_alerts == {"good": 0, "empty": 1, "runaway": 2}
    assert sorted_rows(
        log.alerts().selectExpr("loader", "rule", "observed", "size(evidence)")
    ) == [
        ("empty", "row_count", 0, 0),
        ("runaway", "non_null", 500, 10),
        ("runaway", "row_count", 500, 0),
    ]


def test_zero_byte_file_triggers_alert(tmp_path, log):
    (tmp_path / "drop").mkdir()
    for name, content in {"a+b c%41.csv": "c1\nx\n", "cut off.csv": ""}.items():
        (tmp_path / "drop" / name).write_text(content)
    result = load_gated_folder(f"{tmp_path}/drop", ["c1"], RowCount(1), log)
    n_alerts = dict(rows(result.verdicts, "file_name", "n_alerts"))
    assert n_alerts == {"a+b c%41.csv": 0, "cut off.csv": 1}


def test_alerts_from_other_threads_are_saved_and_sent_immediately(spark, log):
    log.notify = Mock()
    loader = expect_row_count(4)(lambda: spark.range(3))
    with log:
        run_concurrently(spark, loader, loader, loader)
        assert log.alerts().count() == log.notify.call_count == 3


def test_file_validator_parses_each_line_once_per_scan(spark, tmp_path):
    spark.createDataFrame([("a", 2, '"x",')], LINE_SCHEMA).write.parquet(
        f"{tmp_path}/lines"
    )
    columns = ["c1", "c2", "c3", "c4", "c5"]
    parsed_df = parse_lines(spark.read.parquet(f"{tmp_path}/lines"), columns)
    physical_plan = executed_plan(
        build_file_validator(columns, RowCount(1)).tally(parsed_df)
    )
    assert (
        physical_plan.count("regexp_extract_all")
        == physical_plan.count("FileScan")
        == 2
    )
