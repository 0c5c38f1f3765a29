"""Streaming data quality checks. Tables are committed per batch, so replays are idempotent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from colsift.frames import aggregate, create_local_df
from colsift.functions.sqltext import quoted
from colsift.quality.deliveries import build_file_validator
from colsift.quality.gates import Notifier, TableNotifier, deliver, send_alerts, report
from colsift.quality.rules import RULE_RESULT_SCHEMA, NonNull, RowCount
from colsift.sources.lines import number_lines, parse_lines
from colsift.sources.numbered import NumberedParts
from colsift.streaming.base import StreamJob

_DAY_SCHEMA = "event_day date, n_rows bigint, n_null_rows bigint"
_PENDING_FILE_SCHEMA = """file_name string, n_rows bigint, n_null_rows bigint, evidence array<string>,
    n_lines bigint, n_due bigint"""
_IS_COMPLETE = "coalesce(n_lines >= n_due, false)"
_COUNT_AGGREGATES = {"n_rows": "sum(n_rows)", "n_null_rows": "sum(n_null_rows)"}


class EventValidationStream(StreamJob):
    """Writes events of ``schema`` unchanged, alerts per batch and maintains totals by event day.

    Totals take only one row per day, so there is no watermark and late events are never dropped.
    ``notify`` is called for each alert, and again if its batch is replayed after a restart.

    Attributes:
        rows: The input events.
        batch_counts: Row counts and ``non_null`` violation counts per batch and day.
        alerts: One rule result, with evidence, for each batch that violates ``non_null``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        *,
        loader: str,
        event_time: str,
        non_null: NonNull,
        row_count: RowCount,
        notify: Notifier | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.loader = loader
        self.event_time = event_time
        self.non_null = non_null
        self.row_count = row_count
        self.notify = notify
        self.rows = self._batch_table("rows", schema)
        self.batch_counts = self._batch_table(
            "batch_counts", f"batch bigint, {_DAY_SCHEMA}"
        )
        self.alerts = self._batch_table("alerts", f"batch bigint, {RULE_RESULT_SCHEMA}")
        self._totals = self._batch_table("totals", _DAY_SCHEMA)

    def daily_totals(self) -> DataFrame:
        """Return running totals, with ``non_null_ok`` per day and a stream-wide ``total_ok``."""
        totals_df = self._totals.latest()
        n_rows = totals_df.selectExpr("sum(n_rows)").first()[0] or 0
        total_ok = bool(self.row_count.holds(n_rows))
        return totals_df.selectExpr(
            "*", "n_null_rows = 0 AS non_null_ok", f"{total_ok} AS total_ok"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._gate_batch)

    def _gate_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rows.commit(batch_id, batch_df)
        flagged_df = batch_df.selectExpr(
            f"bigint({batch_id}) AS batch",
            f"date({quoted(self.event_time)}) AS event_day",
            f"{self.non_null.offends} AS offends",
        )
        self.batch_counts.commit(
            batch_id,
            aggregate(
                flagged_df,
                ["batch", "event_day"],
                n_rows="count(1)",
                n_null_rows="count_if(offends)",
            ),
        )

        daily_counts_df = self.batch_counts.read([batch_id]).drop("batch")
        if n_violations := daily_counts_df.selectExpr("sum(n_null_rows)").first()[0]:
            alert = report(self.non_null.judge(batch_df, self.loader, 1, n_violations))
            deliver(alert, self.notify)
            row = (batch_id, *astuple(alert))
            self.alerts.commit(
                batch_id, create_local_df(self.spark, [row], self.alerts.schema)
            )
        combined_df = self._totals.latest(before=batch_id).unionByName(daily_counts_df)
        self._totals.commit(
            batch_id, aggregate(combined_df, ["event_day"], **_COUNT_AGGREGATES)
        )


class FileValidationStream(StreamJob):
    """Raises null and row-count alerts once per CSV file as it arrives in a landing directory.

    Expects input from ``read_lines_stream``, where a file never spans micro-batches. The notifiers
    work as in :class:`GateLog` and are called again if a batch is replayed after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str],
        row_count: RowCount,
        notify: Notifier | None = None,
        notify_all: TableNotifier | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.columns = columns
        self.notify = notify
        self.notify_all = notify_all
        self._gate = build_file_validator(columns, row_count)
        self._alerts = self._batch_table("alerts", RULE_RESULT_SCHEMA)

    def alerts(self) -> DataFrame:
        """Return the append-only alert log; ``loader`` holds the file name."""
        return self._alerts.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._take_batch)

    def _take_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        self._judge(
            self._gate.tally(parse_lines(number_lines(lines_df), self.columns)),
            batch_id,
        )

    def _judge(self, file_stats_df: DataFrame, part_number: int) -> None:
        self._alerts.commit(
            part_number, self._gate.outcomes(file_stats_df).filter("NOT passed")
        )
        send_alerts(self._alerts.read([part_number]), self.notify, self.notify_all)


class MultiBatchFileValidationStream(FileValidationStream):
    """A :class:`FileValidationStream` for numbered lines, where a file may span multiple batches.

    A file is validated once it is known to be complete. If the producer sends an EOF marker (a null
    ``line`` whose ``line_no`` is the line count), that happens in the batch that completes the
    file. Otherwise it happens at the next :meth:`close`. Until then only per-file statistics are
    accumulated, and these are the only state carried between batches.
    """

    @cached_property
    def _open_files(self) -> NumberedParts:
        return self._batch_table("open_files", _PENDING_FILE_SCHEMA)

    def provisional_verdicts(self) -> DataFrame:
        """Return validation results for the pending files as if they were complete."""
        return self._gate.verdicts(self._open_after(self._open_files.last_number()))

    def close(self) -> Self:
        """Mark the pending files as complete and validate them; the stream must not be running.

        Late-arriving lines for a closed file do not cause it to be validated again.
        """
        last_batch_id = self._open_files.last_number()
        if last_batch_id is not None and not self._alerts.has(
            _closing_part_number(last_batch_id)
        ):
            closed_batch_ids = [
                number // 2 for number in self._alerts.numbers() if number % 2
            ]
            closed_df = self._open_files.read(closed_batch_ids)
            pending_df = self._open_after(last_batch_id).join(
                closed_df, "file_name", "left_anti"
            )
            self._judge(pending_df, _closing_part_number(last_batch_id))
        return self

    def _take_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        expected_lines_sql = "max(if(line IS NULL, line_no, NULL))"
        progress_df = aggregate(
            lines_df, ["file_name"], n_lines="count(line)", n_due=expected_lines_sql
        )
        state_df = self._open_after(self._open_files.last_number(before=batch_id))
        for updates_df in (
            self._gate.tally(parse_lines(lines_df.dropna(), self.columns)),
            progress_df,
        ):
            state_df = state_df.unionByName(updates_df, allowMissingColumns=True)
        merged_df = self._gate.merge(
            state_df, n_lines="sum(n_lines)", n_due="max(n_due)"
        )
        self._open_files.commit(batch_id, merged_df)
        self._judge(
            self._open_files.read([batch_id]).filter(_IS_COMPLETE), 2 * batch_id
        )

    def _open_after(self, batch_id: int | None) -> DataFrame:
        no_pending = batch_id is None or self._alerts.has(
            _closing_part_number(batch_id)
        )
        return self._open_files.read([] if no_pending else [batch_id]).filter(
            f"NOT {_IS_COMPLETE}"
        )


def _closing_part_number(batch_id: int) -> int:
    """Return the odd alert partition for a close after ``batch_id``; batches use even numbers."""
    return 2 * batch_id + 1
