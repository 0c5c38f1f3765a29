"""Attach validation rules to loaders and record their results.

@expect_row_count(lambda n: n > 1_000_000)
@assert_non_null(["user_id"])
def clicks():
    return spark.read.parquet(events).where("event_type = 'click'")

with GateLog(spark, results_path):
    df = clicks()
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from contextvars import ContextVar
from dataclasses import astuple
from functools import wraps
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from colsift.frames import create_local_df
from colsift.functions.sqltext import literal
from colsift.quality.rules import (
    RULE_RESULT_SCHEMA,
    NonNull,
    Outcome,
    RowCount,
    Rule,
    evaluate_rules,
)
from colsift.sources.folders import exists
from colsift.sources.parquet import compact_writer

logger = logging.getLogger(__name__)

Loader = Callable[..., DataFrame]
Notifier = Callable[[Outcome], object]
TableNotifier = Callable[[DataFrame], object]

RESULT_SCHEMA = f"{RULE_RESULT_SCHEMA}, application_id string, checked_at timestamp"

_active_log: ContextVar[GateLog | None] = ContextVar("open_gate_log", default=None)
# Maps each decorated function to its original loader and the rules attached so far.
_decorated_loaders: WeakKeyDictionary[Loader, tuple[Loader, tuple[Rule, ...]]] = (
    WeakKeyDictionary()
)


class GateLog:
    """An append-only Parquet table of validation results at ``path``.

    All checks inside its ``with`` block report to it. Failures are written immediately and then
    passed to ``notify``, e.g. to send an email or chat alert; passing results are buffered until
    the block exits. A DataFrame of alerts, such as those for many files, goes to ``notify_all`` if
    set, or else to ``notify`` row by row. Notifier exceptions are logged and do not fail the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        notify: Notifier | None = None,
        notify_all: TableNotifier | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.notify = notify
        self.notify_all = notify_all
        self._passed: list[Outcome] = []
        # Appends to the same path share a staging directory, so they must not run concurrently.
        self._appending = Lock()

    def __enter__(self) -> GateLog:
        self._token = _active_log.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _active_log.reset(self._token)
        if self._passed:
            self._append_few(self._passed)
            self._passed.clear()

    def record(self, result: Outcome) -> None:
        """Buffer a passing result, or write a failed one and send its alert."""
        if result.passed:
            self._passed.append(result)
        else:
            self._append_few([result])
            deliver(result, self.notify)

    def record_all(self, results_df: DataFrame) -> None:
        """Append a results DataFrame of any size and send alerts for the failures."""
        self._append(results_df)
        send_alerts(results_df.filter("NOT passed"), self.notify, self.notify_all)

    def results(self) -> DataFrame:
        """Return all results written so far, passed or failed."""
        if not exists(self.spark, self.path):
            return create_local_df(self.spark, [], RESULT_SCHEMA)
        return self.spark.read.schema(RESULT_SCHEMA).parquet(self.path)

    def alerts(self) -> DataFrame:
        """Return the failed :meth:`results`."""
        return self.results().filter("NOT passed")

    def _append_few(self, results: Sequence[Outcome]) -> None:
        self._append(
            create_local_df(
                self.spark, map(astuple, results), RULE_RESULT_SCHEMA
            ).coalesce(1)
        )

    def _append(self, results_df: DataFrame) -> None:
        app_id = literal(self.spark.sparkContext.applicationId)
        log_df = results_df.selectExpr(
            "*", f"{app_id} AS application_id", "current_timestamp() AS checked_at"
        )
        with self._appending:
            compact_writer(log_df).mode("append").parquet(self.path)


def gate(df: DataFrame, loader_name: str, rules: Sequence[Rule]) -> list[Outcome]:
    """Check ``rules`` on ``df``, log failures and report to the active :class:`GateLog`, if any."""
    return [report(result) for result in evaluate_rules(df, loader_name, rules)]


def report(result: Outcome) -> Outcome:
    """Log a warning if ``result`` failed, and record it in the active :class:`GateLog`, if any."""
    if not result.passed:
        # Do not log the body: its sample rows may contain PII.
        logger.warning("%s (observed: %s)", result.subject, result.observed)
    if log := _active_log.get():
        log.record(result)
    return result


def deliver(result: Outcome, notify: Notifier | None) -> None:
    """Send a failed result to ``notify``. A notification outage must not fail the job."""
    if notify and not result.passed:
        try:
            notify(result)
        except Exception:
            logger.exception("could not deliver the alert %r", result.subject)


def send_alerts(
    alerts: DataFrame, notify: Notifier | None, notify_all: TableNotifier | None
) -> None:
    """Send ``alerts`` to ``notify_all``, or else to ``notify``, fetching a partition at a time."""
    if notify_all:
        try:
            notify_all(alerts)
        except Exception:
            logger.exception("could not deliver a table of alerts")
    elif notify:
        for *fields, samples in alerts.toLocalIterator():
            deliver(Outcome(*fields, tuple(samples)), notify)


def validate_output(*rules: Rule) -> Callable[[Loader], Loader]:
    """Decorator that checks ``rules`` on a loader's output and returns it unchanged.

    Rules from stacked decorators are evaluated innermost first and share a single scan.
    """

    def decorate(func: Loader) -> Loader:
        loader, inner_rules = _decorated_loaders.get(func, (func, ()))
        all_rules = (*inner_rules, *rules)

        @wraps(loader)
        def gated_loader(*args: object, **kwargs: object) -> DataFrame:
            df = loader(*args, **kwargs)
            gate(df, gated_loader.__name__, all_rules)
            return df

        _decorated_loaders[gated_loader] = (loader, all_rules)
        return gated_loader

    return decorate


def assert_non_null(columns: Iterable[str]) -> Callable[[Loader], Loader]:
    """Decorator that alerts if the loader's output has a null in any of ``columns``."""
    return validate_output(NonNull(columns))


def expect_row_count(
    expected: int | Callable[[int], bool], description: str | None = None
) -> Callable[[Loader], Loader]:
    """Decorator that alerts unless the row count equals or satisfies ``expected``."""
    return validate_output(RowCount(expected, description))
