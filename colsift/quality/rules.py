"""Define data quality rules and evaluate any number of them in a single scan.

A rule's ``subject`` and ``body`` are templates used by both Python and Spark's ``format_string``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from colsift.functions.sqltext import quoted

MAX_SAMPLE_ROWS = 10

RULE_RESULT_SCHEMA = (
    "loader string, rule string, position int, expected string, observed bigint, passed boolean,"
    " subject string, body string, evidence array<string>"
)


@dataclass(frozen=True)
class Outcome:
    """The result of one rule on one batch. Failed results include an alert subject and body."""

    loader: str
    rule: str
    position: int
    expected: str
    observed: int | None
    passed: bool
    subject: str | None = None
    body: str | None = None
    evidence: tuple[str, ...] = ()


class NonNull:
    """Requires ``columns`` to have no nulls. NaN and empty strings do not count as null."""

    name = "non_null"
    subject = "[DQ-FAIL] NULLs detected in %s"
    body = "Rows with a null in %s: %d\nExamples:\n%s"

    def __init__(self, columns: Iterable[str]) -> None:
        if isinstance(columns, str):
            raise TypeError("columns must be a list of names, not one string")
        self.columns = list(dict.fromkeys(columns))
        self.expected = ", ".join(self.columns)

    @property
    def offends(self) -> str:
        """SQL predicate matching rows that violate the rule."""
        predicates = [f"{quoted(name)} IS NULL" for name in self.columns]
        return f"({' OR '.join(predicates)})" if predicates else "false"

    def measure(self, df: DataFrame) -> str:
        """Return a SQL aggregate that counts invalid rows, or is null if a column is missing."""
        return "bigint(NULL)" if self._absent(df) else f"count_if({self.offends})"

    def judge(
        self, df: DataFrame, loader_name: str, position: int, observed: int | None
    ) -> Outcome:
        """Build the result for the observed value. Sample rows are fetched only on failure."""
        fields = (loader_name, self.name, position, self.expected, observed)
        if observed == 0:
            return Outcome(*fields, passed=True)
        if observed is None:
            body = f"Mandatory columns are absent: {', '.join(self._absent(df))}"
            return Outcome(*fields, False, self.subject % loader_name, body)
        invalid_df = df.filter(self.offends).selectExpr(row_as_json("*"))
        samples = tuple(
            row[0] for row in invalid_df.take(min(observed, MAX_SAMPLE_ROWS))
        )
        body = self.body % (self.expected, observed, "\n".join(samples))
        return Outcome(*fields, False, self.subject % loader_name, body, samples)

    def _absent(self, df: DataFrame) -> list[str]:
        existing_columns = {name.lower() for name in df.columns}
        return [name for name in self.columns if name.lower() not in existing_columns]


class RowCount:
    """Requires the row count to equal ``expected``, or to satisfy it if it is a predicate.

    ``description`` explains the expectation in alerts.
    """

    name = "row_count"
    subject = "[DQ-FAIL] Row count check in %s"
    body = "Expected rows: %s\nObserved rows: %d\nApplication: %s"

    def __init__(
        self, expected: int | Callable[[int], bool], description: str | None = None
    ) -> None:
        if callable(expected):
            self.holds = expected
            self.expected = (
                description or f"accepted by {getattr(expected, '__name__', expected)}"
            )
        else:
            self.holds = lambda n_rows: n_rows == expected
            self.expected = description or f"exactly {expected}"

    @classmethod
    def above(cls, threshold: int) -> RowCount:
        """Create a rule that requires more than ``threshold`` rows."""
        return cls(lambda n_rows: n_rows > threshold, f"more than {threshold}")

    def measure(self, df: DataFrame) -> str:
        """Return a SQL aggregate that counts rows."""
        return "count(1)"

    def judge(
        self, df: DataFrame, loader_name: str, position: int, observed: int
    ) -> Outcome:
        """Build the result for the observed row count."""
        fields = (loader_name, self.name, position, self.expected, observed)
        if self.holds(observed):
            return Outcome(*fields, passed=True)
        body = self.body % (
            self.expected,
            observed,
            df.sparkSession.sparkContext.applicationId,
        )
        return Outcome(*fields, False, self.subject % loader_name, body)


Rule = NonNull | RowCount


def evaluate_rules(
    df: DataFrame, loader_name: str, rules: Sequence[Rule]
) -> list[Outcome]:
    """Evaluate ``rules`` on ``df`` in a single aggregation and return the results in order."""
    if not rules:
        return []
    [metrics] = df.selectExpr(
        *(rule.measure(df) for rule in rules), "count(1)"
    ).collect()
    return [
        rule.judge(df, loader_name, position, observed)
        for position, (rule, observed) in enumerate(zip(rules, metrics), start=1)
    ]


def row_as_json(columns: str) -> str:
    """Return a SQL expression that serializes ``columns`` to JSON, including null fields."""
    return f"to_json(struct({columns}), map('ignoreNullFields', 'false'))"
