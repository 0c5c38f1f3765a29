"""Validate many batches at once, such as every file in a directory or every day of a history.

Each batch is a group within one DataFrame. A single aggregation computes the counts for any number
of groups, and the results are not collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsift.frames import aggregate
from colsift.functions.sqltext import literal, quoted
from colsift.quality.rules import MAX_SAMPLE_ROWS, NonNull, RowCount, Rule, row_as_json


@dataclass(frozen=True)
class GroupValidator:
    """Applies a non-null rule and then a row count rule to each group of the ``by`` columns.

    The ``row_count`` predicate receives a Column, so it must combine comparisons with ``&`` and
    ``|``. Only rows matching the SQL predicate ``counted`` are checked. Other rows act as
    placeholders for their group, so that empty batches are validated too.
    """

    by: Sequence[str]
    non_null: NonNull
    row_count: RowCount
    counted: str = "true"

    def counts(self, df: DataFrame) -> DataFrame:
        """Count rows (``n_rows``) and non-null rule violations (``n_null_rows``) per group."""
        return aggregate(
            df,
            self.by,
            n_rows=f"count_if({self.counted})",
            n_null_rows=f"count_if({self._offends})",
        )

    def tally(self, df: DataFrame) -> DataFrame:
        """Return :meth:`counts` with up to ten sample invalid rows per group in ``evidence``."""
        group_keys = ", ".join(map(quoted, self.by))
        # Spark pushes the rank limit below the shuffle, so even a very large group shuffles at
        # most ten rows per task.
        samples = (
            df.filter(self._offends)
            .selectExpr(*map(quoted, self.by), f"{row_as_json('*')} AS example")
            .selectExpr(
                "*",
                f"row_number() OVER (PARTITION BY {group_keys} ORDER BY example) AS slot",
            )
            .filter(f"slot <= {MAX_SAMPLE_ROWS}")
            .selectExpr(*map(quoted, self.by), "array(example) AS evidence")
        )
        return self.merge(
            self.counts(df).unionByName(samples, allowMissingColumns=True)
        )

    def merge(self, metrics: DataFrame, **extra_aggs: str) -> DataFrame:
        """Combine partial metrics for each group and compute any ``extra_aggs``."""
        return aggregate(
            metrics,
            self.by,
            n_rows="sum(n_rows)",
            n_null_rows="sum(n_null_rows)",
            evidence=f"slice(sort_array(flatten(collect_list(evidence))), 1, {MAX_SAMPLE_ROWS})",
            **extra_aggs,
        )

    def verdicts(self, metrics: DataFrame) -> DataFrame:
        """Add ``non_null_ok``, ``row_count_ok`` and the number of failed rules to ``metrics``."""
        status_df = metrics.withColumns(
            {
                "non_null_ok": F.expr("n_null_rows = 0"),
                "row_count_ok": self.row_count.holds(F.col("n_rows")),
            }
        )
        return status_df.selectExpr(
            "*", "int(NOT non_null_ok) + int(NOT row_count_ok) AS n_alerts"
        )

    def outcomes(self, metrics: DataFrame) -> DataFrame:
        """Return two results per group for a ``GateLog``, with the group key as the loader name."""
        name_parts = ", ".join(
            f"coalesce(string({quoted(key)}), 'null')" for key in self.by
        )
        status_df = self.verdicts(metrics).selectExpr(
            "*", f"concat_ws('/', {name_parts}) AS loader"
        )
        app_id = literal(metrics.sparkSession.sparkContext.applicationId)
        samples_expr = r"array_join(evidence, '\n')"
        null_result = _outcome(
            self.non_null, 1, "n_null_rows", samples_expr, "evidence"
        )
        count_result = _outcome(self.row_count, 2, "n_rows", app_id, "array()")
        return status_df.selectExpr(
            "loader", f"inline(array({null_result}, {count_result}))"
        )

    @property
    def _offends(self) -> str:
        return f"({self.counted}) AND {self.non_null.offends}"


def _outcome(
    rule: Rule, position: int, observed: str, detail: str, samples: str
) -> str:
    passed = f"{rule.name}_ok"
    expected = literal(rule.expected)
    body = f"format_string({literal(rule.body)}, {expected}, {observed}, {detail})"
    return f"""named_struct(
        'rule', {literal(rule.name)},
        'position', {position},
        'expected', {expected},
        'observed', {observed},
        'passed', {passed},
        'subject', if({passed}, NULL, format_string({literal(rule.subject)}, loader)),
        'body', if({passed}, NULL, {body}),
        'evidence', {samples})"""
