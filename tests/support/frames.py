"""Helpers for building small DataFrames from column values and collecting results."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from colsift.frames import create_local_df

NAN, INF = float("nan"), float("inf")


def table(spark: SparkSession, columns: Mapping[str, Sequence]) -> DataFrame:
    """Create a DataFrame from ``{"name type": values}``, padding shorter columns with nulls."""
    return create_local_df(spark, zip_longest(*columns.values()), ", ".join(columns))


def expand_counts(counts: Mapping[object, int]) -> list:
    """Return a list with each key repeated according to its count."""
    return [value for value, count in counts.items() for _ in range(count)]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples without sorting, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Return :func:`rows` sorted in ascending order, nulls last."""
    return sorted(
        rows(df, *columns), key=lambda row: [(value is None, value) for value in row]
    )


def by_column(report_df: DataFrame, *metrics: str) -> dict:
    """Map each ``column_name`` in a report to its metric value, or a tuple for multiple metrics."""
    records = rows(report_df, "column_name", *metrics)
    return {
        name: values[0] if len(values) == 1 else tuple(values)
        for name, *values in records
    }


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def scanned_columns(plan: str) -> list[str]:
    """Return the sorted column names a physical plan reads from files, repeated once per scan."""
    return sorted(
        re.findall(r"(\w+)#\d+", " ".join(re.findall(r"FileScan \w+ \[(.*?)\]", plan)))
    )
