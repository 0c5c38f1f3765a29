"""Diagnostics for non-null rules: null counts per column and sample invalid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsift.frames import resolve_columns, create_local_df
from colsift.functions.sqltext import count_true, names_where, quoted
from colsift.quality.gates import gate, report
from colsift.quality.rules import NonNull

ALL_COLUMNS = "*"

_COUNTS_SCHEMA = "column_name string, n_rows bigint, n_null bigint, n_only_null bigint"


def validate_and_count_nulls(
    df: DataFrame, loader_name: str, columns: Sequence[str]
) -> DataFrame:
    """Validate that ``columns`` are non-null and count the nulls in each, in the same scan.

    ``n_only_null`` counts rows where the column is the only null, so fixing that column alone would
    make them valid. The ``*`` row counts rows with any null and rows with exactly one.
    """
    rule = NonNull(resolve_columns(df, columns))
    predicates = {name: f"{quoted(name)} IS NULL" for name in rule.columns}
    flagged_df = df.selectExpr(
        *map(quoted, rule.columns), f"{count_true(predicates.values())} AS _n_null"
    )
    predicates[ALL_COLUMNS] = "_n_null > 0"
    agg_exprs = (
        f"array(count_if({p}), count_if({p} AND _n_null = 1))"
        for p in predicates.values()
    )
    [(n_rows, *counts)] = flagged_df.selectExpr("count(1)", *agg_exprs).collect()

    n_invalid, _ = counts[-1]
    report(rule.judge(df, loader_name, 1, n_invalid))
    rows = (
        (name, n_rows, *null_counts) for name, null_counts in zip(predicates, counts)
    )
    counts_df = create_local_df(df.sparkSession, rows, _COUNTS_SCHEMA)
    return counts_df.selectExpr("*", "n_null = 0 AS passed")


def validate_and_sample_nulls(
    df: DataFrame, loader_name: str, columns: Sequence[str]
) -> DataFrame:
    """Validate that ``columns`` are non-null and return the alert's sample rows as a DataFrame.

    Each row includes a 1-based index (``slot``), the total invalid count and its ``null_columns``.
    """
    [result] = gate(df, loader_name, [NonNull(resolve_columns(df, columns))])
    rows = (
        (index, result.observed, row)
        for index, row in enumerate(result.evidence, start=1)
    )
    samples_df = create_local_df(
        df.sparkSession, rows, "slot int, n_offending bigint, offender string"
    )
    null_columns = names_where(
        {name: f"offender.{quoted(name)} IS NULL" for name in columns}
    )
    return samples_df.withColumn(
        "offender", F.from_json("offender", df.schema)
    ).selectExpr("slot", "n_offending", "offender.*", f"{null_columns} AS null_columns")
