"""Helpers for creating, projecting, combining and estimating the size of DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from colsift.functions.sqltext import quoted

# Spark's default maximum input split size per task.
SPLIT_BYTES = 128 * 2**20


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_report(report_df: DataFrame) -> DataFrame:
    """Materialize a small report (a few rows per column) on the driver to avoid recomputation."""
    return report_df.sparkSession.createDataFrame(report_df.toArrow(), report_df.schema)


def resolve_columns(df: DataFrame, columns: Iterable[str] | None) -> list[str]:
    """Return deduplicated ``columns``, or all columns if None; raise on unknown names."""
    if columns is None:
        return df.columns
    selected = list(dict.fromkeys(columns))
    if unknown := sorted(set(selected) - set(df.columns)):
        raise ValueError(f"unknown columns: {', '.join(unknown)}")
    return selected


def select_columns(df: DataFrame, columns: Iterable[str] | None) -> DataFrame:
    """Select ``columns`` in the given order, pruning the others from the underlying scan."""
    return (
        df
        if columns is None
        else df.selectExpr(*map(quoted, resolve_columns(df, columns)))
    )


def get_columns_by_type(df: DataFrame, *dtypes: str) -> list[str]:
    """Return the names of the columns whose type is in ``dtypes``, in schema order."""
    return [name for name, dtype in df.dtypes if dtype in dtypes]


def rewrite_columns(df: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    return df.selectExpr(
        *(
            (
                f"{column_exprs[name]} AS {quoted(name)}"
                if name in column_exprs
                else quoted(name)
            )
            for name in df.columns
        )
    )


def aggregate(df: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group ``df`` by the columns ``keys`` and compute named SQL aggregates."""
    grouped = df.groupBy(*(F.expr(quoted(key)) for key in keys))
    return grouped.agg(
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in agg_exprs.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_columnar(df: DataFrame) -> bool:
    """Return whether ``df`` is a batch read of a columnar file format (Parquet or ORC)."""
    source = df._jdf.queryExecution().analyzed().collectLeaves().head()
    is_file_scan = source.nodeName() == "LogicalRelation" and not df.isStreaming
    return is_file_scan and source.relation().toString().lower() in ("parquet", "orc")


def has_enough_splits(df: DataFrame) -> bool:
    """Return whether ``df`` has enough files or bytes for at least one input split per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        len(df._jdf.inputFiles()) >= n_cores
        or estimated_bytes(df) >= n_cores * SPLIT_BYTES
    )
