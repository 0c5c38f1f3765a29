"""Parquet readers and writers. Output is written with zstd level 6 and column statistics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from colsift.frames import select_columns
from colsift.sources.folders import publish_overwrite, scratch_path

COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
}


def read_parquet(
    spark: SparkSession, path: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read a Parquet file or directory, optionally selecting a subset of columns."""
    return select_columns(spark.read.parquet(path), columns)


def compact_writer(df: DataFrame, rows_per_file: int | None = None) -> DataFrameWriter:
    """Return a writer with the library's compression options and an optional row limit per file."""
    if not df.columns:
        # Parquet requires at least one column; a null placeholder preserves the row count.
        df = df.selectExpr("boolean(NULL) AS no_columns")
    writer = df.write.options(**COMPRESSION_OPTIONS)
    return (
        writer.option("maxRecordsPerFile", rows_per_file) if rows_per_file else writer
    )


def write_parquet(
    df: DataFrame, path: str, rows_per_file: int | None = None
) -> DataFrame:
    """Overwrite the directory ``path`` with ``df`` and read the result back."""
    publish_overwrite(df.sparkSession, path, compact_writer(df, rows_per_file).parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialized(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory so executor loss cannot change it."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)
