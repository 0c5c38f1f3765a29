"""Measure the storage savings of a reduction from Parquet footers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame

from colsift.frames import aggregate, create_local_df
from colsift.plans.reduce import Reduction

# Aggregate each column's sizes at three levels: column, outcome and total.
_SCOPES_SQL = """stack(3,
    'column', outcome, column_name,
    'outcome', outcome, NULL,
    'total', NULL, NULL) AS (scope, outcome, column_name)"""
_SIZE_COLUMNS = ("bytes_before", "bytes_after", "encoded_before", "encoded_after")


def stored_bytes(df: DataFrame) -> DataFrame:
    """Return ``compressed`` and ``encoded`` bytes per column for the Parquet files behind ``df``.

    Spark cannot query footers, so tasks read them with Arrow; no data pages are read. Arrow must
    be able to access the file system from the executors (local, HDFS, S3, GCS or Azure).
    """
    columns = set(df.columns)

    # Nested so it is pickled by value and executors do not need this package installed.
    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            file_system, path = pyarrow.fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )
            footer = pyarrow.parquet.read_metadata(path, filesystem=file_system)
            for row_group in map(footer.row_group, range(footer.num_row_groups)):
                chunks = [
                    row_group.column(index) for index in range(row_group.num_columns)
                ]
                leaf_paths = [chunk.path_in_schema for chunk in chunks]
                names = [
                    leaf if leaf in columns else leaf.partition(".")[0]
                    for leaf in leaf_paths
                ]
                yield pa.record_batch(
                    {
                        "column_name": names,
                        "compressed": [chunk.total_compressed_size for chunk in chunks],
                        "encoded": [chunk.total_uncompressed_size for chunk in chunks],
                    }
                )

    files = create_local_df(df.sparkSession, zip(df.inputFiles()), "uri string")
    sizes = files.mapInArrow(
        read_footers, "column_name string, compressed bigint, encoded bigint"
    )
    return aggregate(
        sizes, ["column_name"], compressed="sum(compressed)", encoded="sum(encoded)"
    )


def storage_saving(source: DataFrame, reduction: Reduction) -> DataFrame:
    """Compare storage size before and after a reduction by ``scope``: column, outcome and total.

    ``bytes_saved`` includes the effect of the codec change if ``source`` used a different codec.
    The ``encoded`` sizes are uncompressed, so they isolate the effect of the rules.
    """
    column_stats = reduction.outcomes()
    for stage, df in {"before": source, "after": reduction.data}.items():
        sizes = stored_bytes(df).toDF(
            "column_name", f"bytes_{stage}", f"encoded_{stage}"
        )
        column_stats = column_stats.join(sizes, "column_name", "left")
    totals = aggregate(
        column_stats.fillna(0).selectExpr(_SCOPES_SQL, *_SIZE_COLUMNS),
        ["scope", "outcome", "column_name"],
        n_columns="int(count(1))",
        **{size_col: f"sum({size_col})" for size_col in _SIZE_COLUMNS},
    )
    return totals.selectExpr(
        "*",
        "bytes_before - bytes_after AS bytes_saved",
        "try_divide(bytes_before - bytes_after, bytes_before) AS saved_share",
    )
