"""Write a table, sorted by key, as numbered Parquet files with a fixed number of rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from colsift.frames import select_columns
from colsift.functions.sqltext import literal, quoted
from colsift.operators.ordering import number_rows, range_index
from colsift.sources.folders import publish_overwrite
from colsift.sources.parquet import compact_writer

CHUNK_ROWS = 5_000

# A run is a range partition of whole chunks, sorted and written by one task.
_ROWS_PER_RUN = 2_000_000
_MAX_RUNS = 100_000
# Spark pads a task's per-directory file counter to three digits; more files would sort incorrectly.
_CHUNKS_PER_FOLDER = 1_000
_FILE_COUNTER = r"\.c(\d{3})\."


def write_numbered_chunks(
    df: DataFrame, key: str, path: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Write ``df`` by ascending ``key`` (unique and non-null) as files of ``chunk_rows`` rows.

    Each ``<path>/first_chunk=<n>`` directory holds up to 1,000 files starting at chunk *n*, and all
    paths sort in chunk order. Returns the written rows with the ``chunk_no`` of their file.

    Only the keys are ranked to find the partition boundaries. The full rows are shuffled once.
    """
    if chunk_rows < 1:
        raise ValueError("a chunk must hold at least one row")
    spark = df.sparkSession
    keys, n_rows = number_rows(select_columns(df, [key]).toDF("key"), ["key"])
    n_cores = spark.sparkContext.defaultParallelism
    n_runs = min(max(ceil(n_rows / _ROWS_PER_RUN), n_cores), _MAX_RUNS)
    rows_per_run = max(ceil(n_rows / n_runs / chunk_rows), 1) * chunk_rows
    run_starts = (
        keys.filter(f"rank > 0 AND rank % {rows_per_run} = 0")
        .select("rank", "key")
        .collect()
    )
    bounds = [start.key for start in sorted(run_starts)]

    row_index = f"row_number() OVER (PARTITION BY _run ORDER BY {quoted(key)}) - 1"
    chunk_offset = (
        f"({row_index}) div {_CHUNKS_PER_FOLDER * chunk_rows} * {_CHUNKS_PER_FOLDER}"
    )
    first_chunk = f"bigint(_run) * {rows_per_run // chunk_rows} + {chunk_offset}"
    chunked_df = (
        df.selectExpr("*", f"{range_index(quoted(key), bounds)} AS _run")
        .repartitionById(len(bounds) + 1, "_run")
        .selectExpr("* EXCEPT (_run)", f"lpad({first_chunk}, 12, '0') AS first_chunk")
        .sortWithinPartitions("first_chunk", quoted(key))
    )
    writer = compact_writer(chunked_df, chunk_rows).partitionBy("first_chunk")
    publish_overwrite(spark, path, writer.parquet)
    schema = StructType([*df.schema.fields, StructField("first_chunk", LongType())])
    file_index = f"int(regexp_extract(_metadata.file_name, {literal(_FILE_COUNTER)}))"
    written_df = spark.read.schema(schema).parquet(path)
    return written_df.selectExpr(
        "* EXCEPT (first_chunk)", f"first_chunk + {file_index} AS chunk_no"
    )
