"""Helpers for running NumPy and Arrow code over a DataFrame in slices of a few megabytes."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from colsift.llm.common.arrays import get_list_offsets, get_run_offsets, unpack_binary
from colsift.llm.common.columns import column

SLICE_BYTES = 4 * 2**20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

type Columns = Sequence[pa.Array | np.ndarray]


def map_slices(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Apply ``func`` to each slice of ``df``, passing one Arrow array per column."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (func(*batch.columns) for batch in _iter_slices(batches))

    return map_batches(df, process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Columns],
    schema: str,
    drop_cols: Iterable[str] = (),
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` by applying ``func`` to ``input_cols``.

    ``func`` must return one row per input row, in order. New columns replace existing columns of
    the same name, and ``drop_cols`` are dropped.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = df.drop(*added_schema.names, *drop_cols).schema.toNullable()
    n_passthrough = len(passthrough_schema)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _iter_slices(batches):
            yield [
                *batch.columns[:n_passthrough],
                *func(*batch.columns[n_passthrough:]),
            ]

    selected_cols = [*map(column, passthrough_schema.names), *input_cols]
    aliased_df = df.select(*(col.alias(f"c{i}") for i, col in enumerate(selected_cols)))
    return map_batches(
        aliased_df, process_partition, StructType([*passthrough_schema, *added_schema])
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, for sequential processing."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in _iter_slices(batches)
            for row in zip(*batch.to_pydict().values())
        )
        buffer, buffer_bytes = [], 0
        for row in func(rows):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= SLICE_BYTES:
                yield pa.array(buffer, row_type).flatten()
                buffer, buffer_bytes = [], 0
        yield pa.array(buffer, row_type).flatten()

    return map_batches(df, process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow record batches."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns[0]):
                yield pa.record_batch(list(columns), names)
        # Python workers are reused across tasks, so release this task's unused memory.
        pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive rows by the integer columns ``keys`` and yield each group's slices."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_arrays = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(get_run_offsets(*key_arrays)):
                yield tuple(key_array[start] for key_array in key_arrays), batch[
                    start:end
                ]

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield [batch_slice for _, batch_slice in group]


def prepare_workers(spark: SparkSession) -> None:
    """Add this library to the workers' ``PYTHONPATH`` and limit Arrow batches to ``SLICE_BYTES``.

    Spark's default batches of text are many times larger and are held in both the JVM and the
    Python worker. A batch size already configured on the session is left unchanged.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, SLICE_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[3]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def _iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_BYTES``, exceeding it by at most one row."""
    for batch in batches:
        row_offsets = sum(map(_get_byte_offsets, batch.columns))[:-1]
        for start, end in pairwise(get_run_offsets(row_offsets // SLICE_BYTES)):
            yield batch[start:end]


def _get_byte_offsets(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        offsets = get_list_offsets(values)
        if pa.types.is_primitive(values.type.value_type):
            return 8 * offsets
        return _get_byte_offsets(values.flatten())[offsets]
    if values.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return unpack_binary(values)[1]
    return 8 * np.arange(len(values) + 1)
