"""File sources, checkpointing and trigger configuration shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from colsift.sources.folders import is_file
from colsift.sources.lines import read_lines_with_offsets
from colsift.sources.numbered import NumberedParts


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and new Parquet files at ``path`` as a stream."""
    if is_file(spark, path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    return reader.options(**_rate_limit_options(files_per_batch)).parquet(path)


def read_lines_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``path`` with :func:`read_lines_with_offsets`; a file never spans micro-batches."""
    return read_lines_with_offsets(
        spark.readStream.options(**_rate_limit_options(files_per_batch)), path
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``folder``.

    A new instance with the same ``folder`` resumes from the existing checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def start(
        self, stream_df: DataFrame, interval: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if None."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def drain(self, stream_df: DataFrame) -> Self:
        """Process all currently available data and block until the query terminates."""
        self.start(stream_df, interval=None).awaitTermination()
        return self

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _batch_table(self, name: str, schema: StructType | str) -> NumberedParts:
        return NumberedParts(self.spark, f"{self.folder}/{name}", schema)


def commit_stateful_batch(
    table: NumberedParts, batch_id: int, batch_df: DataFrame
) -> None:
    """Commit the output of a streaming aggregation to ``table``.

    The state store is only updated when the batch is evaluated, so a replayed batch that is
    already committed is written to the ``noop`` sink.
    """
    if not table.commit(batch_id, batch_df):
        batch_df.write.format("noop").mode("append").save()


def _rate_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
