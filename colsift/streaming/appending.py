"""Streaming jobs that apply stateless row transformations and append to a Parquet table."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from colsift.frames import select_columns
from colsift.modeling.logistic import LogisticModel
from colsift.plans.plan import ReductionPlan
from colsift.sources.parquet import COMPRESSION_OPTIONS
from colsift.streaming.base import StreamJob


class _AppendingJob(StreamJob):
    """Appends to ``<folder>/data`` exactly once, using the metadata log of Spark's file sink."""

    _schema: StructType | None = None

    def data(self) -> DataFrame:
        """Return all rows appended so far."""
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(f"{self.folder}/data")

    @abstractmethod
    def _transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows to append."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        output_df = self._transform(stream_df)
        self._schema = output_df.schema
        writer = output_df.writeStream.format("parquet")
        return writer.options(path=f"{self.folder}/data", **COMPRESSION_OPTIONS)


class FixedPlanStream(_AppendingJob):
    """Applies the reduction plan stored at ``plan_path`` to incoming rows without refitting it.

    The ``carry`` columns pass through unchanged. Values that do not fit the plan become null or
    ``OTHER``, and ``n_lost`` counts the integer and boolean values set to null in each row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        plan_path: str,
        carry: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, folder)
        self.plan = ReductionPlan.load(spark, plan_path)
        self.carry = carry

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return self.plan.apply(stream_df, carry=self.carry, lost_count="n_lost")


class ScoringStream(_AppendingJob):
    """Scores incoming rows with the model stored at ``model_path``.

    The output contains the ``carry`` passthrough columns, ``n_unseen`` and ``probability``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model_path: str, carry: Sequence[str]
    ) -> None:
        super().__init__(spark, folder)
        self.model = LogisticModel.load(spark, model_path)
        self.carry = carry

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return select_columns(
            self.model.score(stream_df), [*self.carry, "n_unseen", "probability"]
        )
