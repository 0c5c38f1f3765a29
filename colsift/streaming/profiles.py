"""Column profiles maintained as streaming aggregations and published after every micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from colsift.frames import aggregate, create_local_df
from colsift.functions.conversions import INTEGER_BITS, smallest_integer_type
from colsift.functions.sqltext import is_in
from colsift.operators.categories import MIN_COUNT, TOP_K, retained_categories
from colsift.operators.cells import IS_PRESENT, Cells
from colsift.operators.profile import RANGE_MEASURES, with_min_max
from colsift.operators.steps import DROP_MISSING_SHARE, meets_share_threshold
from colsift.streaming.base import StreamJob, commit_stateful_batch

_PROFILE_SCHEMA = (
    "column_name string, n_rows bigint, n_missing bigint, mostly_missing boolean, min_int bigint,"
    " max_int bigint, int_type string, min_double double, max_double double"
)
_COUNTS_SCHEMA = "column_name string, value string, cnt bigint"


class RunningProfile(StreamJob):
    """Tracks row count, missing count, range and smallest integer type per column of ``schema``.

    The state is one row per column. Each batch publishes a snapshot to ``<folder>/profile``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        missing_share: float = DROP_MISSING_SHARE,
    ) -> None:
        super().__init__(spark, folder)
        self.missing_share = missing_share
        self._no_cells = Cells(create_local_df(spark, [], schema), keep_missing=True)
        self._snapshots = self._batch_table("profile", _PROFILE_SCHEMA)

    def profile(self) -> DataFrame:
        """Return the latest snapshot, or the profile of an empty table if no rows have arrived."""
        snapshot_df = self._snapshots.latest()
        if snapshot_df.isEmpty():
            return self._described(self._no_cells.stats(**RANGE_MEASURES))
        return snapshot_df

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        cells = Cells(stream_df, self._no_cells.df.columns, keep_missing=True)
        stats_df = aggregate(
            cells.rows(),
            ["column_id"],
            n_rows="count(1)",
            n_missing=f"count_if(NOT {IS_PRESENT})",
            **RANGE_MEASURES,
        )
        profile_df = self._described(cells.named(stats_df))
        return profile_df.writeStream.outputMode("complete").foreachBatch(self._publish)

    def _publish(self, profile_df: DataFrame, batch_id: int) -> None:
        commit_stateful_batch(self._snapshots, batch_id, profile_df.repartition(1))

    def _described(self, stats_df: DataFrame) -> DataFrame:
        int_type_sql = smallest_integer_type("min_int", "max_int")
        return with_min_max(stats_df).selectExpr(
            "column_name",
            "n_rows",
            "n_missing",
            f"{meets_share_threshold('n_missing', 'n_rows', self.missing_share)} AS mostly_missing",
            "min_int",
            "max_int",
            f"if({is_in('dtype', INTEGER_BITS)}, {int_type_sql}, NULL) AS int_type",
            "min_double",
            "max_double",
        )


class RunningCategories(StreamJob):
    """Tracks exact value counts for string ``columns`` and the categories bucketing would retain.

    Counts are held in Spark's state store, and each batch writes only those it updated. Counts
    never decrease, so the new top-k can be computed from the previous top-k and the updated values.
    The cost of a batch therefore depends on its size rather than on the stream's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str],
        top_k: int = TOP_K,
        min_count: int = MIN_COUNT,
    ) -> None:
        super().__init__(spark, folder)
        self.columns = columns
        self.top_k = top_k
        self.min_count = min_count
        self._changes = self._batch_table("counts", _COUNTS_SCHEMA)
        self._kept = self._batch_table(
            "kept", f"{_COUNTS_SCHEMA}, position int, fallback boolean"
        )

    def counts(self) -> DataFrame:
        """Return cumulative value counts as ``column_name``, ``value`` and ``cnt``."""
        return _get_latest_counts(self._changes.read())

    def kept(self) -> DataFrame:
        """Return the latest retained categories, with ``cnt``, ``position`` and ``fallback``."""
        return self._kept.latest()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        cells = Cells(stream_df, self.columns)
        values_df = cells.named(cells.rows()).selectExpr("column_name", "text AS value")
        counts_df = aggregate(values_df, ["column_name", "value"], cnt="count(1)")
        return counts_df.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, updates_df: DataFrame, batch_id: int) -> None:
        commit_stateful_batch(self._changes, batch_id, updates_df)
        previous_df = self._kept.latest(before=batch_id).drop("position", "fallback")
        candidates_df = _get_latest_counts(
            previous_df.unionByName(self._changes.read([batch_id]))
        )
        self._kept.commit(
            batch_id, retained_categories(candidates_df, self.top_k, self.min_count)
        )


def _get_latest_counts(counts_df: DataFrame) -> DataFrame:
    return aggregate(counts_df, ["column_name", "value"], cnt="max(cnt)")
