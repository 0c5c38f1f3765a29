"""Checkpointing, join hints and broadcast size checks for long-running jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsift.frames import aggregate
from colsift.sources.parquet import materialized

MAX_BROADCAST_ROWS = 100_000

_STEP_SETTINGS = (
    # A step's shuffle files are no longer needed once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below ``spark.checkpoint.dir``, where it survives the loss of executors.

    The step's shuffle files are released at once, so a job needs the disk of its largest step
    rather than that of all its steps.
    """
    conf = df.sparkSession.conf
    overridden_keys = [
        conf_key for conf_key in _STEP_SETTINGS if conf.get(conf_key) != "true"
    ]
    for conf_key in overridden_keys:
        conf.set(conf_key, "true")
    try:
        return materialized(df, label)
    finally:
        for conf_key in overridden_keys:
            conf.set(conf_key, "false")


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if its row count ``n_rows`` is at most ``MAX_BROADCAST_ROWS``.

    Assumes fixed-width rows. Larger inputs use a shuffle join, where Spark splits skewed keys.
    """
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def hint_shuffle_hash(narrow: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow DataFrame that grows with the corpus.

    This avoids both broadcasting the narrow side and sorting the wide side.
    """
    return narrow.hint("shuffle_hash")


def aggregate_for_skew_join(
    df: DataFrame, key: str, /, **aggregations: str
) -> DataFrame:
    """Aggregate ``df`` by ``key`` for joining back to rows that may be skewed on that key.

    Spark splits a skewed key only if both join sides come directly from a shuffle. Returning the
    key as a computed column forces a separate shuffle of the small aggregated side.
    """
    agg_exprs = {key: "max(_key)", **aggregations}
    return aggregate(df.withColumnRenamed(key, "_key"), ["_key"], **agg_exprs).drop(
        "_key"
    )


def find_count_threshold(counts_df: DataFrame, limit: int) -> int:
    """Find a low threshold such that at most ``limit`` rows have ``n >= threshold``.

    Values in column ``n`` must be positive.
    """
    binned_df = counts_df.selectExpr("n", "floor(16 * log2(n)) AS bin")
    histogram = aggregate(
        binned_df, ["bin"], highest="max(n)", n_rows="count(*)"
    ).collect()
    for _, max_count, n_rows in sorted(histogram, reverse=True):
        limit -= n_rows
        if limit < 0:
            return max_count + 1
    return 0
