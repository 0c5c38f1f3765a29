"""A persisted profile, updated incrementally with each delivery without rereading older data."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from colsift.frames import (
    aggregate,
    resolve_columns,
    create_local_df,
    select_columns,
    union_all,
)
from colsift.functions.sqltext import is_in, quoted
from colsift.operators.categories import count_text_values
from colsift.operators.profile import column_ranges
from colsift.sources.numbered import NumberedParts

logger = logging.getLogger(__name__)

CHANGES_PER_SNAPSHOT = 32

_STATE_TABLES = ("columns", "values", "deliveries")
_STATE_SCHEMA = (
    "column_name string, dtype string, value string, cnt bigint, n_missing bigint,"
    " min_value double, max_value double, content string"
)
_MERGE_KEYS = ["content", "column_name", "dtype", "value"]
_MERGE_AGGREGATES = {
    "cnt": "sum(cnt)",
    "n_missing": "sum(n_missing)",
    "min_value": "min(min_value)",
    "max_value": "max(max_value)",
}


class ProfileStore:
    """The profile of all deliveries merged so far, stored as a versioned change log under ``path``.

    Each change holds what its deliveries add to three tables, ``content=columns``,
    ``content=values`` and ``content=deliveries``, and is committed with one atomic rename. A merge
    therefore writes data proportional to its delivery, an interrupted merge has no effect, and the
    counts are always consistent with the delivery log.

    Readers apply the changes since the latest snapshot, which is written after every
    ``changes_per_snapshot`` changes. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        changes_per_snapshot: int = CHANGES_PER_SNAPSHOT,
    ) -> None:
        self.changes_per_snapshot = changes_per_snapshot
        self._changes = NumberedParts(
            spark, f"{path}/changes", _STATE_SCHEMA, "version"
        )
        self._snapshots = NumberedParts(
            spark, f"{path}/snapshots", _STATE_SCHEMA, "version"
        )

    def deliveries(self) -> list[str]:
        """Return the sorted names of the merged deliveries."""
        return sorted(
            row.value for row in self._table("deliveries").select("value").collect()
        )

    def value_counts(self) -> DataFrame:
        """Return ``column_name``, ``value`` and ``cnt`` for all string columns."""
        return self._table("values").selectExpr("column_name", "value", "cnt")

    def profile(self) -> DataFrame:
        """Return each column's row count, missing count and numeric range.

        String columns also get distinct and mode counts.
        """
        is_text = "bool_or(dtype = 'string')"
        return aggregate(
            self._table("columns", "values"),
            ["column_name"],
            n_rows="sum(if(content = 'columns', cnt, 0))",
            n_missing="sum(n_missing)",
            min_value="min(min_value)",
            max_value="max(max_value)",
            n_distinct=f"if({is_text}, count(value), NULL)",
            mode_count=f"if({is_text}, max(if(content = 'values', cnt, 0)), NULL)",
        )

    def merge(self, df: DataFrame, delivery: str) -> bool:
        """Idempotently merge ``df`` under the name ``delivery`` and return whether it was new."""
        if delivery in self.deliveries():
            return False
        self._commit(df, [delivery])
        return True

    def merge_each(
        self, df: DataFrame, delivery_col: str, columns: Iterable[str] | None = None
    ) -> list[str]:
        """Merge all new deliveries in ``df``, each identified by its ``delivery_col`` value.

        They are summarised and committed together. Returns the names of the merged deliveries.
        """
        delivery_expr = f"coalesce(string({quoted(delivery_col)}), 'null')"
        incoming_names = {
            name for (name,) in df.selectExpr(delivery_expr).distinct().collect()
        }
        if new_names := sorted(incoming_names.difference(self.deliveries())):
            value_columns = [
                name for name in resolve_columns(df, columns) if name != delivery_col
            ]
            self._commit(
                select_columns(
                    df.filter(is_in(delivery_expr, new_names)), value_columns
                ),
                new_names,
            )
        return new_names

    def _commit(self, df: DataFrame, deliveries: list[str]) -> None:
        delivery_log = (("deliveries", name) for name in deliveries)
        delivery_log = create_local_df(
            df.sparkSession, delivery_log, "content string, value string"
        )
        change_df = _summary(df).unionByName(
            delivery_log.coalesce(1), allowMissingColumns=True
        )
        version = self._recent_versions().stop
        if not self._changes.commit(version, change_df, ["content"]):
            raise RuntimeError(
                f"version {version} was written by another run; merge again"
            )
        logger.info("merged %s as version %d", ", ".join(deliveries), version)
        if len(self._recent_versions()) >= self.changes_per_snapshot:
            self._snapshots.commit(version, self._table(*_STATE_TABLES), ["content"])

    def _recent_versions(self) -> range:
        """Return the versions committed since the latest snapshot."""
        snapshots = self._snapshots.numbers()
        latest = self._changes.last_number()
        return range(
            snapshots[-1] + 1 if snapshots else 0, 0 if latest is None else latest + 1
        )

    def _table(self, *tables: str) -> DataFrame:
        """Merge the latest snapshot of ``tables`` with later changes, aggregating by merge key."""
        versions = self._recent_versions()
        snapshot_df = self._snapshots.read(
            [versions.start - 1] if versions.start else []
        )
        state_df = union_all(
            [snapshot_df, *(self._changes.read([version]) for version in versions)]
        )
        return aggregate(
            state_df.filter(is_in("content", tables)), _MERGE_KEYS, **_MERGE_AGGREGATES
        )


def _summary(df: DataFrame) -> DataFrame:
    """Compute the mergeable statistics and value counts of ``df`` in the store's schema."""
    column_stats_df = column_ranges(df).selectExpr(
        "'columns' AS content",
        "column_name",
        "dtype",
        "n_rows AS cnt",
        "n_missing",
        "min_value",
        "max_value",
    )
    value_counts_df = count_text_values(df).selectExpr("*", "'values' AS content")
    return column_stats_df.unionByName(value_counts_df, allowMissingColumns=True)
