"""A Parquet table of numbered partitions with atomic, idempotent commits."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colsift.frames import create_local_df
from colsift.sources.folders import list_child_names, exists, publish_if_absent
from colsift.sources.parquet import compact_writer


@dataclass(frozen=True)
class NumberedParts:
    """A table stored as ``<path>/<counter>=<number>`` partition directories.

    Committing an existing partition is a no-op, so job restarts and micro-batch replays are
    safe. The partitions can serve as an append-only log or as versioned snapshots of one table.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    counter: str = "batch_id"

    def numbers(self) -> list[int]:
        """Return the committed partition numbers in ascending order."""
        prefix = f"{self.counter}="
        names = list_child_names(self.spark, self.path)
        return [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]

    def commit(
        self, number: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> bool:
        """Write ``df`` as partition ``number`` unless it exists; return whether it was written."""
        writer = compact_writer(df).partitionBy(*partition_by)
        return publish_if_absent(self.spark, self._folder(number), writer.parquet)

    def read(self, numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given partitions, or all committed partitions by default."""
        paths = [
            self._folder(n) for n in (self.numbers() if numbers is None else numbers)
        ]
        if paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return create_local_df(self.spark, [], self.schema)

    def has(self, number: int) -> bool:
        """Return whether partition ``number`` is committed."""
        return exists(self.spark, self._folder(number))

    def last_number(self, before: int | None = None) -> int | None:
        """Return the highest committed partition number, below ``before`` if given.

        Numbering that starts at 0 is assumed to be contiguous, like streaming batch IDs. This lets
        an exponential search find the last partition without listing them all.
        """
        if before is not None and self.has(before - 1):
            return before - 1
        if before is not None or not self.has(0):
            return max(
                (n for n in self.numbers() if before is None or n < before),
                default=None,
            )
        upper = 1
        while self.has(upper):
            upper *= 2
        return (
            bisect_left(
                range(upper), True, lo=upper // 2, key=lambda n: not self.has(n)
            )
            - 1
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest partition, as determined by :meth:`last_number`."""
        number = self.last_number(before)
        return self.read([] if number is None else [number])

    def _folder(self, number: int) -> str:
        return f"{self.path}/{self.counter}={number:010d}"
