"""Shuffle billions of small integer records without the overhead of one Spark row per record."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsift.llm.common.arrays import packed, get_run_offsets, splitmix64, unpack_binary
from colsift.llm.common.batches import Columns, group_batches_by_key, map_batches

# Each bucket is loaded fully into memory; a task processes its buckets sequentially.
BUCKET_RECORDS = 1_000_000
_TASK_RECORDS = 16_000_000


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions records into buckets by key.

    Records from one input slice that hash to the same bucket are packed into one row, a *packet*.
    Each field is delta-encoded so that it compresses well in the shuffle.
    """

    dtypes: Sequence[str]
    n_tasks: int
    n_buckets: int

    @classmethod
    def sized(
        cls, spark: SparkSession, dtypes: Sequence[str], n_records: int
    ) -> Exchange:
        """Create an exchange for up to ``n_records`` records with the given NumPy field dtypes."""
        min_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = max(min_tasks, ceil(n_records / _TASK_RECORDS))
        return cls(
            dtypes,
            n_tasks,
            n_tasks * max(ceil(n_records / n_tasks / BUCKET_RECORDS), 1),
        )

    @property
    def schema(self) -> str:
        """The packet schema as a DDL string."""
        return ", ".join(
            ["bucket int", *(f"f{i} binary" for i in range(len(self.dtypes)))]
        )

    def pack(self, keys: np.ndarray, *fields: np.ndarray) -> Columns:
        """Bucket records by key hash and encode them as one packet per non-empty bucket."""
        buckets = splitmix64(keys) % np.uint64(self.n_buckets)
        buckets = buckets.astype(np.min_scalar_type(self.n_buckets))
        order = np.argsort(buckets, kind="stable")
        offsets = get_run_offsets(buckets[order])
        first_indices = order[offsets[:-1]]
        packets = [buckets[first_indices].astype(np.int32)]
        for field, dtype in zip(fields, self.dtypes, strict=True):
            deltas = np.diff(field[order], prepend=0).astype(dtype, copy=False)
            deltas[offsets[:-1]] = field[first_indices]
            packets.append(packed(deltas, offsets))
        return packets

    def reduce(
        self, packets: DataFrame, func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Shuffle ``packets`` by bucket and apply ``func`` to each bucket's decoded fields."""

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for bucket_batches in group_batches_by_key(batches, "bucket"):
                yield func(
                    *(self._field(bucket_batches, i) for i in range(len(self.dtypes)))
                )

        partitioned_df = packets.repartitionById(
            self.n_tasks, F.col("bucket") % self.n_tasks
        )
        return map_batches(
            partitioned_df.sortWithinPartitions("bucket"), process_partition, schema
        )

    def _field(self, batches: Sequence[pa.RecordBatch], field_index: int) -> np.ndarray:
        blobs = pa.concat_arrays([batch.column(field_index + 1) for batch in batches])
        deltas, offsets = unpack_binary(blobs, self.dtypes[field_index])
        values = np.cumsum(deltas, dtype=deltas.dtype)
        values -= np.repeat(
            values[offsets[:-1]] - deltas[offsets[:-1]], np.diff(offsets)
        )
        return values
