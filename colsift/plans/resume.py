"""A size reduction that can be interrupted at any point and resumed.

Source rows are ordered by file and split into equal ranges. Each range is reduced and committed
as one output part, so a restart reprocesses at most one part and reads only the files needed for
the pending parts.
"""

from __future__ import annotations

import logging
from bisect import bisect_right
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from colsift.frames import aggregate, estimated_bytes, create_local_df
from colsift.functions.sqltext import literal
from colsift.plans.derive import derive_plan
from colsift.plans.plan import ReductionPlan
from colsift.plans.reduce import Reduction, plan_path_for
from colsift.plans.rules import DEFAULT_RULES, ReductionRules
from colsift.sources.folders import publish_if_absent
from colsift.sources.numbered import NumberedParts

logger = logging.getLogger(__name__)

# Default input bytes per core in each part, which bounds the work repeated after a restart.
PART_BYTES_PER_CORE = 512 * 2**20

_LAYOUT_SCHEMA = "file string, n_rows bigint, n_parts int"


class ResumableReduction:
    """Reduces the Parquet table at ``source`` into ``n_parts`` parts under ``output``.

    The constructor saves the plan and the source file manifest, or loads them from an earlier
    attempt. On resume, the saved plan and part count take precedence over the arguments.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        rules: ReductionRules = DEFAULT_RULES,
        n_parts: int | None = None,
    ) -> None:
        if n_parts is not None and n_parts < 1:
            raise ValueError("n_parts must be at least 1")
        self.output = output.rstrip("/")
        self._source = spark.read.parquet(source)
        n_parts = n_parts or self._parts_by_size()
        self._files, self._ends, self.n_parts = self._fixed_layout(n_parts)

        plan_path = plan_path_for(output)
        publish_if_absent(
            spark,
            plan_path,
            lambda path: derive_plan(self._source, rules).save(spark, path),
        )
        self.plan = ReductionPlan.load(spark, plan_path)
        schema = self.plan.apply(self._source).schema
        self._parts = NumberedParts(spark, self.output, schema, counter="output_part")

    def outstanding(self) -> list[int]:
        """Return the part numbers that have not been written yet."""
        return sorted(set(range(self.n_parts)) - set(self._parts.numbers()))

    def write(self, max_parts: int | None = None) -> int:
        """Write up to ``max_parts`` pending parts (all by default) and return how many remain."""
        pending_parts = self.outstanding()
        for part in pending_parts[:max_parts]:
            self._parts.commit(part, self.plan.apply(self._stretch(part)))
            pending_parts.remove(part)
            logger.info(
                "wrote part %d; %d of %d left", part, len(pending_parts), self.n_parts
            )
        return len(pending_parts)

    def finish(self) -> Reduction:
        """Write all pending parts and verify that the output row count matches the source."""
        self.write()
        return Reduction.verified(
            self.plan, self._parts.read(), self.output, self._ends[-1]
        )

    def _parts_by_size(self) -> int:
        n_cores = self._source.sparkSession.sparkContext.defaultParallelism
        return max(
            ceil(estimated_bytes(self._source) / (n_cores * PART_BYTES_PER_CORE)), 2
        )

    def _fixed_layout(self, n_parts: int) -> tuple[list[str], list[int], int]:
        """Save or verify the manifest; return the files, cumulative row offsets and part count."""
        spark = self._source.sparkSession
        paths_df = self._source.selectExpr("_metadata.file_path AS file")
        row_counts = sorted(
            map(tuple, aggregate(paths_df, ["file"], n_rows="count(1)").collect())
        )
        offsets = [0, *accumulate(n_rows for _, n_rows in row_counts)]
        rows = [
            (file, n_rows, min(n_parts, offsets[-1])) for file, n_rows in row_counts
        ]

        path = f"{self.output}.sources"
        manifest_df = create_local_df(spark, rows, _LAYOUT_SCHEMA).coalesce(1)
        if not publish_if_absent(spark, path, manifest_df.write.parquet):
            rows = sorted(spark.read.schema(_LAYOUT_SCHEMA).parquet(path).collect())
            if [(file, n_rows) for file, n_rows, _ in rows] != row_counts:
                raise RuntimeError(
                    f"the source has changed since {self.output} was begun"
                )
        return [file for file, _ in row_counts], offsets, rows[0][2] if rows else 1

    def _stretch(self, part: int) -> DataFrame:
        """Return the source rows for one part. The file path predicate enables file pruning."""
        n_rows = self._ends[-1]
        if not n_rows:
            return self._source
        first_file, first_row = self._locate(part * n_rows // self.n_parts)
        last_file, last_row = self._locate((part + 1) * n_rows // self.n_parts - 1)
        file_col = "_metadata.file_path"
        row_col = "_metadata.row_index"
        return self._source.filter(
            f"{file_col} >= {first_file} AND {file_col} <= {last_file}"
            f" AND ({file_col} > {first_file} OR {row_col} >= {first_row})"
            f" AND ({file_col} < {last_file} OR {row_col} <= {last_row})"
        )

    def _locate(self, row_offset: int) -> tuple[str, int]:
        """Map a global row offset to its file path (as a SQL literal) and index in that file."""
        file_index = bisect_right(self._ends, row_offset) - 1
        return literal(self._files[file_index]), row_offset - self._ends[file_index]
