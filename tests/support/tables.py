"""Helpers for generating variants of the sample tables and running jobs and SQL against them."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

# Key columns by table. These are never null and are excluded from edge-case injection.
KEYS = {
    "loan_file": ["row_no"],
    "credit_accounts": ["account_no"],
    "credit_arrivals": ["arrival_no", "account_no", "delivered_on"],
    "bureau_wide": ["subject_no"],
    "applicants": ["id"],
    "new_applicants": ["id"],
    "training_rows": ["sample_no"],
    "source_lines": ["file_name", "line_no"],
    "web_events": ["event_id", "loaded_at"],
    "customer": ["c_custkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey"],
    "events": ["event_id"],
    "nation": ["n_nationkey"],
}

# Synthetic test values by data type, deliberately malformed or extreme.
EDGE_CASE_VALUES = {
    pa.int64(): [None, 0, -1, 128, -129, 2**31, 2**53 + 1, 2**63 - 1, -(2**63)],
    pa.float64(): [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        -0.0,
        0.0,
        1e300,
        -1e39,
        1e-60,
        2.0**63,
    ],
    pa.string(): [
        None,
        "",
        " ",
        "NA",
        "null",
        "OTHER",
        "TRUE",
        "it's",
        'a "b", c',
        '"',
        '""',
        "a\\b\\",
        "${x}",
        "%s",
        "two\nlines",
        "a\r\nb",
        "end\r",
        "7\n",
        "\t",
        "#",
        "nul\0",
        "é",
        "é",
        "￮",
        "😀",
        "+1",
        "01",
        "1.",
        "1e999",
        "9" * 20,
        "2023-02-30",
        "0001-01-01",
        "2024-03-10 02:30:00",
        "2024-01-01 24:00:00",
        "a,b,c,d,e,f",
        '"x"y,1',
        "long " * 5_000,
    ],
    pa.date32(): [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)],
    pa.timestamp("us"): [
        None,
        datetime(1, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(9999, 12, 31, 0, 0, 0, 1),
    ],
}


def write_edge_case_copy(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Copy the tables, injecting edge-case values into about half of the non-key columns.

    Rows are shuffled and split across unevenly sized Parquet files.
    """
    rng = random.Random(seed)
    for name, keys in KEYS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        columns = {
            column: (
                _corrupt_column(column, values, rng) if column not in keys else values
            )
            for column, values in zip(table.column_names, table.columns)
        }
        n_rows = table.num_rows
        table = pa.table(columns).take(rng.sample(range(n_rows), n_rows))
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for index, part in enumerate(
            [table[:0], table[: n_rows // 3], table[n_rows // 3 :]]
        ):
            pq.write_table(part, table_dir / f"part-{index}.parquet")


def write_empty_copy(source_dir: Path, target_dir: Path) -> None:
    """Write an empty copy of each table, preserving its schema."""
    for name in KEYS:
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")


class JobRunner:
    """Run Spark jobs and DuckDB queries against a directory of tables.

    Query planning dominates runtime on tables this small, so jobs run concurrently.
    """

    def __init__(
        self, spark: SparkSession, data_dir: Path, jobs: Iterable[Job]
    ) -> None:
        self._database = duckdb.connect()
        for name in KEYS:
            self._database.register(name, pq.read_table(data_dir / f"{name}.parquet"))
        self._pool = ThreadPoolExecutor(max_workers=5)
        self._runs = {
            job: self._pool.submit(lambda job: job(spark, str(data_dir)).toArrow(), job)
            for job in jobs
        }

    def result(self, job: Job) -> pa.Table:
        """Wait for ``job`` and return its result as an Arrow table."""
        return self._runs[job].result()

    def sql(self, statement: str) -> pa.Table:
        """Run ``statement`` in DuckDB and return the result as an Arrow table."""
        return pa.table(self._database.sql(statement))

    def close(self) -> None:
        """Cancel pending jobs and wait for running jobs to finish."""
        self._pool.shutdown(cancel_futures=True)


def _corrupt_column(name: str, column: pa.ChunkedArray, rng: random.Random) -> pa.Array:
    values = column.to_pylist()
    edge_cases = EDGE_CASE_VALUES.get(column.type, [None])
    if name == "line":
        edge_cases = [value for value in edge_cases if value is not None]
    elif rng.random() < 0.5:
        edge_cases = []
    for value in edge_cases * 2:
        values[rng.randrange(len(values))] = value
    return pa.array(values, column.type)
