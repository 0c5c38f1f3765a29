from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

# Disable the C2 JIT compiler, which would use half the cores with no benefit on tiny tables.
_TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    conf = SparkConf().setAll(
        [
            ("spark.ui.enabled", "false"),
            ("spark.ui.showConsoleProgress", "false"),
            ("spark.driver.memory", "8g"),
            ("spark.sql.shuffle.partitions", "8"),
            ("spark.sql.warehouse.dir", str(scratch_dir / "warehouse")),
            # Tune for many short jobs that reuse generated code and need no execution history.
            ("spark.driver.extraJavaOptions", _TEST_JVM_OPTIONS),
            ("spark.sql.codegen.cache.maxEntries", "2000"),
            ("spark.sql.ui.retainedExecutions", "10"),
            # Use a non-UTC time zone to catch results that depend on the session time zone.
            ("spark.sql.session.timeZone", "America/New_York"),
        ]
    )
    session = SparkSession.builder.master("local[*]").config(conf=conf).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the lender's sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def small_splits(spark):
    """Use 200-byte input splits to simulate large files that span multiple 128 MB splits."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 200)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
