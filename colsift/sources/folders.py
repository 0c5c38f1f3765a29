"""Directory utilities for any Hadoop-compatible file system. Directories are never deleted.

Publishing relies on atomic directory renames, as Spark's streaming checkpoints do.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from functools import cache

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet, in the shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _local_scratch_root()
    return (
        f"{root.rstrip('/')}/colsift-{sc.applicationId}/{label}-{uuid.uuid4().hex[:12]}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json_if_absent(spark: SparkSession, path: str, content: object) -> None:
    """Atomically write a small JSON file to ``path`` unless it already exists."""

    def write_json(staging_path: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as file:
            file.write(bytearray(json.dumps(content, indent=2).encode()))

    publish_if_absent(spark, path, write_json)


def publish_if_absent(
    spark: SparkSession, path: str, write: Callable[[str], object]
) -> bool:
    """Atomically publish the output of ``write`` to ``path`` unless it already exists.

    ``write`` receives a hidden staging path, so readers ignore partial output from a failed run.
    Returns whether this call wrote the output.
    """
    if exists(spark, path):
        return False
    staging_path = _hidden_sibling_path(path, "pending")
    write(staging_path)
    _rename(spark, staging_path, path)
    return True


def publish_overwrite(
    spark: SparkSession, path: str, write: Callable[[str], object]
) -> None:
    """Publish the output of ``write`` to ``path``, replacing any existing output.

    The previous output stays readable until the write completes. It is then moved to the hidden
    sibling directory ``.replaced-<name>-<id>``, where it can be restored or deleted manually.
    """
    if not exists(spark, path):
        write(path)
        return
    staging_path = _hidden_sibling_path(path, "pending")
    write(staging_path)
    _rename(spark, path, _hidden_sibling_path(path, "replaced"))
    _rename(spark, staging_path, path)
    spark.catalog.refreshByPath(path)


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="colsift-")


def _hidden_sibling_path(path: str, purpose: str) -> str:
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}.{purpose}-{name}-{uuid.uuid4().hex[:12]}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
