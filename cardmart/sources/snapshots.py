"""Snapshot tables: each write makes a new version; readers see the newest complete one.

A version is a folder ``<root>/v=<sortable stamp>``. Spark's committer writes ``_SUCCESS``
only when the whole write has committed, so a version becomes visible atomically and a
failed or half-written version is never read. Replacing a table therefore never leaves
readers with a mix of old and new files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed versions of the table at ``root``, oldest first."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and \
                fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(f"{root.rstrip('/')}/{name}")
    return sorted(out)


def write_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and return its path."""
    stamp = f"{time.time_ns() // 1000:020d}"
    version = f"{root.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"
    if partition_by:
        # Cluster rows by partition value so each gets few files; adaptive execution splits
        # a value too large for one task.
        df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(version)
    else:
        df.write.mode("errorifexists").parquet(version)
    return version


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    versions = complete_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(versions[-1])


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table; a rerun appends again."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("attempt=") and fs.exists(Path(status.getPath(), "_SUCCESS")):
            out.append(f"{folder.rstrip('/')}/{name}")
    return sorted(out)


def write_once(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` under ``folder`` unless a committed attempt is already there.

    Replaying a batch therefore never rewrites or removes what an earlier attempt stored;
    a failed attempt's files stay in their own uncommitted ``attempt=`` folder, which
    readers skip. Returns the committed attempt's path."""
    spark = df.sparkSession
    existing = _committed_attempts(spark, folder)
    if existing:
        return existing[0]
    path = f"{folder.rstrip('/')}/attempt={time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def committed_batches(spark: SparkSession, root: str, prefix: str) -> dict[str, str]:
    """The committed attempt of every ``<prefix><id>`` folder under ``root``, by id."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return {}
    out = {}
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            attempts = _committed_attempts(spark, f"{root.rstrip('/')}/{name}")
            if attempts:
                out[name[len(prefix):]] = attempts[0]
    return out


def read_committed(spark: SparkSession, root: str, paths: list[str], schema=None) -> DataFrame | None:
    """Rows of the given committed attempts, with the partition columns of their folders."""
    if not paths:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)
