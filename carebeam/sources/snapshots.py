"""Versioned snapshot and mart storage.

A job never overwrites what readers may be reading.  Each write goes to a
fresh version folder under the dataset's root; Spark's committer writes
the `_SUCCESS` marker only once every task has committed, so the current
version is simply the newest folder with that marker.  A failed write
leaves an unmarked folder that readers ignore, and the previous version
stays current.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def filesystem(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) for a path on any supported store."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version_path(root: str) -> str:
    stamp = f"{int(time.time() * 1000):015d}"
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write df as a new version of the dataset at root; returns its path."""
    path = new_version_path(root)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def commit_version(spark: SparkSession, path: str) -> None:
    """Marks a version of several tables, each in a folder of its own, as whole."""
    fs, marker = filesystem(spark, f"{path}/_SUCCESS")
    fs.create(marker, True).close()


def current_version(spark: SparkSession, root: str) -> str | None:
    """Newest committed version folder under root, or None."""
    fs, p = filesystem(spark, root)
    if not fs.exists(p):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
        reverse=True,
    )
    jvm = spark.sparkContext._jvm
    for name in names:
        if name.startswith(VERSION_PREFIX):
            full = f"{root.rstrip('/')}/{name}"
            if fs.exists(jvm.org.apache.hadoop.fs.Path(full + "/_SUCCESS")):
                return full
    return None


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Writes df as the folder at path, unless that is there already.

    The rows are written beside it and moved into place in one step, so readers
    never see half of them and a repeated run adds nothing twice.  Returns
    whether this call stored them.
    """
    spark = df.sparkSession
    fs, target = filesystem(spark, path)
    if fs.exists(target):
        return False
    staged = f"{path.rstrip('/').rpartition('/')[0]}/_staged-{uuid.uuid4().hex}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(staged)
    if not fs.rename(filesystem(spark, staged)[1], target):
        raise OSError(f"could not move {staged} to {path}")
    return True


def publish_parts(df: DataFrame, root: str, column: str, name: str) -> None:
    """Stores df under root by the values of a column, each value's rows in a folder called name inside the value's own.

    Each value's rows are moved into place in one step, unless they are there
    already: after a failure, a repeated run adds the values that are missing.
    """
    spark = df.sparkSession
    staged = f"{root.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    # Rebalanced: each task writes few values, and values with many rows are split over several tasks.
    df.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(staged)
    fs, source = filesystem(spark, staged)
    for status in fs.listStatus(source):
        value = status.getPath().getName()
        if not status.isDirectory():
            continue
        target = filesystem(spark, f"{root.rstrip('/')}/{value}/{name.strip('/')}")[1]
        fs.mkdirs(target.getParent())
        if not fs.exists(target) and not fs.rename(status.getPath(), target):
            raise OSError(f"could not move {status.getPath()} to {target}")
    fs.delete(source, True)


def run_name(job: str, run_id: str | None = None) -> str:
    """Names one run of a job; without an id, a run that is never repeated."""
    return f"{job}-{run_id or uuid.uuid4().hex}"


def append(df: DataFrame, path: str, run: str) -> None:
    """Add the rows of one run to an append-only table (history, audit, outbox).

    A run that is repeated under the same name adds nothing."""
    publish(df, f"{path}/run={run}")
