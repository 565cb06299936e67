"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carebeam.sources.snapshots import publish, publish_parts


def batch_path(root: str, batch_id: int) -> str:
    """The folder one micro-batch writes under root."""
    return f"{root.rstrip('/')}/batch_id={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> None:
    """Store a micro-batch's rows; a replayed batch finds its folders and leaves them as they are.

    With partition_by the folders of that column's values come first and hold
    those of the batches, so reading one value lists only the batches that have it.
    """
    if partition_by is None:
        publish(df, batch_path(root, batch_id))
    else:
        publish_parts(df, root, partition_by, batch_path("", batch_id))


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All rows written by every batch under root (batch_id is a column)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(root)


def run_available(query) -> None:
    """Wait for an availableNow query and surface its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
