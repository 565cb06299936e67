"""The row change feed.

The feed is delivered at least once and out of order: rows that share a
`seq` are copies of one change, and `seq` (not arrival) orders changes.
`Before` and `After` are JSON text; a missing field or text that is not
JSON reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

ROW_IMAGE = StructType([
    StructField("Id", LongType()),
    StructField("Status", StringType()),
    StructField("IsActive", BooleanType()),
    StructField("Email", StringType()),
])

OPS = ["INSERT", "UPDATE", "DELETE"]


def image(col: str | Column) -> Column:
    """Parse a Before/After JSON text into a struct (null fields when invalid)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, ROW_IMAGE, {"mode": "PERMISSIVE"})


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per change: repeated deliveries share `seq` and are identical."""
    return feed.dropDuplicates(["seq"])


def changes_for(feed: DataFrame, table: str, ops: list[str] | None = None) -> DataFrame:
    """Changes of one table (and optionally some operations), one row per seq,
    with parsed `before` and `after` images."""
    cond = F.col("TableName") == table
    if ops:
        cond = cond & F.col("Op").isin(ops)
    return (
        distinct_changes(feed.filter(cond))
        .withColumn("before", image("Before"))
        .withColumn("after", image("After"))
    )


def status_changed() -> Column:
    """True when Before.Status and After.Status differ, null-safe."""
    return ~F.col("before.Status").eqNullSafe(F.col("after.Status"))


def valid_json(c: Column) -> Column:
    """True when the text is null or parses as JSON."""
    return c.isNull() | F.try_parse_json(c).isNotNull()
