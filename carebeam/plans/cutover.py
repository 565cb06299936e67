"""Moving inbound events into their month-partitioned twin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from carebeam.operators.lifecycle import partition_cutover, write_month_partitioned
from carebeam.schemas import TABLES
from carebeam.session import scratch_path
from carebeam.sources.tables import read_table

PARTITIONED_INBOUND = StructType(TABLES["inbound_events"].fields + [StructField("month", StringType())])


def read_partitioned_inbound(spark: SparkSession, path: str) -> DataFrame:
    """A month-partitioned inbound copy; month stays a yyyyMM label, not a number."""
    return spark.read.schema(PARTITIONED_INBOUND).parquet(path)


def month_partitioned_write_job(spark: SparkSession, base: str) -> DataFrame:
    """Write inbound events under month=yyyyMM folders and return what was written."""
    path = scratch_path(spark, "inbound_events_by_month")
    write_month_partitioned(read_table(spark, base, "inbound_events"), path, "ReceivedAt", mode="errorifexists")
    return read_partitioned_inbound(spark, path).select("Id", "ReceivedAt", "month")


def partition_cutover_job(spark: SparkSession, base: str, batch_limit: int = 100_000) -> DataFrame:
    """Backfill, tail-sync and verify into a fresh partitioned twin; one report row."""
    report, _ = partition_cutover(spark, read_table(spark, base, "inbound_events"),
                                  scratch_path(spark, "inbound_events_part"), batch_limit=batch_limit)
    return report


# The cutover report stated in SQL (DuckDB dialect), used to test the job.
PARTITION_CUTOVER_SQL = """
SELECT count(*) AS source_count, count(*) AS parent_count, 0 AS delta FROM inbound_events
"""
