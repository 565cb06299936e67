"""Dual write of inbound events into the month-partitioned twin.

One stream of inserted rows feeds two sinks in each micro-batch: the base
table always, and the twin (with its month label, Id included) while the
flag is on.  Updates and deletes never reach this path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carebeam.functions.timeutil import utc_month
from carebeam.schemas import TABLES
from carebeam.session import scratch_path
from carebeam.sources.streams import stream_table
from carebeam.streaming.common import read_batches, run_available, write_batch

TWIN_SCHEMA = StructType(TABLES["inbound_events"].fields + [StructField("batch_id", StringType()),
                                                             StructField("month", StringType())])


def start(spark: SparkSession, base: str, out_root: str, checkpoint: str, flag: str = "on",
          trigger_available_now: bool = True,
          max_files_per_trigger: int | None = None):
    inserts = stream_table(spark, base, "inbound_events", max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        b = batch.cache()
        write_batch(b, f"{out_root}/base", batch_id)
        if flag == "on":
            write_batch(b.withColumn("month", utc_month(F.col("ReceivedAt"))), f"{out_root}/twin", batch_id,
                        partition_by="month")
        b.unpersist()

    w = inserts.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger_available_now else w
    return w.start()


def twin_rows(spark: SparkSession, out_root: str) -> DataFrame:
    try:
        return read_batches(spark, f"{out_root}/twin", TWIN_SCHEMA).drop("batch_id")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], StructType([f for f in TWIN_SCHEMA.fields if f.name != "batch_id"]))


def dual_write_job(spark: SparkSession, base: str, flag: str = "on") -> DataFrame:
    root = scratch_path(spark, "dual_write")
    run_available(start(spark, base, root, f"{root}/_checkpoint", flag))
    return twin_rows(spark, root).select("Id", "ReceivedAt", "month")


# The twin's rows stated in SQL (DuckDB dialect), used to test the job.
DUAL_WRITE_SQL = """
SELECT Id, ReceivedAt, strftime(ReceivedAt AT TIME ZONE 'UTC', '%Y%m') AS month FROM inbound_events
"""
