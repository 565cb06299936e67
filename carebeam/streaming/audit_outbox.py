"""Audit rows and outbox events of captured changes, each with a month-partitioned twin.

One stream of changes feeds four tables.  Every change inserts an outbox event,
and an audit row if a user made it; the base tables always get them, and each
twin while its own flag is on.  A change may be delivered again in any later
batch.  Copies have the same time, so a batch looks for earlier ones in the
months of its own changes alone, by the ids that the outbox table holds there.
No watermark is involved: a change counts however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.timeutil import utc_month
from carebeam.operators.history import audit_events, outbox_enqueue
from carebeam.session import scratch_path
from carebeam.sources.change_feed import distinct_changes
from carebeam.sources.snapshots import exists
from carebeam.sources.streams import stream_table
from carebeam.streaming.common import read_batches, run_available, write_batch

STORED = "batch_id string, month string"
AUDIT_SCHEMA = ("Id long, EntityType string, EntityId long, Action string, UserId string, ActorRole string, Timestamp timestamp, "
                f"Outcome string, Metadata string, ErrorCode string, CorrelationId string, {STORED}")
OUTBOX_SCHEMA = ("Id long, EventType string, AggregateType string, AggregateId long, Payload string, OccurredAt timestamp, "
                 f"CorrelationId string, Status string, RetryCount int, SchemaVersion int, CreatedAt timestamp, {STORED}")
#: Source -> (schema, column with the time that sets the month).
TABLES = {"audit": (AUDIT_SCHEMA, "Timestamp"), "outbox": (OUTBOX_SCHEMA, "OccurredAt")}


def stored_rows(spark: SparkSession, out_root: str, source: str, twin: bool = False) -> DataFrame:
    """The rows of a base table, or of its twin with their month."""
    schema, _ = TABLES[source]
    path = f"{out_root}/{source}{'_by_month' if twin else ''}"
    rows = read_batches(spark, path, schema) if exists(spark, path) else spark.createDataFrame([], schema)
    return rows.drop("batch_id") if twin else rows.drop("batch_id", "month")


def new_changes(batch: DataFrame, out_root: str, batch_id: int) -> DataFrame:
    """The batch's changes that no earlier batch has delivered, each once."""
    spark, changes = batch.sparkSession, distinct_changes(batch)
    if not exists(spark, f"{out_root}/outbox"):
        return changes
    months = [r[0] for r in batch.select(utc_month(F.col("ChangedAt"))).distinct().collect()]
    earlier = read_batches(spark, f"{out_root}/outbox", OUTBOX_SCHEMA).filter(
        F.col("month").isin(months) & (F.col("batch_id") < f"{batch_id:012d}"))
    return changes.join(earlier.select(F.col("Id").alias("seq")), "seq", "left_anti")


def start(spark: SparkSession, base: str, out_root: str, checkpoint: str, audit_flag: str = "on", outbox_flag: str = "on",
          trigger_available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream; a flag ('on' or 'off') holds for the batches that run under it."""
    flags = {"audit": audit_flag, "outbox": outbox_flag}

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        changes = new_changes(batch, out_root, batch_id).persist()
        derived = {"audit": audit_events(changes)[0], "outbox": outbox_enqueue(changes)}
        for source, rows in derived.items():
            rows = rows.withColumnRenamed("seq", "Id").withColumn("month", utc_month(F.col(TABLES[source][1])))
            write_batch(rows, f"{out_root}/{source}", batch_id, partition_by="month")
            if flags[source] == "on":
                write_batch(rows, f"{out_root}/{source}_by_month", batch_id, partition_by="month")
        changes.unpersist()

    feed = stream_table(spark, base, "change_feed", max_files_per_trigger)
    w = feed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger_available_now else w
    return w.start()


def twin_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """source, Id, EventTime and month of every row of both twins."""
    parts = [stored_rows(spark, out_root, source, twin=True).select(
        F.lit(source).alias("source"), "Id", F.col(time).alias("EventTime"), "month") for source, (_, time) in TABLES.items()]
    return parts[0].unionByName(parts[1])


def audit_outbox_dual_write_job(spark: SparkSession, base: str, audit_flag: str = "on", outbox_flag: str = "on") -> DataFrame:
    """Streams the whole change feed and returns the twins' rows."""
    root = scratch_path(spark, "audit_outbox")
    run_available(start(spark, base, root, f"{root}/_checkpoint", audit_flag, outbox_flag))
    return twin_rows(spark, root)


# The twins' rows stated in SQL (DuckDB dialect), used to test the job.
AUDIT_OUTBOX_DUAL_WRITE_SQL = """
SELECT DISTINCT source, seq AS Id, ChangedAt AS EventTime, strftime(ChangedAt AT TIME ZONE 'UTC', '%Y%m') AS month
FROM change_feed, (VALUES ('audit'), ('outbox')) AS s(source)
WHERE source = 'outbox' OR UserId IS NOT NULL
"""
