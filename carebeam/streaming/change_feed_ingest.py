"""Streaming ingest of the row change feed.

Rows are validated (known operation, JSON columns that parse); invalid
rows go to a quarantine with their reason.  Each micro-batch appends the
status changes of appointments, invoices, claims and work items to the
history table.  Repeated deliveries share a `seq`: they are dropped within
the batch, and against earlier batches by an anti-join with the seqs the
history table already holds.  The table is stored by month of change, and a batch
reads only the months of its own rows.  No watermark is involved, so a
row is never dropped for arriving late or out of order, and the history table
itself is the de-duplication state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from carebeam.functions.timeutil import utc_month
from carebeam.operators.history import all_status_histories
from carebeam.session import scratch_path
from carebeam.sources.change_feed import OPS, valid_json
from carebeam.sources.snapshots import exists
from carebeam.sources.streams import stream_table
from carebeam.streaming.common import read_batches, run_available, write_batch

HISTORY_TABLES = ["appointments", "invoices", "insurance_claims", "work_items"]
HISTORY_SCHEMA = StructType([
    StructField("TableName", StringType()), StructField("EntityId", LongType()), StructField("seq", LongType()),
    StructField("OldStatus", StringType()), StructField("NewStatus", StringType()),
    StructField("ChangedBy", StringType()), StructField("ChangedAt", TimestampType()),
])
STORED_SCHEMA = StructType(HISTORY_SCHEMA.fields + [StructField("batch_id", StringType()), StructField("month", StringType())])


def invalid_reason():
    return (F.when(~F.col("Op").isin(OPS) | F.col("Op").isNull(), F.lit("unknown operation"))
            .when(~valid_json(F.col("Before")), F.lit("Before is not JSON"))
            .when(~valid_json(F.col("After")), F.lit("After is not JSON")))


def earlier_seqs(spark: SparkSession, history_root: str, batch_id: int, months: list[str]) -> DataFrame | None:
    """The seqs of changes of some months, written by batches before batch_id."""
    if not exists(spark, history_root):
        return None
    done = read_batches(spark, history_root, STORED_SCHEMA)
    return done.filter(F.col("month").isin(months) & (F.col("batch_id") < f"{batch_id:012d}")).select("seq")


def start(spark: SparkSession, base: str, out_root: str, checkpoint: str,
          trigger_available_now: bool = True,
          max_files_per_trigger: int | None = None):
    """Start the ingest; history goes to out_root/history, rejects to out_root/quarantine."""
    feed = stream_table(spark, base, "change_feed", max_files_per_trigger)
    history_root = f"{out_root}/history"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", invalid_reason()).cache()
        write_batch(tagged.filter(F.col("reason").isNotNull()), f"{out_root}/quarantine", batch_id)
        valid = tagged.filter(F.col("reason").isNull()).drop("reason")
        month = F.coalesce(utc_month(F.col("ChangedAt")), F.lit("none"))
        rows = all_status_histories(valid, HISTORY_TABLES).withColumn("month", month)
        months = [r[0] for r in valid.select(month).distinct().collect()]
        earlier = earlier_seqs(spark, history_root, batch_id, months)
        if earlier is not None:
            rows = rows.join(earlier, "seq", "left_anti")
        write_batch(rows, history_root, batch_id, partition_by="month")
        tagged.unpersist()

    w = feed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger_available_now else w
    return w.start()


def history_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """The history table: one row per status-changing update."""
    return read_batches(spark, f"{out_root}/history", STORED_SCHEMA).select(*[f.name for f in HISTORY_SCHEMA])


def change_feed_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "change_feed_ingest")
    run_available(start(spark, base, root, f"{root}/_checkpoint"))
    return history_rows(spark, root)


# The ingest's final history stated in SQL (DuckDB dialect), used to test the job.
CHANGE_FEED_INGEST_SQL = """
WITH c AS (
  SELECT DISTINCT seq, TableName, EntityId, UserId, ChangedAt,
         CASE WHEN json_valid(Before) THEN json_extract_string(Before, '$.Status') END AS b,
         CASE WHEN json_valid(After) THEN json_extract_string(After, '$.Status') END AS a
  FROM change_feed
  WHERE Op = 'UPDATE' AND TableName IN ('appointments', 'invoices', 'insurance_claims', 'work_items')
    AND (Before IS NULL OR json_valid(Before)) AND (After IS NULL OR json_valid(After)))
SELECT TableName, EntityId, seq, b AS OldStatus, a AS NewStatus, UserId AS ChangedBy, ChangedAt
FROM c WHERE b IS DISTINCT FROM a
"""
