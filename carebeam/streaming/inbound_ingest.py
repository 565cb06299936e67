"""Streaming ingest of partner events.

Rows whose payload is not JSON are quarantined.  Of the others, the first
event per (SourceSystem, DedupKey) is kept, earliest ReceivedAt and then
lowest Id, even when a later copy arrives first.  Each micro-batch stores the
first event of every key it holds, by month of receipt, so its cost depends on
its own rows alone.  Readers leave out the events for which another batch has
an earlier one; the key columns of the stored table are all they need for
that.  Rows without a key never clash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carebeam.functions.timeutil import utc_month
from carebeam.operators.inbound import KEY
from carebeam.schemas import TABLES
from carebeam.session import scratch_path
from carebeam.sources.streams import stream_table
from carebeam.streaming.common import read_batches, run_available, write_batch

EVENT = TABLES["inbound_events"]
KEPT_SCHEMA = StructType(EVENT.fields + [StructField("batch_id", StringType()), StructField("month", StringType())])


def first_events(events: DataFrame) -> DataFrame:
    """The earliest event of every key, and all events without a DedupKey."""
    order = F.struct(F.col("ReceivedAt").isNull(), "ReceivedAt", "Id")
    firsts = (events.filter(F.col("DedupKey").isNotNull()).groupBy(*KEY)
              .agg(F.min_by(F.struct(*events.columns), order).alias("first")).select("first.*"))
    return firsts.unionByName(events.filter(F.col("DedupKey").isNull()))


def start(spark: SparkSession, base: str, out_root: str, checkpoint: str, trigger_available_now: bool = True,
          max_files_per_trigger: int | None = None):
    """Start the ingest; kept rows go to out_root/kept, rejects to out_root/quarantine."""
    events = stream_table(spark, base, "inbound_events", max_files_per_trigger)
    invalid = F.try_parse_json(F.col("Payload")).isNull()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter(invalid).withColumn("reason", F.lit("Payload is not JSON")), f"{out_root}/quarantine", batch_id)
        kept = first_events(batch.filter(~invalid)).withColumn("month", utc_month(F.col("ReceivedAt")))
        write_batch(kept, f"{out_root}/kept", batch_id, partition_by="month")

    w = events.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger_available_now else w
    return w.start()


def kept_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """The first event of every key over all batches, and those without a key, with their month."""
    kept = read_batches(spark, f"{out_root}/kept", KEPT_SCHEMA)
    # A batch stores a key once, so a key has no more rows here than there are batches.
    by_age = Window.partitionBy(*KEY).orderBy(F.col("ReceivedAt").asc_nulls_last(), "Id", "batch_id")
    later = (kept.filter(F.col("DedupKey").isNotNull()).select(*KEY, "ReceivedAt", "Id", "batch_id")
             .withColumn("place", F.row_number().over(by_age)).filter("place > 1")
             .select(*[F.col(c).alias(f"_{c}") for c in (*KEY, "batch_id")]))
    same = (kept["DedupKey"] == F.col("_DedupKey")) & (kept["batch_id"] == F.col("_batch_id")) \
        & kept["SourceSystem"].eqNullSafe(F.col("_SourceSystem"))
    return kept.join(later, same, "left_anti").drop("batch_id")


def inbound_event_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "inbound_event_ingest")
    run_available(start(spark, base, root, f"{root}/_checkpoint"))
    return kept_rows(spark, root).select("Id", "SourceSystem", "EventType", "DedupKey", "Status", "Payload",
                                         "ReceivedAt", "month")


# The ingest's kept rows stated in SQL (DuckDB dialect), used to test the job.
INBOUND_EVENT_INGEST_SQL = """
WITH v AS (SELECT * FROM inbound_events WHERE json_valid(Payload)),
k AS (SELECT *, row_number() OVER (PARTITION BY SourceSystem, DedupKey ORDER BY ReceivedAt ASC NULLS LAST, Id) AS rn
      FROM v WHERE DedupKey IS NOT NULL)
SELECT Id, SourceSystem, EventType, DedupKey, Status, Payload, ReceivedAt,
       strftime(ReceivedAt AT TIME ZONE 'UTC', '%Y%m') AS month FROM k WHERE rn = 1
UNION ALL
SELECT Id, SourceSystem, EventType, DedupKey, Status, Payload, ReceivedAt,
       strftime(ReceivedAt AT TIME ZONE 'UTC', '%Y%m') AS month FROM v WHERE DedupKey IS NULL
"""


def watermarked_dedup(events: DataFrame, delay: str = "90 days") -> DataFrame:
    """A bounded-state alternative: keep the first copy per key seen within the
    watermark delay (`dropDuplicatesWithinWatermark`), keyless rows passing
    through untouched.  State lives only as long as the delay, and the copy
    kept is the first one the stream meets, not necessarily the earliest."""
    keyed = events.filter(F.col("DedupKey").isNotNull()).withWatermark("ReceivedAt", delay) \
        .dropDuplicatesWithinWatermark(["SourceSystem", "DedupKey"])
    return keyed.unionByName(events.filter(F.col("DedupKey").isNull()))
