"""Keeping the daily revenue mart current from a stream of payments.

Spark's streaming aggregation keeps the running paid amount per invoice
(state is one decimal per invoice, checkpointed).  Each micro-batch receives
only the invoices whose amount changed.  It compares their new amounts with
the ones logged before and appends, for the days of those invoices, by how
much paid and outstanding money changed (a late payment updates its invoice's
day, not its own).  The current mart is the sum of these rows and of the mart
before any payment.

Invoices and logged amounts are stored by range of invoice id, and a batch
reads only the ranges it touches.  Batch outputs are keyed by batch id, so a
replayed batch counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.timeutil import utc_date
from carebeam.operators.billing import CHARGE_STATUSES, REFUND_STATUSES, adjustments_per_invoice
from carebeam.session import scratch_path
from carebeam.sources.snapshots import publish
from carebeam.sources.streams import stream_table
from carebeam.sources.tables import read_table
from carebeam.streaming.common import read_batches, run_available, write_batch

MONEY_SUM = "decimal(22,2)"
MEASURES = ["total_invoiced", "total_adjustments", "total_net", "total_paid", "outstanding_amount"]
MART_SCHEMA = "Day date, " + ", ".join(f"{m} {MONEY_SUM}" for m in MEASURES)
BASE_SCHEMA = f"InvoiceId long, Day date, total decimal(12,2), adj {MONEY_SUM}, id_range long"
PAID_SCHEMA = f"InvoiceId long, paid {MONEY_SUM}, batch_id string, id_range long"
#: Invoices that one folder of the stored tables spans.
RANGE_INVOICES = 10_000_000


def invoice_base(invoices: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Live invoices with their day, total and adjustments (InvoiceId, Day, total, adj)."""
    adj = adjustments_per_invoice(adjustments)
    live = invoices.filter(F.col("DeletedAt").isNull()).select(
        F.col("Id").alias("InvoiceId"), utc_date(F.coalesce(F.col("IssuedAt"), F.col("CreatedAt"))).alias("Day"),
        F.coalesce(F.col("Total"), F.lit(0)).alias("total"))
    return live.join(adj, "InvoiceId", "left").withColumn(
        "adj", F.coalesce(F.col("adjustments"), F.lit(0).cast("decimal(22,2)"))).drop("adjustments")


def by_day(rows: DataFrame, invoiced: Column, adjustments: Column, paid: Column, outstanding: Column) -> DataFrame:
    """Sums of the mart's measures per Day."""
    values = [invoiced, adjustments, invoiced + adjustments, paid, outstanding]
    return rows.groupBy("Day").agg(*[F.sum(v).cast(MONEY_SUM).alias(m) for m, v in zip(MEASURES, values)])


def start(spark: SparkSession, base: str, out_root: str, checkpoint: str, trigger_available_now: bool = True,
          max_files_per_trigger: int | None = None):
    id_range = F.floor(F.col("InvoiceId") / RANGE_INVOICES)
    invoices = invoice_base(read_table(spark, base, "invoices"), read_table(spark, base, "invoice_adjustments"))
    publish(invoices.withColumn("id_range", id_range), f"{out_root}/invoices", ["id_range"])
    stored = spark.read.schema(BASE_SCHEMA).parquet(f"{out_root}/invoices")
    none, net = F.lit(0).cast(MONEY_SUM), F.col("total") + F.col("adj")
    owed = lambda paid: F.greatest(net - paid, none)
    publish(by_day(stored, F.col("total"), F.col("adj"), none, owed(none)), f"{out_root}/mart/batch_id=initial")

    pays = stream_table(spark, base, "payment_transactions", max_files_per_trigger)
    signed = (F.when((F.col("Type") == "charge") & F.col("Status").isin(CHARGE_STATUSES), F.col("Amount"))
              .when((F.col("Type") == "refund") & F.col("Status").isin(REFUND_STATUSES), -F.col("Amount"))
              .otherwise(F.lit(0).cast("decimal(12,2)")))
    running = (pays.filter(F.col("InvoiceId").isNotNull()).groupBy("InvoiceId")
               .agg(F.sum(signed).alias("paid")))

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed.select("InvoiceId", F.col("paid").cast(MONEY_SUM).alias("paid"), id_range.alias("id_range")),
                    f"{out_root}/paid_log", batch_id, "id_range")
        log = read_batches(spark, f"{out_root}/paid_log", PAID_SCHEMA)
        this = f"{batch_id:012d}"
        new = log.filter(F.col("batch_id") == this)
        touched = F.col("id_range").isin([r[0] for r in new.select("id_range").distinct().collect()])
        before = (log.filter(touched & (F.col("batch_id") < this)).join(new.select("InvoiceId"), "InvoiceId", "left_semi")
                  .groupBy("InvoiceId").agg(F.max_by("paid", "batch_id").alias("before")))
        rows = (stored.filter(touched).join(new.select("InvoiceId", "paid"), "InvoiceId").join(before, "InvoiceId", "left")
                .withColumn("before", F.coalesce("before", none)))
        paid, old = F.coalesce("paid", none), F.col("before")
        write_batch(by_day(rows, none, none, paid - old, owed(paid) - owed(old)), f"{out_root}/mart", batch_id)

    w = running.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger_available_now else w
    return w.start()


def current_mart(spark: SparkSession, out_root: str) -> DataFrame:
    """Every day's measures after all stored batches."""
    rows = read_batches(spark, f"{out_root}/mart", MART_SCHEMA)
    return rows.groupBy("Day").agg(*[F.sum(m).cast(MONEY_SUM).alias(m) for m in MEASURES])


def revenue_mart_incremental_job(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "revenue_incremental")
    run_available(start(spark, base, root, f"{root}/_checkpoint"))
    return current_mart(spark, root)
