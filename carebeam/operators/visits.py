"""Visits before and after they take place: reminders, missing bills and the service metrics table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.timeutil import add_seconds, ts_lit, utc_date
from carebeam.operators.billing import paid_per_invoice
from carebeam.operators.views import live
from carebeam.session import materialize, scratch_path
from carebeam.sources.snapshots import append, exists, run_name, write_version
from carebeam.sources.tables import read_table

AS_OF = "2026-01-01T00:00:00Z"
LEAD_HOURS = 24

# ---- reminders ----------------------------------------------------------------------------------

def appointment_reminders(appointments: DataFrame, patients: DataFrame, as_of: str | datetime = AS_OF,
                          lead_hours: int = LEAD_HOURS) -> DataFrame:
    """One notification for each scheduled visit whose patient can be reached: by email, else by text message.

    It is due lead_hours before the visit, or at once where that has passed.
    """
    channel = (F.when(F.col("Email").rlike("^[^@]+@[^@]+$"), "email")
               .when(F.col("Phone").rlike("[0-9]"), "sms"))
    reachable = live(patients).select(F.col("Id").alias("RecipientId"), channel.alias("Channel")).where(F.col("Channel").isNotNull())
    due = live(appointments).where((F.col("Status") == "scheduled") & (F.col("ScheduledAt") >= ts_lit(as_of))).select(
        F.col("Id").alias("AppointmentId"), F.col("PatientId").alias("RecipientId"),
        F.greatest(add_seconds(F.col("ScheduledAt"), -3600 * lead_hours), ts_lit(as_of)).alias("ScheduledFor"))
    return due.join(reachable, "RecipientId").select(
        "AppointmentId", "RecipientId", F.lit("patient").alias("RecipientType"), "Channel", F.lit("scheduled").alias("Status"), "ScheduledFor")


def queue_reminders(reminders: DataFrame, queue: str, run_id: str | None = None) -> DataFrame:
    """Appends the reminders of appointments that have none in the queue yet, and returns the whole queue."""
    spark = reminders.sparkSession
    if exists(spark, queue):
        reminders = reminders.join(spark.read.parquet(queue).select("AppointmentId"), "AppointmentId", "left_anti")
    append(reminders, queue, run_name("reminders", run_id))
    return spark.read.parquet(queue).drop("run")


def appointment_reminders_job(spark: SparkSession, base: str) -> DataFrame:
    due = appointment_reminders(read_table(spark, base, "appointments"), read_table(spark, base, "patients"))
    return queue_reminders(due, scratch_path(spark, "notification-queue"))


# ---- visits without a bill ----------------------------------------------------------------------

def unbilled_visits(appointments: DataFrame, invoices: DataFrame, claims: DataFrame) -> DataFrame:
    """Completed visits without a claim and without an invoice, void and deleted invoices aside."""
    invoiced = live(invoices).where(F.col("Status") != "void").select("AppointmentId")
    billed = invoiced.union(claims.select("AppointmentId")).where(F.col("AppointmentId").isNotNull())
    done = live(appointments).where(F.col("Status") == "completed")
    return done.join(billed, done["Id"] == billed["AppointmentId"], "left_anti").select(
        "Id", "PatientId", "ProviderId", "ServiceTypeId", "ScheduledAt")


def unbilled_visits_job(spark: SparkSession, base: str) -> DataFrame:
    return unbilled_visits(*[read_table(spark, base, t) for t in ("appointments", "invoices", "insurance_claims")])


# ---- service metrics ----------------------------------------------------------------------------

def service_metrics(appointments: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Visits, average minutes and money received per ServiceTypeId, ProviderId (null: one group) and Date.

    Payments are summed per invoice and then per visit, so that a visit counts
    once however it was paid.
    """
    money = (live(invoices).select(F.col("Id").alias("InvoiceId"), "AppointmentId").where(F.col("AppointmentId").isNotNull())
             .join(paid_per_invoice(payments), "InvoiceId").groupBy("AppointmentId").agg(F.sum("paid").alias("paid")))
    length = F.unix_micros("CompletedAt") - F.unix_micros("StartedAt")
    visits = live(appointments).select(
        F.col("Id").alias("AppointmentId"), "ServiceTypeId", "ProviderId", utc_date(F.col("ScheduledAt")).alias("Date"), "Status",
        F.when(length >= 0, length).alias("length"))
    sums = visits.join(money, "AppointmentId", "left").groupBy("ServiceTypeId", "ProviderId", "Date").agg(
        F.count_if(F.col("Status") == "completed").alias("CompletedCount"),
        F.count_if(F.col("Status") == "cancelled").alias("CancelledCount"),
        F.sum("length").alias("length"), F.count("length").alias("timed"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(22,2)").alias("Revenue"))
    # Whole minutes, halves up, without a detour through floating point.
    minutes = F.when(F.col("timed") > 0, F.expr("(2 * length + 60000000 * timed) div (120000000 * timed)"))
    return sums.select("ServiceTypeId", "ProviderId", "Date", "CompletedCount", "CancelledCount", minutes.alias("AverageDuration"), "Revenue")


def store_service_metrics(metrics: DataFrame, out_root: str) -> dict[str, str]:
    """Stores a version of the metrics table, and apart from it the rows with a negative revenue, which it may not hold."""
    metrics = materialize(metrics, "service-metrics")
    return {"service_metrics": write_version(metrics.where("Revenue >= 0"), f"{out_root}/service_metrics"),
            "rejected_service_metrics": write_version(metrics.where("Revenue < 0"), f"{out_root}/rejected_service_metrics")}


def service_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    metrics = service_metrics(*[read_table(spark, base, t) for t in ("appointments", "invoices", "payment_transactions")])
    return spark.read.parquet(store_service_metrics(metrics, scratch_path(spark, "metrics"))["service_metrics"])


# ---- the same results stated in SQL (DuckDB dialect), used to test the jobs ---------------------

APPOINTMENT_REMINDERS_SQL = """
SELECT a.Id AS AppointmentId, p.Id AS RecipientId, 'patient' AS RecipientType,
       CASE WHEN regexp_full_match(Email, '[^@]+@[^@]+') THEN 'email' ELSE 'sms' END AS Channel, 'scheduled' AS Status,
       greatest(ScheduledAt - INTERVAL 24 HOUR, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS ScheduledFor
FROM appointments a JOIN patients p ON p.Id = a.PatientId
WHERE a.DeletedAt IS NULL AND p.DeletedAt IS NULL AND a.Status = 'scheduled' AND ScheduledAt >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND (regexp_full_match(Email, '[^@]+@[^@]+') OR regexp_matches(Phone, '[0-9]'))
"""

UNBILLED_VISITS_SQL = """
SELECT Id, PatientId, ProviderId, ServiceTypeId, ScheduledAt FROM appointments a
WHERE DeletedAt IS NULL AND Status = 'completed'
  AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.AppointmentId = a.Id AND i.DeletedAt IS NULL AND i.Status <> 'void')
  AND NOT EXISTS (SELECT 1 FROM insurance_claims c WHERE c.AppointmentId = a.Id)
"""

SERVICE_METRICS_SQL = """
WITH m AS (SELECT AppointmentId, sum(CASE WHEN t.Type = 'charge' AND t.Status IN ('captured', 'settled') THEN Amount
                                          WHEN t.Type = 'refund' AND t.Status IN ('settled', 'refunded') THEN -Amount ELSE 0 END) AS paid
           FROM invoices i JOIN payment_transactions t ON t.InvoiceId = i.Id WHERE i.DeletedAt IS NULL GROUP BY AppointmentId),
v AS (SELECT a.*, paid, epoch_us(CompletedAt) - epoch_us(StartedAt) AS us
      FROM appointments a LEFT JOIN m ON m.AppointmentId = a.Id WHERE DeletedAt IS NULL)
SELECT ServiceTypeId, ProviderId, (ScheduledAt AT TIME ZONE 'UTC')::DATE AS Date,
       count(*) FILTER (Status = 'completed') AS CompletedCount, count(*) FILTER (Status = 'cancelled') AS CancelledCount,
       floor(avg(us) FILTER (us >= 0) / 60000000 + 0.5)::BIGINT AS AverageDuration, coalesce(sum(paid), 0)::DECIMAL(22,2) AS Revenue
FROM v GROUP BY ALL HAVING coalesce(sum(paid), 0) >= 0
"""
