"""The five daily marts.

Each mart is one aggregation keyed by a UTC day (and, for utilization, a
provider).  Counts use conditional aggregates so each input is read and
shuffled once; percentages are exact decimals rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.numeric import percent_2dp
from carebeam.functions.timeutil import seconds_between, utc_date
from carebeam.operators.stats import exact_median
from carebeam.sources.tables import read_table

MONEY_SUM = "decimal(22,2)"


def _live(df: DataFrame) -> DataFrame:
    return df.filter(F.col("DeletedAt").isNull())


def daily_appointments(appointments: DataFrame) -> DataFrame:
    """Per UTC day of ScheduledAt: scheduled, completed and cancelled counts and
    the mean visit length in minutes over rows with both start and completion."""
    both = F.col("StartedAt").isNotNull() & F.col("CompletedAt").isNotNull()
    minutes = F.when(both, seconds_between(F.col("CompletedAt"), F.col("StartedAt")) / F.lit(60.0))
    return (
        _live(appointments)
        .groupBy(utc_date(F.col("ScheduledAt")).alias("Day"))
        .agg(
            F.count_if(F.col("Status") == "scheduled").alias("scheduled_count"),
            F.count_if(F.col("Status") == "completed").alias("completed_count"),
            F.count_if(F.col("Status") == "cancelled").alias("cancelled_count"),
            F.avg(minutes).alias("avg_duration_minutes"),
        )
    )


def revenue_by_day(invoices: DataFrame, adjustments_col: str, paid_col: str) -> DataFrame:
    """Daily revenue over live invoices, from the given adjustment and paid columns."""
    total = F.coalesce(F.col("Total"), F.lit(0))
    adj = F.coalesce(F.col(adjustments_col), F.lit(0))
    paid = F.coalesce(F.col(paid_col), F.lit(0))
    net = total + adj
    outstanding = F.greatest(net - paid, F.lit(0))
    day = utc_date(F.coalesce(F.col("IssuedAt"), F.col("CreatedAt")))
    return (
        _live(invoices)
        .groupBy(day.alias("Day"))
        .agg(
            F.sum(total).cast(MONEY_SUM).alias("total_invoiced"),
            F.sum(adj).cast(MONEY_SUM).alias("total_adjustments"),
            F.sum(net).cast(MONEY_SUM).alias("total_net"),
            F.sum(paid).cast(MONEY_SUM).alias("total_paid"),
            F.sum(outstanding).cast(MONEY_SUM).alias("outstanding_amount"),
        )
    )


def daily_revenue(invoices: DataFrame) -> DataFrame:
    """Daily revenue from invoices as stored (no reconciliation)."""
    return revenue_by_day(invoices, "AdjustmentsTotal", "PaidAmount")


def provider_utilization(slots: DataFrame, appointments: DataFrame) -> DataFrame:
    """Per provider and UTC day of its live slots: available and booked slots,
    completed live appointments, and booked over available in percent."""
    s = (
        _live(slots)
        .groupBy("ProviderId", utc_date(F.col("StartTime")).alias("Day"))
        .agg(
            F.count_if(F.col("Status") == "available").alias("slots_available"),
            F.count_if(F.col("Status") == "booked").alias("slots_booked"),
        )
    )
    a = (
        _live(appointments)
        .filter(F.col("ProviderId").isNotNull())
        .groupBy("ProviderId", utc_date(F.col("ScheduledAt")).alias("Day"))
        .agg(F.count_if(F.col("Status") == "completed").alias("completed_appts"))
    )
    return s.join(a, ["ProviderId", "Day"], "left").select(
        "ProviderId", "Day", "slots_available", "slots_booked", "completed_appts",
        percent_2dp(F.col("slots_booked"), F.col("slots_available")).alias("utilization_pct"),
    )


def daily_denial_rates(claims: DataFrame) -> DataFrame:
    """Per UTC day of response (else creation): claims, denials, denial percent."""
    day = utc_date(F.coalesce(F.col("ResponseAt"), F.col("CreatedAt")))
    agg = claims.groupBy(day.alias("Day")).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("Status") == "denied").alias("denied_claims"),
    )
    return agg.withColumn("denial_rate_pct", percent_2dp(F.col("denied_claims"), F.col("total_claims")))


def workitem_sla(work_items: DataFrame) -> DataFrame:
    """Per UTC creation day: opened, completed, breached (expired) items, breach
    percent, and the exact interpolated median seconds to completion (a
    distributed exact median, so a crowded day is not held in one task)."""
    ttc = F.when(F.col("CompletedAt").isNotNull(), seconds_between(F.col("CompletedAt"), F.col("CreatedAt")))
    items = work_items.select(utc_date(F.col("CreatedAt")).alias("Day"), "CompletedAt", "Status", ttc.alias("_ttc"))
    agg = items.groupBy("Day").agg(
        F.count(F.lit(1)).alias("opened"),
        F.count("CompletedAt").alias("completed"),
        F.count_if(F.col("Status") == "expired").alias("breaches"),
    )
    med = exact_median(items, ["Day"], "_ttc", "median_time_to_complete_seconds").withColumnRenamed("Day", "_mday")
    agg = agg.join(med, agg["Day"].eqNullSafe(med["_mday"]), "left").drop("_mday")
    return agg.select(
        "Day", "opened", "completed", "breaches",
        percent_2dp(F.col("breaches"), F.col("opened")).alias("breach_rate_pct"),
        "median_time_to_complete_seconds",
    )


# ---- jobs over a folder of landed tables -------------------------------------------------------

def daily_appointments_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_appointments(read_table(spark, base, "appointments"))


def daily_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_revenue(read_table(spark, base, "invoices"))


def provider_utilization_job(spark: SparkSession, base: str) -> DataFrame:
    return provider_utilization(read_table(spark, base, "provider_time_slots"),
                                read_table(spark, base, "appointments"))


def daily_denial_rates_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_denial_rates(read_table(spark, base, "insurance_claims"))


def workitem_sla_job(spark: SparkSession, base: str) -> DataFrame:
    return workitem_sla(read_table(spark, base, "work_items"))


# Mart name -> builder over a folder of landed tables, in refresh (name) order.
MARTS = {
    "mv_claims_denial_rates": daily_denial_rates_job,
    "mv_daily_appointments": daily_appointments_job,
    "mv_daily_revenue": daily_revenue_job,
    "mv_provider_utilization": provider_utilization_job,
    "mv_workitem_sla": workitem_sla_job,
}


# ---- the same marts stated in SQL (DuckDB dialect), used to test the jobs ----------------------

DAILY_APPOINTMENTS_SQL = """
SELECT CAST(ScheduledAt AT TIME ZONE 'UTC' AS DATE) AS Day,
       count(*) FILTER (WHERE Status = 'scheduled') AS scheduled_count,
       count(*) FILTER (WHERE Status = 'completed') AS completed_count,
       count(*) FILTER (WHERE Status = 'cancelled') AS cancelled_count,
       avg(CASE WHEN StartedAt IS NOT NULL AND CompletedAt IS NOT NULL
                THEN (epoch_us(CompletedAt) - epoch_us(StartedAt)) / 60000000.0 END) AS avg_duration_minutes
FROM appointments WHERE DeletedAt IS NULL GROUP BY 1
"""

DAILY_REVENUE_SQL = """
SELECT CAST(coalesce(IssuedAt, CreatedAt) AT TIME ZONE 'UTC' AS DATE) AS Day,
       CAST(sum(coalesce(Total, 0)) AS DECIMAL(22,2)) AS total_invoiced,
       CAST(sum(coalesce(AdjustmentsTotal, 0)) AS DECIMAL(22,2)) AS total_adjustments,
       CAST(sum(coalesce(Total, 0) + coalesce(AdjustmentsTotal, 0)) AS DECIMAL(22,2)) AS total_net,
       CAST(sum(coalesce(PaidAmount, 0)) AS DECIMAL(22,2)) AS total_paid,
       CAST(sum(greatest(coalesce(Total, 0) + coalesce(AdjustmentsTotal, 0) - coalesce(PaidAmount, 0), 0))
            AS DECIMAL(22,2)) AS outstanding_amount
FROM invoices WHERE DeletedAt IS NULL GROUP BY 1
"""

PROVIDER_UTILIZATION_SQL = """
WITH s AS (
  SELECT ProviderId, CAST(StartTime AT TIME ZONE 'UTC' AS DATE) AS Day,
         count(*) FILTER (WHERE Status = 'available') AS slots_available,
         count(*) FILTER (WHERE Status = 'booked') AS slots_booked
  FROM provider_time_slots WHERE DeletedAt IS NULL GROUP BY 1, 2),
a AS (
  SELECT ProviderId, CAST(ScheduledAt AT TIME ZONE 'UTC' AS DATE) AS Day,
         count(*) FILTER (WHERE Status = 'completed') AS completed_appts
  FROM appointments WHERE DeletedAt IS NULL AND ProviderId IS NOT NULL GROUP BY 1, 2)
SELECT s.ProviderId, s.Day, s.slots_available, s.slots_booked, a.completed_appts,
       CASE WHEN s.slots_available > 0
            THEN CAST(((20000 * s.slots_booked + s.slots_available) // (2 * s.slots_available)) / 100.0
                      AS DECIMAL(10,2)) END AS utilization_pct
FROM s LEFT JOIN a ON s.ProviderId = a.ProviderId AND s.Day = a.Day
"""

DAILY_DENIAL_RATES_SQL = """
SELECT CAST(coalesce(ResponseAt, CreatedAt) AT TIME ZONE 'UTC' AS DATE) AS Day,
       count(*) AS total_claims,
       count(*) FILTER (WHERE Status = 'denied') AS denied_claims,
       CAST(((20000 * count(*) FILTER (WHERE Status = 'denied') + count(*)) // (2 * count(*))) / 100.0
            AS DECIMAL(10,2)) AS denial_rate_pct
FROM insurance_claims GROUP BY 1
"""

WORKITEM_SLA_SQL = """
SELECT CAST(CreatedAt AT TIME ZONE 'UTC' AS DATE) AS Day,
       count(*) AS opened,
       count(CompletedAt) AS completed,
       count(*) FILTER (WHERE Status = 'expired') AS breaches,
       CAST(((20000 * count(*) FILTER (WHERE Status = 'expired') + count(*)) // (2 * count(*))) / 100.0
            AS DECIMAL(10,2)) AS breach_rate_pct,
       quantile_cont(CAST((epoch_us(CompletedAt) - epoch_us(CreatedAt)) / 1000000.0 AS DOUBLE), 0.5)
            AS median_time_to_complete_seconds
FROM work_items GROUP BY 1
"""
