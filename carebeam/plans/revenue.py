"""Billing refresh: reconcile ledgers, then rebuild and store the revenue mart.

Payments and adjustments are each aggregated per invoice and joined to the
invoices; the stored result is grouped by day.  The invoice snapshot and the
mart share a version folder, and readers switch to both at once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carebeam.operators.billing import AS_OF, reconcile_invoices
from carebeam.operators.marts import MARTS, revenue_by_day
from carebeam.session import scratch_path
from carebeam.sources.snapshots import commit_version, new_version_path, write_version
from carebeam.sources.tables import read_table


def reconciled_invoices(spark: SparkSession, base: str, as_of: str | datetime = AS_OF) -> DataFrame:
    return reconcile_invoices(
        read_table(spark, base, "invoices"),
        read_table(spark, base, "payment_transactions"),
        read_table(spark, base, "invoice_adjustments"),
        as_of,
    )


def revenue_mart_from_ledgers(invoices: DataFrame) -> DataFrame:
    """Daily revenue over reconciled invoices."""
    return revenue_by_day(invoices, "AdjustmentsTotal", "PaidAmount")


def run_revenue_refresh(spark: SparkSession, base: str, out_root: str,
                        as_of: str | datetime = AS_OF) -> dict[str, str]:
    """Store the reconciled invoices and the mart built from them; returns both paths.

    Both lie in one version folder under out_root, which becomes current only
    once both are whole, so readers never see one without the other.
    """
    version = new_version_path(out_root)
    paths = {name: f"{version}/{name}" for name in ("invoices", "mv_daily_revenue")}
    reconciled_invoices(spark, base, as_of).write.parquet(paths["invoices"])
    revenue_mart_from_ledgers(spark.read.parquet(paths["invoices"])).write.parquet(paths["mv_daily_revenue"])
    commit_version(spark, version)
    return paths


def revenue_mart_refresh_job(spark: SparkSession, base: str, as_of: str | datetime = AS_OF) -> DataFrame:
    """The daily revenue mart as a refresh into a new folder under the shared checkpoint folder stored it."""
    stored = run_revenue_refresh(spark, base, scratch_path(spark, "revenue"), as_of)
    return spark.read.parquet(stored["mv_daily_revenue"])


REPORT = StructType([
    StructField("mart", StringType()),
    StructField("rows", LongType()),
    StructField("error", StringType()),
])


def refresh_marts(spark: SparkSession, base: str, out_root: str, builders=None) -> DataFrame:
    """Recompute and store every mart in name order.

    Each mart goes to a fresh version folder; a failing mart is reported
    with its error and the others still run.  Returns (mart, rows, error).
    """
    builders = builders or MARTS
    report = []
    for name in sorted(builders):
        try:
            path = write_version(builders[name](spark, base), f"{out_root}/{name}")
            report.append((name, spark.read.parquet(path).count(), None))
        except Exception as exc:
            report.append((name, None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(report, REPORT)


def refresh_marts_job(spark: SparkSession, base: str) -> DataFrame:
    """Refresh all marts into a new folder under the shared checkpoint folder."""
    return refresh_marts(spark, base, scratch_path(spark, "marts"))


# The billing refresh stated in SQL (DuckDB dialect), used to test the job.
REVENUE_MART_REFRESH_SQL = """
WITH p AS (
  SELECT InvoiceId, sum(CASE WHEN Type = 'charge' AND Status IN ('captured', 'settled') THEN Amount
                             WHEN Type = 'refund' AND Status IN ('settled', 'refunded') THEN -Amount
                             ELSE 0 END) AS paid
  FROM payment_transactions WHERE InvoiceId IS NOT NULL GROUP BY 1),
a AS (SELECT InvoiceId, sum(Amount) AS adj FROM invoice_adjustments WHERE InvoiceId IS NOT NULL GROUP BY 1),
i AS (
  SELECT CAST(coalesce(IssuedAt, CreatedAt) AT TIME ZONE 'UTC' AS DATE) AS Day, coalesce(Total, 0) AS total,
         coalesce(a.adj, 0) AS adj, coalesce(p.paid, 0) AS paid
  FROM invoices LEFT JOIN p ON p.InvoiceId = invoices.Id LEFT JOIN a ON a.InvoiceId = invoices.Id
  WHERE DeletedAt IS NULL)
SELECT Day, CAST(sum(total) AS DECIMAL(22,2)) AS total_invoiced, CAST(sum(adj) AS DECIMAL(22,2)) AS total_adjustments,
       CAST(sum(total + adj) AS DECIMAL(22,2)) AS total_net, CAST(sum(paid) AS DECIMAL(22,2)) AS total_paid,
       CAST(sum(greatest(total + adj - paid, 0)) AS DECIMAL(22,2)) AS outstanding_amount
FROM i GROUP BY Day
"""
