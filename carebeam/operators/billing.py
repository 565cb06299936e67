"""Invoice and claim ledgers: line amounts, net totals and reconciliation.

Stored rollups (`PaidAmount`, `AdjustmentsTotal`, claim amounts) can go
stale against their ledgers.  Reconciliation recomputes them from the
whole current ledger: each ledger is aggregated once per parent key
(partial aggregation runs map-side, so an invoice on a long payment plan
does not skew the shuffle) and joined back one-to-one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.timeutil import ts_lit
from carebeam.sources.tables import read_table

AS_OF = "2026-01-01T00:00:00Z"

# Payment rows that move money: charge statuses add, refund statuses subtract.
CHARGE_STATUSES = ["captured", "settled"]
REFUND_STATUSES = ["settled", "refunded"]


def line_amount(qty: str, price: str):
    """coalesce(qty,0) * coalesce(price,0), exact, rounded half-up to cents."""
    prod = F.coalesce(F.col(qty), F.lit(0)) * F.coalesce(F.col(price), F.lit(0))
    return F.round(prod, 2).cast("decimal(12,2)")


def invoice_line_totals(lines: DataFrame) -> DataFrame:
    """LineTotal of each invoice line."""
    return lines.select("Id", "InvoiceId", line_amount("Quantity", "UnitPrice").alias("LineTotal"))


def claim_line_charges(lines: DataFrame) -> DataFrame:
    """LineCharge of each claim line; lines of unknown claims are kept."""
    return lines.select("Id", "ClaimId", line_amount("Quantity", "UnitCharge").alias("LineCharge"))


def net_total():
    return F.coalesce(F.col("Total"), F.lit(0)) + F.coalesce(F.col("AdjustmentsTotal"), F.lit(0))


def invoice_net_totals(invoices: DataFrame) -> DataFrame:
    return invoices.select("Id", net_total().alias("NetTotal"))


def invoice_financial_summary(invoices: DataFrame) -> DataFrame:
    """Live invoices with NetTotal and an unclamped Outstanding balance."""
    net = net_total()
    return invoices.filter(F.col("DeletedAt").isNull()).select(
        "Id", "PatientId", "AppointmentId", "Status", "Currency", "SubTotal", "Tax", "Total",
        "AdjustmentsTotal", "PaidAmount", net.alias("NetTotal"),
        (net - F.coalesce(F.col("PaidAmount"), F.lit(0))).alias("Outstanding"),
        "DueDate", "IssuedAt", "PaidAt", "CreatedAt", "UpdatedAt",
    )


def paid_per_invoice(payments: DataFrame) -> DataFrame:
    """Signed settled money per invoice: (InvoiceId, paid)."""
    signed = (
        F.when((F.col("Type") == "charge") & F.col("Status").isin(CHARGE_STATUSES), F.col("Amount"))
        .when((F.col("Type") == "refund") & F.col("Status").isin(REFUND_STATUSES), -F.col("Amount"))
        .otherwise(F.lit(0).cast("decimal(12,2)"))
    )
    return (
        payments.filter(F.col("InvoiceId").isNotNull())
        .groupBy("InvoiceId")
        .agg(F.sum(signed).alias("paid"))
    )


def adjustments_per_invoice(adjustments: DataFrame) -> DataFrame:
    """Signed adjustment sum per invoice: (InvoiceId, adjustments)."""
    return (
        adjustments.filter(F.col("InvoiceId").isNotNull())
        .groupBy("InvoiceId")
        .agg(F.sum("Amount").alias("adjustments"))
    )


def reconcile_payments(invoices: DataFrame, payments: DataFrame, as_of: str | datetime = AS_OF,
                       touched: DataFrame | None = None) -> DataFrame:
    """Invoices with PaidAmount recomputed from the payment ledger.

    PaidAt becomes as_of when the new amount covers a positive Total, and
    is kept otherwise; Status never changes.  With `touched` (a frame of
    InvoiceId), only those invoices are recomputed and restamped.
    """
    paid = paid_per_invoice(payments)
    inv = invoices.withColumnRenamed("PaidAmount", "_OldPaidAmount").withColumnRenamed("PaidAt", "_OldPaidAt")
    joined = inv.join(paid, inv["Id"] == paid["InvoiceId"], "left").drop("InvoiceId")
    new_paid = F.coalesce(F.col("paid"), F.lit(0).cast("decimal(22,2)"))
    covered = new_paid >= F.col("Total")
    stamp = F.when(covered & (F.col("Total") > 0), ts_lit(as_of)).otherwise(F.col("_OldPaidAt"))
    if touched is not None:
        t = touched.select(F.col("InvoiceId").alias("_t")).distinct().withColumn("_hit", F.lit(True))
        joined = joined.join(t, joined["Id"] == t["_t"], "left").drop("_t")
        hit = F.col("_hit").isNotNull()
        new_paid = F.when(hit, new_paid).otherwise(F.col("_OldPaidAmount").cast("decimal(22,2)"))
        stamp = F.when(hit, stamp).otherwise(F.col("_OldPaidAt"))
    out = joined.withColumn("PaidAmount", new_paid).withColumn("PaidAt", stamp)
    return out.select(*[c for c in invoices.columns])


def reconcile_adjustments(invoices: DataFrame, adjustments: DataFrame,
                          as_of: str | datetime = AS_OF) -> DataFrame:
    """Invoices with AdjustmentsTotal recomputed, NetTotal from it, UpdatedAt = as_of."""
    adj = adjustments_per_invoice(adjustments)
    joined = invoices.join(adj, invoices["Id"] == adj["InvoiceId"], "left").drop("InvoiceId")
    total = F.coalesce(F.col("adjustments"), F.lit(0).cast("decimal(22,2)"))
    return (
        joined.withColumn("AdjustmentsTotal", total)
        .withColumn("NetTotal", F.coalesce(F.col("Total"), F.lit(0)) + F.col("AdjustmentsTotal"))
        .withColumn("UpdatedAt", ts_lit(as_of))
        .drop("adjustments")
    )


def reconcile_invoices(invoices: DataFrame, payments: DataFrame, adjustments: DataFrame,
                       as_of: str | datetime = AS_OF) -> DataFrame:
    """Both ledgers at once: PaidAmount, PaidAt, AdjustmentsTotal, NetTotal."""
    paid = reconcile_payments(invoices, payments, as_of)
    return reconcile_adjustments(paid, adjustments, as_of)


def reconcile_claims(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Claims with ApprovedAmount and PaidAmount rolled up from their lines.

    A claim without lines keeps its stored amounts; BilledAmount is untouched.
    """
    approved = F.coalesce(F.col("ApprovedAmount"), F.lit(0))
    roll = lines.groupBy(F.col("ClaimId")).agg(
        F.sum(approved).alias("_approved"),
        F.sum(F.when(F.col("Status").isin("paid", "partial"), approved).otherwise(F.lit(0))).alias("_paid"),
        F.count(F.lit(1)).alias("_lines"),
    )
    joined = claims.join(roll, claims["Id"] == roll["ClaimId"], "left").drop("ClaimId")
    has = F.col("_lines").isNotNull()
    return (
        joined.withColumn("ApprovedAmount", F.when(has, F.col("_approved")).otherwise(
            F.col("ApprovedAmount").cast("decimal(22,2)")))
        .withColumn("PaidAmount", F.when(has, F.col("_paid")).otherwise(F.col("PaidAmount").cast("decimal(22,2)")))
        .drop("_approved", "_paid", "_lines")
    )


# ---- jobs over a folder of landed tables -------------------------------------------------------

def claim_line_charges_job(spark: SparkSession, base: str) -> DataFrame:
    return claim_line_charges(read_table(spark, base, "claim_line_items"))


def invoice_net_totals_job(spark: SparkSession, base: str) -> DataFrame:
    return invoice_net_totals(read_table(spark, base, "invoices"))


def invoice_financial_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return invoice_financial_summary(read_table(spark, base, "invoices")).select(
        "Id", "PatientId", "Status", "Total", "AdjustmentsTotal", "PaidAmount", "NetTotal", "Outstanding")


def reconcile_payments_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    out = reconcile_payments(read_table(spark, base, "invoices"), read_table(spark, base, "payment_transactions"),
                             as_of)
    return out.select("Id", "Total", "PaidAmount", "PaidAt", "Status")


def reconcile_adjustments_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    out = reconcile_adjustments(read_table(spark, base, "invoices"), read_table(spark, base, "invoice_adjustments"),
                                as_of)
    return out.select("Id", "AdjustmentsTotal", "NetTotal", "UpdatedAt")


def reconcile_claims_job(spark: SparkSession, base: str) -> DataFrame:
    out = reconcile_claims(read_table(spark, base, "insurance_claims"), read_table(spark, base, "claim_line_items"))
    return out.select("Id", "ApprovedAmount", "PaidAmount", "BilledAmount")


# ---- the same results stated in SQL (DuckDB dialect), used to test the jobs --------------------

CLAIM_LINE_CHARGES_SQL = """
SELECT Id, ClaimId, CAST(round(coalesce(Quantity, 0) * coalesce(UnitCharge, 0), 2) AS DECIMAL(12,2)) AS LineCharge
FROM claim_line_items
"""

INVOICE_NET_TOTALS_SQL = """
SELECT Id, coalesce(Total, 0) + coalesce(AdjustmentsTotal, 0) AS NetTotal FROM invoices
"""

INVOICE_FINANCIAL_SUMMARY_SQL = """
SELECT Id, PatientId, AppointmentId, Status, Currency, SubTotal, Tax, Total, AdjustmentsTotal, PaidAmount,
       coalesce(Total, 0) + coalesce(AdjustmentsTotal, 0) AS NetTotal,
       coalesce(Total, 0) + coalesce(AdjustmentsTotal, 0) - coalesce(PaidAmount, 0) AS Outstanding,
       DueDate, IssuedAt, PaidAt, CreatedAt, UpdatedAt
FROM invoices WHERE DeletedAt IS NULL
"""

RECONCILE_PAYMENTS_SQL = """
WITH p AS (
  SELECT InvoiceId, sum(CASE WHEN Type = 'charge' AND Status IN ('captured', 'settled') THEN Amount
                             WHEN Type = 'refund' AND Status IN ('settled', 'refunded') THEN -Amount
                             ELSE 0 END) AS paid
  FROM payment_transactions WHERE InvoiceId IS NOT NULL GROUP BY 1)
SELECT i.Id, i.Total, CAST(coalesce(p.paid, 0) AS DECIMAL(22,2)) AS PaidAmount,
       CASE WHEN coalesce(p.paid, 0) >= i.Total AND i.Total > 0 THEN TIMESTAMPTZ '2026-01-01 00:00:00+00'
            ELSE i.PaidAt END AS PaidAt,
       i.Status
FROM invoices i LEFT JOIN p ON p.InvoiceId = i.Id
"""

RECONCILE_ADJUSTMENTS_SQL = """
WITH a AS (SELECT InvoiceId, sum(Amount) AS adj FROM invoice_adjustments WHERE InvoiceId IS NOT NULL GROUP BY 1)
SELECT i.Id, CAST(coalesce(a.adj, 0) AS DECIMAL(22,2)) AS AdjustmentsTotal,
       CAST(coalesce(i.Total, 0) + coalesce(a.adj, 0) AS DECIMAL(23,2)) AS NetTotal,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS UpdatedAt
FROM invoices i LEFT JOIN a ON a.InvoiceId = i.Id
"""

RECONCILE_CLAIMS_SQL = """
WITH l AS (
  SELECT ClaimId, sum(coalesce(ApprovedAmount, 0)) AS approved,
         sum(CASE WHEN Status IN ('paid', 'partial') THEN coalesce(ApprovedAmount, 0) ELSE 0 END) AS paid
  FROM claim_line_items GROUP BY 1)
SELECT c.Id, CAST(CASE WHEN l.ClaimId IS NULL THEN c.ApprovedAmount ELSE l.approved END AS DECIMAL(22,2))
         AS ApprovedAmount,
       CAST(CASE WHEN l.ClaimId IS NULL THEN c.PaidAmount ELSE l.paid END AS DECIMAL(22,2)) AS PaidAmount,
       c.BilledAmount
FROM insurance_claims c LEFT JOIN l ON l.ClaimId = c.Id
"""
