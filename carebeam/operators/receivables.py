"""What patients still owe, by how long it is overdue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.timeutil import date_lit
from carebeam.operators.billing import adjustments_per_invoice, paid_per_invoice
from carebeam.sources.tables import read_table

AS_OF = "2026-01-01"
#: Columns and the last day overdue that each one takes; none for the last column.
AGES = [("not_due", 0), ("days_1_30", 30), ("days_31_60", 60), ("days_61_90", 90), ("days_over_90", None)]


def receivables_aging(invoices: DataFrame, payments: DataFrame, adjustments: DataFrame, as_of: str | date = AS_OF) -> DataFrame:
    """Sums of open balances per PatientId and Currency: one column for each age, and their total.

    Balances come from the ledgers, not from the amounts stored with invoices.
    Invoices that are settled or overpaid are left out; without a due date
    nothing is overdue.
    """
    none = F.lit(0).cast("decimal(22,2)")
    live = invoices.where(F.col("DeletedAt").isNull()).select(F.col("Id").alias("InvoiceId"), "PatientId", "Currency", "Total", "DueDate")
    balance = F.coalesce("Total", none) + F.coalesce("adjustments", none) - F.coalesce("paid", none)
    late = F.coalesce(F.date_diff(date_lit(as_of), "DueDate"), F.lit(0))
    age = F.lit(AGES[-1][0])
    for name, last in reversed(AGES[:-1]):
        age = F.when(late <= last, F.lit(name)).otherwise(age)
    owed = (live.join(paid_per_invoice(payments), "InvoiceId", "left").join(adjustments_per_invoice(adjustments), "InvoiceId", "left")
            .select("PatientId", "Currency", balance.alias("balance"), age.alias("age")).where("balance > 0"))
    sums = [F.sum(F.when(F.col("age") == name, F.col("balance")).otherwise(none)).cast("decimal(22,2)").alias(name) for name, _ in AGES]
    return owed.groupBy("PatientId", "Currency").agg(*sums, F.sum("balance").cast("decimal(22,2)").alias("total"))


def receivables_aging_job(spark: SparkSession, base: str, as_of: str | date = AS_OF) -> DataFrame:
    return receivables_aging(*[read_table(spark, base, t) for t in ("invoices", "payment_transactions", "invoice_adjustments")], as_of)


# The same sums stated in SQL (DuckDB dialect), used to test the job.
RECEIVABLES_AGING_SQL = """
WITH p AS (SELECT InvoiceId, sum(CASE WHEN Type = 'charge' AND Status IN ('captured', 'settled') THEN Amount
                                      WHEN Type = 'refund' AND Status IN ('settled', 'refunded') THEN -Amount ELSE 0 END) AS paid
           FROM payment_transactions GROUP BY InvoiceId),
a AS (SELECT InvoiceId, sum(Amount) AS adjusted FROM invoice_adjustments GROUP BY InvoiceId),
b AS (SELECT PatientId, Currency, coalesce(Total, 0) + coalesce(adjusted, 0) - coalesce(paid, 0) AS balance,
             coalesce(DATE '2026-01-01' - DueDate, 0) AS late
      FROM invoices LEFT JOIN p ON p.InvoiceId = Id LEFT JOIN a ON a.InvoiceId = Id WHERE DeletedAt IS NULL)
SELECT PatientId, Currency, sum(CASE WHEN late <= 0 THEN balance ELSE 0 END)::DECIMAL(22,2) AS not_due,
       sum(CASE WHEN late BETWEEN 1 AND 30 THEN balance ELSE 0 END)::DECIMAL(22,2) AS days_1_30,
       sum(CASE WHEN late BETWEEN 31 AND 60 THEN balance ELSE 0 END)::DECIMAL(22,2) AS days_31_60,
       sum(CASE WHEN late BETWEEN 61 AND 90 THEN balance ELSE 0 END)::DECIMAL(22,2) AS days_61_90,
       sum(CASE WHEN late > 90 THEN balance ELSE 0 END)::DECIMAL(22,2) AS days_over_90, sum(balance)::DECIMAL(22,2) AS total
FROM b WHERE balance > 0 GROUP BY PatientId, Currency
"""
