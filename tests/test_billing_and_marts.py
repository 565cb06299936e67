"""Ledger reconciliation and marts on small hand-built rows."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from carebeam.operators import billing, marts
from helpers import make, ts


def test_reconcile_payments_example(spark):
    inv = make(spark, "invoices", [{"Id": 1, "Total": D("100.00"), "PaidAt": None},
                                   {"Id": 2, "Total": D("10.00")}, {"Id": 3, "Total": None}])
    pays = make(spark, "payment_transactions", [
        {"Id": 1, "InvoiceId": 1, "Type": "charge", "Status": "captured", "Amount": D("100")},
        {"Id": 2, "InvoiceId": 1, "Type": "charge", "Status": "authorized", "Amount": D("50")},
        {"Id": 3, "InvoiceId": 1, "Type": "refund", "Status": "settled", "Amount": D("30")},
        {"Id": 4, "InvoiceId": 1, "Type": "refund", "Status": "captured", "Amount": D("5")},
        {"Id": 5, "InvoiceId": 1, "Type": "adjustment", "Status": "settled", "Amount": D("9")},
        {"Id": 6, "InvoiceId": 2, "Type": "charge", "Status": "settled", "Amount": D("10")},
        {"Id": 7, "InvoiceId": None, "Type": "charge", "Status": "settled", "Amount": D("99")},
        {"Id": 8, "InvoiceId": 3, "Type": "charge", "Status": "settled", "Amount": D("1")},
        {"Id": 9, "InvoiceId": 42, "Type": "charge", "Status": "settled", "Amount": D("1")},
    ])
    out = {r["Id"]: r for r in billing.reconcile_payments(inv, pays, "2026-01-01T00:00:00Z").collect()}
    assert out[1]["PaidAmount"] == D("70.00") and out[1]["PaidAt"] is None
    assert out[2]["PaidAmount"] == D("10.00") and out[2]["PaidAt"] is not None
    assert out[3]["PaidAmount"] == D("1.00") and out[3]["PaidAt"] is None
    assert len(out) == 3


def test_reconcile_is_idempotent(spark, sf001):
    from carebeam.sources.tables import read_table
    inv = read_table(spark, sf001, "invoices")
    pays = read_table(spark, sf001, "payment_transactions")
    once = billing.reconcile_payments(inv, pays)
    twice = billing.reconcile_payments(once, pays)
    cols = ["Id", "PaidAmount", "PaidAt"]
    assert once.select(cols).exceptAll(twice.select(cols)).count() == 0


def test_reconcile_claims_keeps_amounts_without_lines(spark):
    claims = make(spark, "insurance_claims", [
        {"Id": 1, "ApprovedAmount": D("80"), "PaidAmount": None, "BilledAmount": D("90")},
        {"Id": 2, "ApprovedAmount": D("80"), "PaidAmount": D("5")}])
    lines = make(spark, "claim_line_items", [
        {"Id": 1, "ClaimId": 2, "ApprovedAmount": None, "Status": "paid"},
        {"Id": 2, "ClaimId": 2, "ApprovedAmount": D("7"), "Status": "partial"},
        {"Id": 3, "ClaimId": 2, "ApprovedAmount": D("3"), "Status": None},
        {"Id": 4, "ClaimId": 99, "ApprovedAmount": D("3"), "Status": "paid"}])
    out = {r["Id"]: r for r in billing.reconcile_claims(claims, lines).collect()}
    assert out[1]["ApprovedAmount"] == D("80") and out[1]["PaidAmount"] is None and out[1]["BilledAmount"] == D("90")
    assert out[2]["ApprovedAmount"] == D("10") and out[2]["PaidAmount"] == D("7")


def test_line_amounts_round_half_up(spark):
    lines = spark.createDataFrame([(1, 1, D("1.25"), D("0.10")), (2, 1, None, D("3")), (3, 1, D("2"), None)],
                                  "Id long, InvoiceId long, Quantity decimal(10,2), UnitPrice decimal(12,2)")
    got = {r["Id"]: r["LineTotal"] for r in billing.invoice_line_totals(lines).collect()}
    assert got == {1: D("0.13"), 2: D("0.00"), 3: D("0.00")}


def test_workitem_median_interpolates(spark):
    items = make(spark, "work_items", [
        {"Id": 1, "Status": "completed", "CreatedAt": ts("2025-01-01T00:00:00"), "CompletedAt": ts("2025-01-01T00:01:00")},
        {"Id": 2, "Status": "expired", "CreatedAt": ts("2025-01-01T00:00:00"), "CompletedAt": ts("2025-01-01T00:02:01")},
        {"Id": 3, "Status": "open", "CreatedAt": ts("2025-01-01T05:00:00")},
    ])
    row = marts.workitem_sla(items).first()
    assert row["opened"] == 3 and row["completed"] == 2 and row["breaches"] == 1
    assert row["median_time_to_complete_seconds"] == 90.5 and row["breach_rate_pct"] == D("33.33")


def test_utilization_null_when_nothing_available(spark):
    slots = make(spark, "provider_time_slots", [
        {"Id": 1, "ProviderId": 1, "StartTime": ts("2025-01-01T09:00:00"), "EndTime": ts("2025-01-01T09:30:00"),
         "Status": "booked"},
        {"Id": 2, "ProviderId": 2, "StartTime": ts("2025-01-01T09:00:00"), "EndTime": ts("2025-01-01T09:30:00"),
         "Status": "available"}])
    appts = make(spark, "appointments", [
        {"Id": 1, "ProviderId": 2, "Status": "scheduled", "ScheduledAt": ts("2025-01-01T10:00:00")}])
    out = {r["ProviderId"]: r for r in marts.provider_utilization(slots, appts).collect()}
    assert out[1]["utilization_pct"] is None and out[1]["completed_appts"] is None
    assert out[2]["utilization_pct"] == D("0.00") and out[2]["completed_appts"] == 0
