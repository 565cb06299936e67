"""Small inputs with the rows they must give written out by hand, nulls and boundary cases included."""

import datetime as dt
from decimal import Decimal as D

import pytest

from carebeam.operators import billing, changes, claims, geo, history, keys, marts, quality, views
from carebeam.plans.revenue import revenue_mart_from_ledgers

from helpers import make, ts

NOON, LATE = ts("2025-03-01T12:00:00"), ts("2025-03-01T23:59:59.999999")
NEXT = ts("2025-03-02T00:00:00")
DAY, DAY2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


def rows(df, *cols):
    """Sorted tuples, with times in UTC seconds."""
    plain = lambda v: int(v.timestamp()) if isinstance(v, dt.datetime) else v
    return sorted((tuple(plain(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def at(when):
    return int(when.timestamp())


@pytest.fixture
def feed(spark):
    """Change 3 was delivered twice, change 4 has no user, change 5 is not JSON."""
    change = lambda seq, table, op, entity, user, before, after, when: {
        "seq": seq, "TableName": table, "Op": op, "EntityId": entity, "UserId": user, "ActorRole": "clerk",
        "Before": before, "After": after, "ChangedAt": when}
    return make(spark, "change_feed", [
        change(1, "patients", "INSERT", 7, "ann", None, '{"Id": 7}', NOON),
        change(3, "appointments", "UPDATE", 1, "ann", '{"Status": "scheduled"}', '{"Status": "completed"}', LATE),
        change(3, "appointments", "UPDATE", 1, "ann", '{"Status": "scheduled"}', '{"Status": "completed"}', LATE),
        change(2, "appointments", "UPDATE", 1, "bob", '{"Status": "scheduled"}', '{"Status": "in_progress"}', NEXT),
        change(4, "patients", "DELETE", 8, None, '{"Id": 8}', None, NOON),
        change(5, "appointments", "UPDATE", 2, "bob", None, "{", NEXT),
        change(6, "appointments", "UPDATE", 99, "bob", None, '{"Status": "completed"}', NEXT),
    ])


def test_updates_follow_the_largest_seq(spark, feed):
    stored = make(spark, "appointments", [{"Id": i, "Status": "scheduled", "UpdatedAt": NOON} for i in (1, 2, 3)])
    got = rows(changes.apply_updates(stored, feed), "Id", "Status", "UpdatedAt")
    assert got == [(1, "completed", at(LATE)), (2, "scheduled", at(NEXT)), (3, "scheduled", at(NOON))]


def test_audit_needs_a_user(feed):
    audit, rejected = history.audit_events(feed)
    assert rows(audit, "seq", "EntityType", "EntityId", "Action", "UserId", "Outcome", "Metadata") == [
        (1, "patients", 7, "insert", "ann", "success", "{}"), (2, "appointments", 1, "update", "bob", "success", "{}"),
        (3, "appointments", 1, "update", "ann", "success", "{}"), (5, "appointments", 2, "update", "bob", "success", "{}"),
        (6, "appointments", 99, "update", "bob", "success", "{}")]
    assert rows(rejected, "seq") == [(4,)]
    assert rows(history.patient_audit(feed), "seq", "EntityType", "EntityId", "Action", "old_row", "new_row") == [
        (1, "patient", 7, "insert", None, '{"Id": 7}')]


def test_outbox_has_one_event_for_each_change(feed):
    got = rows(history.outbox_enqueue(feed), "seq", "EventType", "AggregateId", "Payload", "Status", "RetryCount", "SchemaVersion")
    assert got == [(1, "patients.insert", 7, '{"Id": 7}', "pending", 0, 1),
                   (2, "appointments.update", 1, '{"Status": "in_progress"}', "pending", 0, 1),
                   (3, "appointments.update", 1, '{"Status": "completed"}', "pending", 0, 1),
                   (4, "patients.delete", 8, "{}", "pending", 0, 1), (5, "appointments.update", 2, "{", "pending", 0, 1),
                   (6, "appointments.update", 99, '{"Status": "completed"}', "pending", 0, 1)]


def test_days_of_appointments(spark):
    visit = lambda i, status, when, minutes=None, **more: {
        "Id": i, "Status": status, "ScheduledAt": when, "StartedAt": NOON if minutes is not None else None,
        "CompletedAt": NOON + dt.timedelta(minutes=minutes) if minutes is not None else None, **more}
    got = marts.daily_appointments(make(spark, "appointments", [
        visit(1, "completed", NOON, 45), visit(2, "completed", LATE, -14.5), visit(3, "scheduled", LATE),
        visit(4, "in_progress", NEXT), visit(5, "cancelled", NOON, DeletedAt=NOON)]))
    assert rows(got, "Day", "scheduled_count", "completed_count", "cancelled_count", "avg_duration_minutes") == [
        (DAY, 1, 2, 0, 15.25), (DAY2, 0, 0, 0, None)]


INVOICES = [
    {"Id": 1, "IssuedAt": LATE, "Total": D("100.00"), "AdjustmentsTotal": D("-10.00"), "PaidAmount": D("95.00")},
    {"Id": 2, "CreatedAt": NOON, "Total": D("20.00")},
    {"Id": 3, "IssuedAt": NEXT, "CreatedAt": NOON},
    {"Id": 4, "IssuedAt": NOON, "Total": D("999.00"), "DeletedAt": NOON},
]
MEASURES = ("Day", "total_invoiced", "total_adjustments", "total_net", "total_paid", "outstanding_amount")


def test_days_of_revenue(spark):
    # The first invoice is overpaid, which lowers nobody else's debt.
    assert rows(marts.daily_revenue(make(spark, "invoices", INVOICES)), *MEASURES) == [
        (DAY, D("120.00"), D("-10.00"), D("110.00"), D("95.00"), D("20.00")), (DAY2, D("0.00"),) + (D("0.00"),) * 4]


def test_revenue_from_the_ledgers(spark):
    pay = lambda kind, status, amount, invoice: {"Type": kind, "Status": status, "Amount": D(amount), "InvoiceId": invoice}
    payments = make(spark, "payment_transactions", [
        pay("charge", "captured", "50.00", 1), pay("charge", "settled", "30.00", 1), pay("charge", "failed", "7.00", 1),
        pay("refund", "settled", "5.00", 1), pay("charge", "settled", "20.00", None)])
    ledger = make(spark, "invoice_adjustments", [
        {"InvoiceId": 2, "Amount": D("-4.00")}, {"InvoiceId": 2, "Amount": D("1.50")}, {"InvoiceId": 77, "Amount": D("9.00")}])
    invoices = billing.reconcile_invoices(make(spark, "invoices", INVOICES), payments, ledger)
    assert rows(revenue_mart_from_ledgers(invoices), *MEASURES)[0] == (
        DAY, D("120.00"), D("-2.50"), D("117.50"), D("75.00"), D("42.50"))
    got = billing.reconcile_adjustments(make(spark, "invoices", INVOICES), ledger)
    assert rows(got, "Id", "AdjustmentsTotal", "NetTotal") == [
        (1, D("0.00"), D("100.00")), (2, D("-2.50"), D("17.50")), (3, D("0.00"), D("0.00")), (4, D("0.00"), D("999.00"))]


def test_denial_rates_round_halves_up(spark):
    answered = [{"Id": i, "Status": "denied" if i == 0 else "rejected", "ResponseAt": NOON, "DenialReasonCode": "CO-16"} for i in range(32)]
    open_ = [{"Id": 40, "CreatedAt": NEXT, "DenialReasonCode": "ZZ-77"}]
    stored = make(spark, "insurance_claims", answered + open_)
    assert rows(marts.daily_denial_rates(stored), "Day", "total_claims", "denied_claims", "denial_rate_pct") == [
        (DAY, 32, 1, D("3.13")), (DAY2, 1, 0, D("0.00"))]
    assert rows(claims.claim_denials_summary(stored, claims.denial_reasons(spark)), "Code", "denied_count", "total_claims",
                "denial_rate_percent") == [("CO-109", 0, 0, None), ("CO-16", 1, 32, D("3.13")), ("CO-97", 0, 0, None), ("PR-1", 0, 0, None)]


def test_marked_records_keep_their_content(spark):
    stored = make(spark, "medical_records", [{"Id": 1, "KeyVersion": 1, "Content": "a", "DeletedAt": NOON},
                                             {"Id": 2, "KeyVersion": None, "Content": None, "UpdatedAt": NOON}])
    got = keys.mark_reencrypted(stored, spark.createDataFrame([(1, 4)], "Id long, new_key_version int"), "2026-01-01T00:00:00Z")
    new = at(ts("2026-01-01T00:00:00"))
    assert rows(got, "Id", "KeyVersion", "ReencryptedAt", "UpdatedAt", "Content") == [(1, 4, new, new, "a"), (2, None, None, at(NOON), None)]


def test_open_pairs_and_working_sets(spark):
    pairs = spark.createDataFrame([(1, 2, "new"), (1, 3, "reviewed"), (2, 3, "merged"), (4, 5, None), (4, 6, "New")],
                                  "PatientId1 long, PatientId2 long, Status string")
    assert rows(views.open_duplicates(pairs), "PatientId1", "PatientId2") == [(1, 2), (1, 3)]
    got = views.working_sets(
        make(spark, "appointments", [{"Id": 1, "Status": "scheduled", "DeletedAt": NOON}, {"Id": 2, "Status": "Scheduled"}, {"Id": 3}]),
        make(spark, "medical_records", [{"Id": 4, "KeyVersion": 0}, {"Id": 5}]),
        make(spark, "claim_line_items", [{"Id": 6, "CodeId": 1}, {"Id": 7}]))
    assert rows(got, "set_name", "Id") == [("coded_lines", 6), ("keyed_records", 4), ("open_appointments", 1)]


def test_a_point_on_an_edge_is_outside(spark):
    square = '{"type": "Polygon", "coordinates": [[[0,0],[2,0],[2,2],[0,2],[0,0]]]}'
    areas = geo.service_area_geometry(spark.createDataFrame(
        [(1, "square", "polygon", square)], "Id long, Name string, Type string, Definition string").selectExpr(
        "*", "cast(null as array<array<array<array<double>>>>) Geom"))
    sites = spark.createDataFrame([(1, "in", (1.0, 1.0)), (2, "edge", (2.0, 1.0)), (3, "nowhere", None)],
                                  "Id long, Name string, Geom struct<lon: double, lat: double>")
    pairs = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (1, 9)], "FacilityId long, ServiceAreaId long")
    assert rows(geo.facility_in_area(pairs, sites, areas), "FacilityId", "ServiceAreaId", "Inside") == [
        (1, 1, True), (1, 9, False), (2, 1, False), (3, 1, False)]
    assert rows(geo.facility_coverage(sites, areas), "FacilityName", "ServiceAreaName", "Inside") == [
        ("edge", "square", False), ("in", "square", True)]
    assert rows(geo.facility_coverage(sites, areas, inside_only=True), "FacilityId") == [(1,)]


def test_broken_rules(spark):
    tables = {
        "patients": make(spark, "patients", [
            {"Id": 1, "DateOfBirth": dt.date(2025, 12, 31), "MedicalRecordNumber": "m"},
            {"Id": 2, "DateOfBirth": dt.date(2026, 1, 1), "MedicalRecordNumber": "m"}, {"Id": 3, "MedicalRecordNumber": "M"}, {"Id": 4}]),
        "appointments": make(spark, "appointments", [
            {"Id": 1, "PatientId": 1, "Status": "scheduled", "StartedAt": NOON, "CompletedAt": NOON},
            {"Id": 2, "PatientId": 9, "Status": "Scheduled", "StartedAt": LATE, "CompletedAt": NOON}, {"Id": 3}]),
    }
    assert rows(quality.check_violations(tables), "table", "rule", "Id") == [
        ("appointments", "completed_after_started", 2), ("patients", "dob_past", 2)]
    domain = rows(quality.domain_violations(tables), "table", "column", "rule", "Id")
    assert ("appointments", "Status", "enum", 2) in domain and ("appointments", "PatientId", "required", 3) in domain
    assert not [r for r in domain if r[0] == "appointments" and r[3] == 1 and r[1] in ("Status", "PatientId")]
    assert rows(quality.unique_violations(tables), "table", "key_name", "key_value", "count") == [
        ("patients", "MedicalRecordNumber", "m", 2)]
    assert rows(quality.orphan_rows(tables), "table", "column", "Id", "missing") == [("appointments", "PatientId", 2, 9)]
    scan = rows(quality.data_quality_scan(tables), "table", "rule", "key")
    assert {r for r in scan if not r[1].startswith("required_")} == {
        ("appointments", "completed_after_started", "2"), ("appointments", "enum_Status", "2"), ("appointments", "orphan_PatientId", "2"),
        ("patients", "dob_past", "2"), ("patients", "unique_MedicalRecordNumber", "1"), ("patients", "unique_MedicalRecordNumber", "2")}
