"""Reminders, missing bills, service metrics, claim problems and daily status counts, on rows made up for the tests."""

import json
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from carebeam.operators import claim_scrub, quality, status_counts, views, visits
from carebeam.session import scratch_path
from helpers import make, ts


def test_reminders_choose_a_channel_and_are_queued_once(spark):
    reach = [("a@b", "1"), ("a@b@c", "call 5"), ("@b", None), (None, "none"), (None, "7")]
    patients = make(spark, "patients", [{"Id": i, "Email": e, "Phone": p} for i, (e, p) in enumerate(reach)])
    at = lambda day: ts(f"2026-01-{day:02d}T06:00:00")
    rows = [{"Id": 10 + i, "PatientId": i, "Status": "scheduled", "ScheduledAt": at(5)} for i in range(5)]
    rows += [{"Id": 20, "PatientId": 0, "Status": "scheduled", "ScheduledAt": at(1)}, {"Id": 21, "PatientId": 0, "Status": "Scheduled", "ScheduledAt": at(5)},
             {"Id": 22, "PatientId": 0, "Status": "scheduled", "ScheduledAt": at(5), "DeletedAt": at(1)}]
    due = visits.appointment_reminders(make(spark, "appointments", rows), patients)
    queue = scratch_path(spark, "queue")
    first = visits.queue_reminders(due.where("AppointmentId < 20"), queue)
    assert {r["AppointmentId"]: r["Channel"] for r in first.collect()} == {10: "email", 11: "sms", 14: "sms"}
    for _ in range(2):
        again = visits.queue_reminders(due, queue)
    when = {r["AppointmentId"]: r["at"] for r in again.select("AppointmentId", F.unix_seconds("ScheduledFor").alias("at")).collect()}
    # The visit six hours ahead is announced at once.
    assert again.count() == 4 and when[10] == ts("2026-01-04T06:00:00").timestamp() and when[20] == ts("2026-01-01T00:00:00").timestamp()


def test_visits_without_a_bill(spark):
    done = [{"Id": i, "PatientId": 1, "Status": "completed"} for i in range(6)] + [{"Id": 9, "PatientId": 1, "Status": "cancelled"}]
    invoices = [{"Id": 1, "AppointmentId": 0, "Status": "draft"}, {"Id": 2, "AppointmentId": 1, "Status": "void"},
                {"Id": 3, "AppointmentId": 2, "Status": "paid", "DeletedAt": ts("2026-01-01T00:00:00")}, {"Id": 4, "PatientId": 1, "Status": "paid"}]
    claims = [{"Id": 1, "AppointmentId": 3, "Status": "denied"}, {"Id": 2, "Status": "approved"}]
    found = visits.unbilled_visits(make(spark, "appointments", done), make(spark, "invoices", invoices), make(spark, "insurance_claims", claims))
    assert sorted(r["Id"] for r in found.collect()) == [1, 2, 4, 5]


def test_service_metrics_count_a_visit_once_and_reject_negative_revenue(spark):
    day = ts("2026-01-05T23:30:00")
    visit = lambda id_, provider, minutes: {"Id": id_, "ServiceTypeId": 1, "ProviderId": provider, "Status": "completed", "ScheduledAt": day,
                                            "StartedAt": day, "CompletedAt": day + timedelta(minutes=minutes)}
    appointments = make(spark, "appointments", [visit(1, None, 10), visit(2, None, 11), visit(3, None, -5), visit(4, 7, 5)])
    invoices = make(spark, "invoices", [{"Id": i, "AppointmentId": a} for i, a in [(1, 1), (2, 1), (3, 4)]])
    pay = lambda id_, invoice, kind, status: {"Id": id_, "InvoiceId": invoice, "Type": kind, "Status": status, "Amount": Decimal("10.50")}
    payments = make(spark, "payment_transactions", [pay(1, 1, "charge", "settled"), pay(2, 2, "charge", "captured"), pay(3, 2, "charge", "failed"),
                                                    pay(4, 3, "refund", "refunded")])
    written = visits.store_service_metrics(visits.service_metrics(appointments, invoices, payments), scratch_path(spark, "metrics"))
    kept, rejected = [[tuple(r) for r in spark.read.parquet(written[t]).collect()] for t in ("service_metrics", "rejected_service_metrics")]
    assert kept == [(1, None, date(2026, 1, 5), 3, 0, 11, Decimal("21.00"))]
    assert rejected == [(1, 7, date(2026, 1, 5), 1, 0, 5, Decimal("-10.50"))]


def test_claim_problems(spark):
    day = ts("2026-03-31T23:59:00")
    appointments = make(spark, "appointments", [{"Id": 1, "PatientId": 1, "Status": "completed", "ScheduledAt": day},
                                                {"Id": 2, "PatientId": 2, "Status": "scheduled", "ScheduledAt": day + timedelta(minutes=1)},
                                                {"Id": 3, "PatientId": 1, "Status": "completed", "ScheduledAt": day, "DeletedAt": day}])
    policies = spark.createDataFrame([(1, 1, None, date(2026, 3, 31), None), (2, 1, date(2026, 4, 1), None, None)],
                                     "Id long, PatientId long, EffectiveDate date, ExpiryDate date, DeletedAt timestamp")
    claim = lambda id_, visit, policy: {"Id": id_, "AppointmentId": visit, "PolicyId": policy}
    claims = make(spark, "insurance_claims", [claim(1, 1, 1), claim(2, 2, 1), claim(3, 3, 1), claim(4, 1, 2), claim(5, 1, 2), claim(6, None, None),
                                              claim(7, None, None)])
    lines = make(spark, "claim_line_items", [{"Id": 10 * i + j, "ClaimId": i, "Code": None if (i, j) == (4, 1) else "x"} for i in range(1, 7) for j in range(2)])
    found = claim_scrub.claim_scrub(claims, appointments, policies, lines)
    assert sorted(tuple(r) for r in found.collect()) == [
        (2, "not_in_force"), (2, "other_patient"), (2, "visit_not_completed"), (3, "no_visit"), (4, "duplicate"), (4, "not_in_force"),
        (4, "uncoded_line"), (5, "duplicate"), (5, "not_in_force"), (6, "no_policy"), (6, "no_visit"), (7, "no_lines"), (7, "no_policy"), (7, "no_visit")]


def test_daily_status_counts_equal_a_replay_of_every_day(spark):
    pick = random.Random(4)
    first, days = date(2026, 1, 10), 20
    feed = [{"seq": seq, "TableName": "invoices", "EntityId": pick.choice([1, 1, 1, 2, 3]), "Op": pick.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]),
             "ChangedAt": ts("2026-01-01T00:00:00") + timedelta(hours=pick.randrange(24 * 40)),  # often earlier than a change with a lower number
             "After": pick.choice([json.dumps({"Status": s}) for s in ("draft", "paid", "void")] + ["{}", "not json", None])} for seq in range(150)]
    wanted = Counter()
    for day in (first + timedelta(days=i) for i in range(days)):
        status = {}
        for row in feed:
            if row["ChangedAt"].date() <= day:
                after = json.loads(row["After"]) if (row["After"] or "").startswith("{") else {}
                status[row["EntityId"]] = None if row["Op"] == "DELETE" else after.get("Status", status.get(row["EntityId"]))
        wanted.update((day, "invoices", s) for s in status.values() if s)
    copies = pick.sample(feed + feed[:40], len(feed) + 40)
    found = status_counts.daily_status_counts(make(spark, "change_feed", copies), first, first + timedelta(days=days - 1))
    assert {tuple(r)[:3]: r["entities"] for r in found.collect()} == wanted
    assert status_counts.daily_status_counts(make(spark, "change_feed", [])).count() == 0


def test_rules_of_keys_and_schedules_split_their_tables(spark):
    keys = spark.createDataFrame([(1, "active", None, None), (2, "retired", None, ts("2026-01-01T00:00:00")), (3, "pending", None, None), (4, None, None, None)],
                                 "Id long, Status string, ActivatedAt timestamp, RetiredAt timestamp").withColumn("CompromisedAt", F.col("RetiredAt"))
    days = spark.createDataFrame([(1, 0), (2, 7), (3, None)], "Id long, DayOfWeek int")
    tables, out = {"encryption_keys": keys, "schedule_templates": days}, scratch_path(spark, "split")
    broken = quality.check_violations(tables)
    assert sorted(tuple(r) for r in broken.collect()) == [("encryption_keys", "lifecycle", 1), ("schedule_templates", "day_range", 2)]
    quality.write_split(tables, broken, out)
    states = spark.read.parquet(f"{out}/encryption_keys").select("Id", "state").collect()
    assert {r["Id"]: r["state"] for r in states} == {1: "rejected", 2: "clean", 3: "clean", 4: "clean"}


def test_daily_work_sets(spark):
    some = lambda schema, *rows: spark.createDataFrame([*rows], f"Id long, {schema}")
    sets = views.daily_work_sets(
        some("Status string", (1, "pending"), (2, "failed")), some("Outcome string", (3, "partial"), (4, "success"), (5, None)),
        some("IsPrimary boolean", (6, True), (7, None)), some("ExpiryDate date", (8, None), (9, date(2026, 1, 1)), (10, date(2025, 12, 31))),
        some("IsActive boolean", (11, True), (12, False)))
    assert sorted((r["Id"], r["set_name"]) for r in sets.collect()) == [
        (1, "pending_events"), (3, "failed_actions"), (6, "primary_addresses"), (8, "current_policies"), (9, "current_policies"), (11, "active_providers")]
