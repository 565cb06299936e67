"""Slots from templates, stays in a status and open balances, against plain replays and SQL; all rows are made up for the tests."""

import json
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carebeam.operators import dwell, receivables, slot_templates
from carebeam.session import scratch_path
from carebeam.sources.tables import read_table
from helpers import bag, duck, make, sql_bag, ts

TEMPLATE = "Id long, ProviderId long, DayOfWeek int, StartTime string, EndTime string, SlotDuration int"
RANGE = "ProviderId long, StartTime timestamp, EndTime timestamp"


def replay_slots(templates, taken, first, last):
    out, day = [], first
    while day <= last:
        candidates = []
        for id_, provider, weekday, start, end, length in templates:
            if weekday == day.isoweekday() % 7 and length:
                at, stop = ts(f"{day}T{start}:00"), ts(f"{day}T{end}:00")
                while at + timedelta(minutes=length) <= stop:
                    candidates.append((at, id_, provider, at + timedelta(minutes=length)))
                    at += timedelta(minutes=length)
        opened = []
        for at, id_, provider, until in sorted(candidates):
            if not any(p == provider and s < until and at < e and s < e for p, s, e in taken + opened):
                opened.append((provider, at, until))
                out.append((provider, at, until, id_))
        day += timedelta(days=1)
    return out


def test_slots_equal_a_replay(spark):
    pick = random.Random(9)
    clock = lambda low, high: f"{pick.randrange(low, high):02d}:{pick.choice(['00', '10', '30'])}"
    templates = [(i, i % 4, i % 7, clock(0, 12), clock(10, 24), pick.choice([20, 45, 60, 700])) for i in range(60)]
    templates += [(90, 1, 3, "12:00", "09:00", 30), (91, 1, 3, "09:00", "12:00", 0), (92, 1, 3, "09:00", "12:00", None)]
    span = lambda: (pick.randrange(4), s := ts("2026-02-01T00:00:00") + timedelta(minutes=pick.randrange(30_000)), s + timedelta(minutes=pick.randrange(-20, 300)))
    blackouts, held = [span() for _ in range(30)], [span() for _ in range(60)]
    slots = make(spark, "provider_time_slots", [{"Id": 500 + i, "ProviderId": p, "StartTime": s, "EndTime": e, "Status": "held",
                                                 "DeletedAt": s if i >= 50 else None} for i, (p, s, e) in enumerate(held)])
    written = slot_templates.open_slots(spark.createDataFrame(templates, TEMPLATE), spark.createDataFrame(blackouts, RANGE), slots,
                                        "2026-02-01", "2026-02-20", scratch_path(spark, "slots"))
    opened = spark.read.parquet(written["opened_slots"])
    times = [F.unix_micros(c) for c in ("StartTime", "EndTime")]
    wanted = replay_slots(templates, blackouts + held[:50], date(2026, 2, 1), date(2026, 2, 20))
    micros = lambda t: int(t.timestamp()) * 1_000_000
    assert sorted(tuple(r) for r in opened.select("ProviderId", *times, "TemplateId").collect()) == sorted(
        (p, micros(s), micros(e), t) for p, s, e, t in wanted)
    assert sorted(r["Id"] for r in opened.collect()) == list(range(560, 560 + len(wanted)))
    table = spark.read.parquet(written["provider_time_slots"])
    assert table.count() == table.select("Id").distinct().count() == 60 + len(wanted) and set(table.columns) == set(slots.columns)


def test_candidate_slots_are_not_broadcast(spark):
    templates = spark.createDataFrame([(1, 1, 1, "08:00", "16:00", 30)], TEMPLATE)
    none, slots = spark.createDataFrame([], RANGE), make(spark, "provider_time_slots", [])
    plan = slot_templates.generate_slots(templates, none, slots, "2026-01-01", "2026-12-31")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def replay_stays(changes):
    now, out = {}, defaultdict(list)
    for c in sorted({c["seq"]: c for c in changes}.values(), key=lambda c: c["seq"]):
        key, status = (c["TableName"], c["EntityId"]), None
        if c["Op"] != "DELETE":
            try:
                status = json.loads(c["After"] or "{}").get("Status")
            except ValueError:
                pass
            if status is None:
                continue
        old = now.get(key)
        if old and old[0] == status:
            continue
        if old:
            out[key[0], old[0]].append((c["ChangedAt"] - old[1]).total_seconds())
        now[key] = (status, c["ChangedAt"]) if status is not None else None
    for (table, _), held in now.items():
        if held:
            out[table, held[0]].append(None)
    ended = lambda stays: [s for s in stays if s is not None]
    return {k: (len(v), len(v) - len(ended(v)), statistics.median(ended(v)) if ended(v) else None) for k, v in out.items()}


@pytest.mark.parametrize("block", [7, dwell.BLOCK])
def test_stays_equal_a_replay(spark, block):
    pick = random.Random(block)
    texts = ['{"Status": "a"}', '{"Status": "b"}', '{"Status": "A"}', '{"Status": null}', "{}", "not json", None]
    changes = [{"seq": i, "TableName": pick.choice(["invoices", "work_items"]), "Op": pick.choice(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"]),
                "EntityId": 1 if pick.random() < 0.4 else pick.randrange(30), "After": pick.choice(texts),
                "ChangedAt": ts("2025-01-01T00:00:00") + timedelta(seconds=i * 10 + pick.randrange(40))} for i in range(600)]
    feed = changes + pick.sample(changes, 80)
    pick.shuffle(feed)
    got = dwell.status_dwell_times(make(spark, "change_feed", feed + [{**changes[0], "seq": 9999, "TableName": "patients"}]), block)
    assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == replay_stays(changes)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stays_and_balances_equal_their_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    for job, sql in ((dwell.status_dwell_times_job, dwell.STATUS_DWELL_TIMES_SQL), (receivables.receivables_aging_job, receivables.RECEIVABLES_AGING_SQL)):
        got = job(spark, base)
        assert bag(got) == sql_bag(duck(base), sql, got.columns)


def test_balances_by_age(spark):
    day = lambda text: date.fromisoformat(text)
    invoice = lambda id_, due, total, **more: {"Id": id_, "PatientId": 1, "Currency": "USD", "Total": total and Decimal(total), "DueDate": due and day(due), "PaidAmount": Decimal(999), **more}
    invoices = make(spark, "invoices", [
        invoice(1, "2026-01-01", 10), invoice(2, "2025-12-31", 20), invoice(3, "2025-12-02", 30), invoice(4, "2025-12-01", 40), invoice(5, None, 50),
        invoice(6, "2025-10-03", 60), invoice(7, "2025-10-02", 70), invoice(8, "2025-01-01", 80), invoice(9, "2025-01-01", 90, DeletedAt=ts("2025-01-01T00:00:00")),
        invoice(10, "2025-01-01", None), invoice(11, "2025-01-01", 5, Currency="EUR")])
    pay = lambda invoice_id, amount, kind, status: {"InvoiceId": invoice_id, "Amount": Decimal(amount), "Type": kind, "Status": status}
    payments = make(spark, "payment_transactions", [pay(8, 80, "charge", "settled"), pay(2, 5, "charge", "captured"), pay(2, 2, "refund", "settled"),
                                                    pay(1, 9, "charge", "failed"), pay(3, 9, "charge", "refunded")])
    adjustments = make(spark, "invoice_adjustments", [{"InvoiceId": 10, "Amount": Decimal(3)}, {"InvoiceId": 11, "Amount": Decimal(-5)}])
    rows = receivables.receivables_aging(invoices, payments, adjustments).collect()
    assert [[r["Currency"], *map(int, tuple(r)[2:])] for r in rows] == [["USD", 60, 47, 40, 60, 73, 280]]
