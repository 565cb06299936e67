"""Merge chains, duplicate flags, patient merges and slot reservation."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from carebeam.operators import identity, quality, scheduling
from helpers import make, ts


def test_merge_chains_resolve_and_reject(spark):
    m = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (10, 11), (20, 21), (21, 20), (30, 31), (30, 32), (40, 40)],
                              "LoserId long, WinnerId long")
    roots, rejected = identity.resolve_merge_chains(m)
    got = {r["PatientId"]: (r["RootId"], r["hops"]) for r in roots.collect()}
    assert got == {1: (4, 3), 2: (4, 2), 3: (4, 1), 10: (11, 1)}
    assert {r["PatientId"] for r in rejected.collect()} == {20, 21, 30, 40}


def test_flag_duplicates_keeps_status(spark):
    pairs = spark.createDataFrame([(1, 2, D("0.9"), "name+dob", "reviewed")],
                                  "PatientId1 long, PatientId2 long, SimilarityScore decimal(5,4), Reason string, "
                                  "Status string")
    flags = spark.createDataFrame([(1, 2, 1, D("0.95"), "rescored"), (2, 2, 1, D("0.97"), "later"),
                                   (3, 5, 5, D("1"), "self"), (4, 7, 3, D("0.5"), "new")],
                                  "seq long, PatientIdA long, PatientIdB long, SimilarityScore decimal(5,4), Reason string")
    out, rejected = identity.flag_duplicates(pairs, flags)
    got = {(r["PatientId1"], r["PatientId2"]): (r["SimilarityScore"], r["Reason"], r["Status"]) for r in out.collect()}
    assert got == {(1, 2): (D("0.9700"), "later", "reviewed"), (3, 7): (D("0.5000"), "new", "new")}
    assert rejected.count() == 1


def test_merge_preserves_invoice_totals(spark):
    tables = {
        "patients": make(spark, "patients", [{"Id": 1}, {"Id": 2}, {"Id": 3}, {"Id": 4, "DeletedAt": ts("2024-01-01T00:00:00")}]),
        "invoices": make(spark, "invoices", [{"Id": 1, "PatientId": 1, "Total": D("5")},
                                             {"Id": 2, "PatientId": 2, "Total": D("7")},
                                             {"Id": 3, "PatientId": 3, "Total": D("11")}]),
        "appointments": make(spark, "appointments", [{"Id": 1, "PatientId": 1}]),
    }
    merges = spark.createDataFrame([(1, 2), (2, 3), (4, 3)], "LoserId long, WinnerId long")
    out = identity.merge_patients(tables, merges, user="tester")
    inv = {r["Id"]: r["PatientId"] for r in out["invoices"].collect()}
    assert inv == {1: 3, 2: 3, 3: 3}
    total = out["invoices"].agg(F.sum("Total")).first()[0]
    assert total == D("23")
    live = {r["Id"] for r in out["patients"].filter("DeletedAt IS NULL").collect()}
    assert live == {3}
    assert {r["PatientId"] for r in out["rejected"].collect()} == {4}
    assert out["audit"].count() == 4


def replay_all(slots, requests):
    """Brute force: every request in seq order against the whole slot table."""
    live = [dict(s) for s in slots]
    held = {s["AppointmentId"] for s in live if s["AppointmentId"] is not None}
    out, next_id = {}, max(s["Id"] for s in slots)
    ranks = {r["seq"]: i + 1 for i, r in enumerate(sorted(requests, key=lambda r: r["seq"]))}
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["AppointmentId"] in held:
            out[r["seq"]] = ("rejected_has_slot", None)
            continue
        match = [s for s in sorted(live, key=lambda s: s["Id"]) if s["ProviderId"] == r["ProviderId"]
                 and s["Status"] == "available" and s["StartTime"] == r["StartTime"] and s["EndTime"] == r["EndTime"]
                 and (s["ServiceTypeId"] is None or s["ServiceTypeId"] == r["ServiceTypeId"])]
        if match:
            match[0]["Status"] = "booked"
            held.add(r["AppointmentId"])
            out[r["seq"]] = ("booked_existing", match[0]["Id"])
            continue
        clash = r["EndTime"] <= r["StartTime"] or any(
            s["ProviderId"] == r["ProviderId"] and s["StartTime"] < r["EndTime"] and r["StartTime"] < s["EndTime"]
            for s in live)
        if clash:
            out[r["seq"]] = ("rejected_overlap", None)
            continue
        sid = next_id + ranks[r["seq"]]
        live.append(dict(Id=sid, ProviderId=r["ProviderId"], StartTime=r["StartTime"], EndTime=r["EndTime"],
                         Status="booked", ServiceTypeId=r["ServiceTypeId"], AppointmentId=r["AppointmentId"]))
        held.add(r["AppointmentId"])
        out[r["seq"]] = ("booked_new", sid)
    return out


def test_reserve_slots_matches_sequential_replay(spark):
    rnd = random.Random(11)
    base = dt.datetime(2025, 3, 3, 8, 0)
    slots, sid = [], 0
    for p in range(1, 5):
        for _ in range(8):
            sid += 1
            start = base + dt.timedelta(minutes=15 * rnd.randrange(0, 24))
            slots.append(dict(Id=sid, ProviderId=p, StartTime=start, EndTime=start + dt.timedelta(minutes=30),
                              Status=rnd.choice(["available", "available", "booked", "held"]),
                              ServiceTypeId=rnd.choice([None, 1, 2]), AppointmentId=None))
    slots[0]["AppointmentId"] = 500
    requests = []
    for seq in range(1, 61):
        start = base + dt.timedelta(minutes=15 * rnd.randrange(0, 30))
        requests.append(dict(seq=seq, AppointmentId=rnd.choice([500] + list(range(1000, 1050))),
                             ProviderId=rnd.randrange(1, 5), StartTime=start,
                             EndTime=start + dt.timedelta(minutes=rnd.choice([30, 30, 45, 0])),
                             ServiceTypeId=rnd.choice([1, 2])))
    slot_df = make(spark, "provider_time_slots", [{**s, "StartTime": s["StartTime"].replace(tzinfo=dt.timezone.utc),
                                                   "EndTime": s["EndTime"].replace(tzinfo=dt.timezone.utc)}
                                                  for s in slots])
    req_df = spark.createDataFrame(
        [(r["seq"], r["AppointmentId"], r["ProviderId"], r["StartTime"].replace(tzinfo=dt.timezone.utc),
          r["EndTime"].replace(tzinfo=dt.timezone.utc), r["ServiceTypeId"]) for r in requests],
        "seq long, AppointmentId long, ProviderId long, StartTime timestamp, EndTime timestamp, ServiceTypeId long")
    outcomes, new_slots = scheduling.reserve_slots(slot_df, req_df)
    got = {r["seq"]: (r["outcome"], r["SlotId"]) for r in outcomes.collect()}
    assert got == replay_all(slots, requests)
    # Booking new slots never creates an overlap among the slots it made.
    made = new_slots.join(outcomes.filter("outcome = 'booked_new'").select(F.col("SlotId").alias("Id")), "Id")
    assert quality.slot_overlaps(made).count() == 0


def test_slot_overlaps_example(spark):
    s = make(spark, "provider_time_slots", [
        {"Id": 1, "ProviderId": 1, "StartTime": ts("2025-01-01T09:00:00"), "EndTime": ts("2025-01-01T09:30:00")},
        {"Id": 2, "ProviderId": 1, "StartTime": ts("2025-01-01T09:30:00"), "EndTime": ts("2025-01-01T10:00:00")},
        {"Id": 3, "ProviderId": 1, "StartTime": ts("2025-01-01T09:15:00"), "EndTime": ts("2025-01-01T09:45:00")},
        {"Id": 4, "ProviderId": 2, "StartTime": ts("2025-01-01T09:15:00"), "EndTime": ts("2025-01-03T09:45:00")},
        {"Id": 5, "ProviderId": 2, "StartTime": ts("2025-01-02T09:15:00"), "EndTime": ts("2025-01-02T09:45:00")},
        {"Id": 6, "ProviderId": 2, "StartTime": ts("2025-01-02T09:15:00"), "EndTime": ts("2025-01-02T09:00:00")},
        {"Id": 7, "ProviderId": 2, "StartTime": ts("2025-01-02T09:20:00"), "EndTime": ts("2025-01-02T09:25:00"),
         "DeletedAt": ts("2025-01-01T00:00:00")},
    ])
    got = {(r["SlotId1"], r["SlotId2"]) for r in quality.slot_overlaps(s).collect()}
    assert got == {(1, 3), (2, 3), (4, 5)}


def test_merge_audits_moved_records(spark):
    tables = {
        "patients": make(spark, "patients", [{"Id": 1}, {"Id": 2}]),
        "medical_records": make(spark, "medical_records", [{"Id": 7, "PatientId": 1, "KeyVersion": 3},
                                                           {"Id": 8, "PatientId": 2}]),
    }
    out = identity.merge_patients(tables, spark.createDataFrame([(1, 2)], "LoserId long, WinnerId long"), user="t")
    rows = out["record_audit"].collect()
    assert [(r["EntityId"], r["Action"], r["patient_id"], r["key_version_old"]) for r in rows] == [(7, "update", 2, 3)]
