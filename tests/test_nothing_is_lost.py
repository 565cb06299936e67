"""Splits return every input row on one side or the other, also where a value is null."""

import random

import pytest

from carebeam.operators import claims, identity, keys, outbox, views
from carebeam.plans import revenue
from carebeam.sources import snapshots, typed_load
from carebeam.sources.tables import read_table

from helpers import make, ts


def test_dead_letter_route_keeps_events_without_status_or_count(spark):
    rows = spark.createDataFrame(
        [(1, "failed", 99), (2, None, 99), (3, "failed", None), (4, "failed", 0)], "Id long, Status string, RetryCount int")
    for c in ("EventType", "AggregateType", "AggregateId", "Payload", "ErrorMessage", "CorrelationId"):
        rows = rows.selectExpr("*", f"cast(null as string) {c}")
    letters, rest = outbox.dead_letter_route(rows)
    assert [r["OriginalEventId"] for r in letters.collect()] == [1]
    assert sorted(r["Id"] for r in rest.collect()) == [2, 3, 4]


def test_denials_reject_a_missing_code(spark):
    stored = make(spark, "insurance_claims", [{"Id": 1, "Status": "paid"}])
    commands = spark.createDataFrame([(1, 1, None, None, None, None), (2, 1, "CO-16", None, None, None), (3, 9, "CO-16", None, None, None)],
                                     "seq long, ClaimId long, code string, free_text string, user_id string, changed_at timestamp")
    changed, _, _, rejected = claims.record_denials(stored, commands, ["CO-16"])
    assert [(r["Id"], r["DenialReasonCode"], r["OldStatus"]) for r in changed.collect()] == [(1, "CO-16", "paid")]
    assert {(r["seq"], r["reason"]) for r in rejected.collect()} == {(1, "unknown reason code"), (3, "unknown claim")}


def test_migration_returns_both_kinds_of_rejects(spark):
    old = spark.createDataFrame([("1", "scheduled"), ("x", "scheduled"), ("3", "lost"), ("4", None)], "Id string, Status string")
    kept, rejected = typed_load.migrate_snapshot(old, "appointments")
    assert sorted(r["Id"] for r in kept.collect()) == [1, 4]
    assert {(r["Id"], r["reason"]) for r in rejected.collect()} == {("x", "type: Id"), ("3", "unknown enum label")}


def test_merge_marks_exactly_the_accepted_pairs(spark):
    tables = {"patients": make(spark, "patients", [{"Id": 1}, {"Id": 2}, {"Id": 3}])}
    pairs = spark.createDataFrame([(1, 2, "new"), (2, 3, "new"), (1, 3, "dismissed")], "PatientId1 long, PatientId2 long, Status string")
    merges = spark.createDataFrame([(3, 2), (2, 1)], "LoserId long, WinnerId long")
    out = identity.merge_patients(tables, merges, pairs=pairs)["duplicate_candidates"]
    assert {(r["PatientId1"], r["PatientId2"]): r["Status"] for r in out.collect()} == {
        (1, 2): "merged", (2, 3): "merged", (1, 3): "dismissed"}


def test_expired_licences_and_given_consents(spark):
    providers = spark.createDataFrame([(1, "2025-12-31", True), (2, "2026-01-01", True), (3, "2020-01-01", None), (4, None, True)],
                                      "Id long, day string, IsActive boolean").selectExpr("Id", "cast(day as date) LicenseExpiry", "IsActive")
    assert {(r["Id"], r["breaks_rule"]) for r in views.expired_licences(providers).collect()} == {(1, True), (3, False)}
    consents = spark.createDataFrame([(1, True, None), (2, False, None), (3, True, "2030-01-01")], "Id long, ConsentGiven boolean, RevokedAt string")
    assert [r["Id"] for r in views.given_consents(consents).collect()] == [1]


def test_batch_item_ids_continue(spark):
    records = make(spark, "medical_records", [{"Id": 5, "KeyVersion": 1}, {"Id": 6, "KeyVersion": 1}])
    batch, items = keys.plan_reencryption_batch(records, None, 4, batch_id=3, last_item=10)
    assert batch.first()["Id"] == 3
    assert sorted((r["Id"], r["BatchId"]) for r in items.collect()) == [(11, 3), (12, 3)]


def test_a_failed_refresh_leaves_the_last_one_current(spark, sf001, tmp_path, monkeypatch):
    first = revenue.run_revenue_refresh(spark, sf001, str(tmp_path))
    assert f"{snapshots.current_version(spark, str(tmp_path))}/invoices" == first["invoices"]

    def fail(invoices):
        raise RuntimeError("between the two writes")
    monkeypatch.setattr(revenue, "revenue_mart_from_ledgers", fail)
    with pytest.raises(RuntimeError):
        revenue.run_revenue_refresh(spark, sf001, str(tmp_path))
    assert f"{snapshots.current_version(spark, str(tmp_path))}/invoices" == first["invoices"]


def test_merged_holdings_equal_a_replay(spark):
    pick = random.Random(12)
    people = {i: pick.random() > 0.1 for i in range(1, 41)}
    requests = [(s, pick.randint(1, 42), pick.randint(1, 40)) for s in range(40)]
    rows = [(i, pick.randint(1, 40), pick.choice("abc")) for i in range(150)]
    holder, lost, dropped, accepted = {i: p for i, p, _ in rows}, set(), set(), set()
    for s, loser, winner in requests:
        if loser == winner or not people.get(loser) or not people.get(winner) or {loser, winner} & lost:
            continue
        lost.add(loser)
        accepted.add(s)
        for i, _, key in rows:
            if holder[i] == loser:
                if any(holder[j] == winner and k == key for j, _, k in rows):
                    holder[i] = None
                    dropped.add(i)
                else:
                    holder[i] = winner
    patients = make(spark, "patients", [{"Id": i, "DeletedAt": None if alive else ts("2024-01-01T00:00:00")} for i, alive in people.items()])
    good, bad = identity.accept_merges(patients, spark.createDataFrame(requests, "seq long, LoserId long, WinnerId long"))
    assert {r["seq"] for r in good.collect()} == accepted and good.count() + bad.count() == len(requests)
    roots, _ = identity.resolve_merge_chains(good)
    got = identity.carry_over(spark.createDataFrame(rows, "Id long, PatientId long, PolicyNumber string"), roots, ["PolicyNumber"]).collect()
    finals = {r["Id"]: None if r["_dropped"] else r["_holder"] for r in got}
    assert finals == holder


def test_the_first_merge_decides_whose_policy_stays(spark):
    merges = spark.createDataFrame([(1, 1, 10), (2, 10, 20), (3, 11, 20)], "seq long, LoserId long, WinnerId long")
    policies = spark.createDataFrame([(100, 11, "a"), (200, 1, "a")], "Id long, PatientId long, PolicyNumber string")
    roots, _ = identity.resolve_merge_chains(merges)
    kept = identity.carry_over(policies, roots, ["PolicyNumber"]).where("not _dropped").collect()
    assert [(r["Id"], r["_holder"]) for r in kept] == [(200, 20)]


def test_holdings_are_published_together_and_rejects_reported(spark, odd):
    from carebeam.plans.apply import run_holdings_merge
    from carebeam.session import scratch_path
    live = [r["Id"] for r in read_table(spark, odd, "patients").where("DeletedAt is null").select("Id").distinct().orderBy("Id").limit(3).collect()]
    requests = spark.createDataFrame([(1, live[0], live[1]), (2, live[0], live[2]), (3, live[2], live[2])], "seq long, LoserId long, WinnerId long")
    root = scratch_path(spark, "holdings")
    for _ in range(2):
        written = run_holdings_merge(spark, odd, requests, root, run_id="first")
    version = snapshots.current_version(spark, f"{root}/holdings")
    for table in identity.SAME_HOLDING:
        assert written[table] == f"{version}/{table}"
        after = spark.read.parquet(written[table])
        assert after.columns == read_table(spark, odd, table).columns and after.where(f"PatientId = {live[0]}").count() == 0
    rejected = {r["seq"]: r["reason"] for r in spark.read.parquet(written["rejected_merges"]).collect()}
    assert rejected == {2: "patient already merged", 3: "loser is winner"}


def test_key_retirement_is_stored(spark, odd):
    from carebeam.plans.apply import run_key_retirement
    from carebeam.session import scratch_path
    table = keys.key_table(spark, [(3, "a", "retiring", None, None, None, None), (4, "b", "active", None, None, None, None)])
    written = run_key_retirement(spark, odd, table, 3, scratch_path(spark, "retire"))
    stored = {r["KeyVersion"]: (r["Status"], r["RetiredAt"] is not None) for r in spark.read.parquet(written["encryption_keys"]).collect()}
    assert stored == {3: ("retired", True), 4: ("active", False)}
    left = spark.read.parquet(written["records_on_key"])
    assert left.count() == read_table(spark, odd, "medical_records").where("DeletedAt is null and KeyVersion = 3").count() > 0


def test_batches_end_at_the_right_row(spark):
    from carebeam.operators.lifecycle import backfill_batch
    from carebeam.operators.stats import nth_smallest
    pick = random.Random(3)
    times = [None] * 20 + [ts("2025-01-01T00:00:00")] * 70 + [ts(f"2025-0{pick.randint(1, 9)}-11T0{pick.randint(0, 9)}:00:00") for _ in range(110)]
    rows = [{"Id": i, "ReceivedAt": t} for i, t in enumerate(pick.sample(times, len(times)))]
    order = [r["Id"] for r in sorted(rows, key=lambda r: (r["ReceivedAt"] is None, r["ReceivedAt"] or 0, r["Id"]))]
    source = make(spark, "inbound_events", rows)
    for limit in (0, 1, 35, 150, 190, 200, 500):
        assert sorted(r["Id"] for r in backfill_batch(source, source.limit(0), batch_limit=limit).collect()) == sorted(order[:limit])
    values = [pick.choice([-5, 0, 7, 10**15, pick.randrange(10**15)]) for _ in range(300)]
    column = spark.createDataFrame([(v,) for v in values], "value long").cache()
    for n in (1, 60, 150, 299, 300, 301):
        assert nth_smallest(column, n, few=3, buckets=7) == (sorted(values)[n - 1] if n <= 300 else None)
