"""Retention, partitioned copies, backfill and cutover, typed loads, dedup."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carebeam.operators import inbound, lifecycle
from carebeam.plans import cutover
from carebeam.session import scratch_path
from carebeam.sources import typed_load as tl
from carebeam.sources.tables import read_table
from helpers import make, ts


def test_retention_kept_plus_removed_is_input(spark, odd):
    ev = read_table(spark, odd, "inbound_events")
    kept, removed = lifecycle.expired_rows(ev, 90, "2026-02-15T00:00:00Z")
    assert kept.count() + removed.count() == ev.count()
    assert removed.filter(F.col("CreatedAt").isNull()).count() == 0
    report = lifecycle.retention_report({"InboundEvents": ev, "OutboxEvents": ev.drop(
        "CreatedAt", "UpdatedAt")}).collect()
    assert [r["table_name"] for r in report] == ["InboundEvents"]
    assert report[0]["deleted_count"] == removed.count()


def test_retention_boundary_is_strict(spark):
    ev = make(spark, "inbound_events", [{"Id": 1, "CreatedAt": ts("2025-11-17T00:00:00")},
                                        {"Id": 2, "CreatedAt": ts("2025-11-16T23:59:59")},
                                        {"Id": 3, "CreatedAt": None}])
    kept = {r["Id"] for r in lifecycle.retention_purge(ev, "2026-02-15T00:00:00Z", 90).collect()}
    assert kept == {1, 3}


def test_enforce_retention_writes_kept_snapshot(spark, odd):
    ev = read_table(spark, odd, "inbound_events")
    root = scratch_path(spark, "retention-test")
    report = lifecycle.enforce_retention({"InboundEvents": ev}, dry_run=False, out_root=root).first()
    from carebeam.sources.snapshots import read_current
    stored = read_current(spark, f"{root}/InboundEvents")
    assert stored.count() == ev.count() - report["deleted_count"]


def test_month_partitions_prune_to_their_rows(spark, sf001):
    ev = read_table(spark, sf001, "inbound_events")
    path = scratch_path(spark, "months")
    lifecycle.write_month_partitioned(ev, path, "ReceivedAt", mode="errorifexists")
    m = cutover.read_partitioned_inbound(spark, path).filter(F.col("month") == "202403")
    plan = m._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "202403" in plan
    want = ev.filter((F.col("ReceivedAt") >= F.lit("2024-03-01 00:00:00").cast("timestamp"))
                     & (F.col("ReceivedAt") < F.lit("2024-04-01 00:00:00").cast("timestamp"))).count()
    assert m.count() == want


def test_cutover_batches_then_tail_then_zero_delta(spark, sf001):
    ev = read_table(spark, sf001, "inbound_events")
    path = scratch_path(spark, "cutover")
    report, copied = lifecycle.partition_cutover(spark, ev, path, batch_limit=400)
    r = report.first()
    assert r["delta"] == 0 and r["source_count"] == ev.count()
    assert sum(copied) == ev.count() and all(c <= 400 for c in copied) and len(copied) >= 2
    again, copied2 = lifecycle.partition_cutover(spark, ev, path, batch_limit=400)
    assert copied2 == [] and again.first()["parent_count"] == ev.count()


def test_tail_sync_aborts_when_target_has_extra_rows(spark):
    src = make(spark, "inbound_events", [{"Id": 1, "ReceivedAt": ts("2025-01-01T00:00:00")}])
    tgt = lifecycle.with_month(make(spark, "inbound_events", [{"Id": 1}, {"Id": 2}]), "ReceivedAt")
    with pytest.raises(RuntimeError):
        lifecycle.tail_sync(src, tgt)


def test_backfill_respects_max_age_and_order(spark):
    src = make(spark, "inbound_events", [{"Id": i, "ReceivedAt": ts(f"2025-0{m}-01T00:00:00")}
                                         for i, m in [(5, 1), (4, 1), (3, 2), (2, 9), (1, 3)]])
    tgt = lifecycle.with_month(src.filter("Id = 3"), "ReceivedAt")
    b = lifecycle.backfill_batch(src, tgt, batch_limit=2, max_age=dt.timedelta(days=200),
                                 as_of="2026-01-01T00:00:00Z").collect()
    assert [r["Id"] for r in b] == [4, 5] and b[0]["month"] == "202501"


def test_insert_if_absent_and_dedup(spark):
    stored = make(spark, "inbound_events", [{"Id": 1, "SourceSystem": "s", "DedupKey": "a"}])
    incoming = make(spark, "inbound_events", [
        {"Id": 2, "SourceSystem": "s", "DedupKey": "a", "ReceivedAt": ts("2025-01-01T00:00:00")},
        {"Id": 3, "SourceSystem": "s", "DedupKey": "b", "ReceivedAt": ts("2025-01-02T00:00:00")},
        {"Id": 4, "SourceSystem": "s", "DedupKey": "b", "ReceivedAt": ts("2025-01-01T00:00:00")},
        {"Id": 5, "SourceSystem": "s", "DedupKey": "b ", "ReceivedAt": ts("2025-01-01T00:00:00")},
        {"Id": 6, "SourceSystem": "s", "DedupKey": None}, {"Id": 7, "SourceSystem": "s", "DedupKey": None},
        {"Id": 8, "SourceSystem": "s", "DedupKey": "B", "ReceivedAt": None},
        {"Id": 9, "SourceSystem": "s", "DedupKey": "B", "ReceivedAt": ts("2030-01-01T00:00:00")}])
    got = sorted(r["Id"] for r in inbound.insert_if_absent(stored, incoming).collect())
    assert got == [1, 4, 5, 6, 7, 9]
    ded = sorted(r["Id"] for r in inbound.inbound_dedup(stored.unionByName(incoming)).collect())
    assert ded == [2, 4, 5, 6, 7, 9]  # a null receive time sorts last


def test_typed_load_defaults_and_quarantine(spark):
    raw = spark.createDataFrame([("1", "10", None, "2025-01-01 10:00:00"), ("x", "11", "7", "2025-01-01 10:00:00"),
                                 ("3", None, None, None)],
                                "Id string, PatientId string, ProviderId string, ScheduledAt string")
    ok, bad = tl.typed_load(raw, "appointments")
    rows = {r["Id"]: r for r in ok.collect()}
    assert set(rows) == {1, 3} and rows[1]["Status"] == "scheduled" and rows[1]["ProviderId"] is None
    assert rows[3]["PatientId"] is None
    assert ok.columns[:5] == ["Id", "PatientId", "ProviderId", "ServiceTypeId", "Status"]
    assert [r["reason"] for r in bad.collect()] == ["type: Id"]


def test_migrate_snapshot_drops_legacy_and_splits_labels(spark):
    old = spark.createDataFrame([(1, "scheduled", "x"), (2, "Done", "y")], "Id long, Status string, Address string")
    ok, bad = tl.migrate_snapshot(old.withColumnRenamed("Address", "Notes"), "appointments")
    assert [r["Id"] for r in ok.collect()] == [1] and [r["Id"] for r in bad.collect()] == [2]
    pat = spark.createDataFrame([(1, "A", "street", "{}")], "Id long, FirstName string, Address string, "
                                                           "InsuranceInfo string")
    ok2, _ = tl.migrate_snapshot(pat, "patients")
    assert "Address" not in ok2.columns and ok2.first()["IsActive"] is True


def test_append_batches_and_tail_count_real_copies(spark, sf001):
    ev = read_table(spark, sf001, "inbound_events")
    path = scratch_path(spark, "append-backfill")
    first = lifecycle.append_backfill_batch(spark, ev, path, batch_limit=500)
    second = lifecycle.append_backfill_batch(spark, ev, path, batch_limit=500)
    tail = lifecycle.append_tail(spark, ev, path)
    assert first == 500 and second == 500 and first + second + tail == ev.count()
    assert lifecycle.append_tail(spark, ev, path) == 0


def test_load_typed_csv_quarantines_bad_values(spark):
    path = scratch_path(spark, "csv-landing")
    spark.createDataFrame([("1", "5", "scheduled", "2025-01-01 10:00:00"), ("2", "five", None, "2025-01-01 10:00:00")],
                          "Id string, PatientId string, Status string, ScheduledAt string").write.option(
        "header", True).csv(path)
    ok, bad = tl.load_typed(spark, path, "appointments", fmt="csv", options={"header": "true"})
    assert [r["Id"] for r in ok.collect()] == [1] and [r["Id"] for r in bad.collect()] == ["2"]
