"""Key rotation, re-encryption planning, denials, work items and dead letters."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carebeam.operators import claims, keys, outbox
from helpers import make, ts

UTC = dt.timezone.utc


def key_rows(spark, active_times=((4, dt.datetime(2025, 1, 1, tzinfo=UTC)),)):
    rows = [(1, "k1", "retired", None, None, dt.datetime(2024, 1, 1, tzinfo=UTC), None),
            (2, "k2", "compromised", None, None, None, dt.datetime(2024, 1, 1, tzinfo=UTC)),
            (3, "k3", "retiring", None, None, None, None),
            (5, "k5", "pending", None, None, None, None)]
    rows += [(v, f"k{v}", "active", None, t, None, None) for v, t in active_times]
    return keys.key_table(spark, rows)


def test_current_key_latest_activation_nulls_last_ties_high(spark):
    assert keys.current_key(key_rows(spark)) == 4
    two = key_rows(spark, ((4, dt.datetime(2025, 1, 1, tzinfo=UTC)), (6, dt.datetime(2025, 1, 1, tzinfo=UTC)),
                           (7, None)))
    assert keys.current_key(two) == 6
    none = key_rows(spark, ())
    k2, cur = keys.ensure_current_key(none)
    assert cur == 6 and k2.filter("KMSAlias = 'primary' AND Status = 'active'").count() == 1


def test_backlog_rotation_and_batch(spark):
    recs = make(spark, "medical_records", [
        {"Id": 1, "KeyVersion": 1, "ReencryptedAt": ts("2025-01-01T00:00:00")},
        {"Id": 2, "KeyVersion": 4, "ReencryptedAt": None},
        {"Id": 3, "KeyVersion": 9, "ReencryptedAt": None},
        {"Id": 4, "KeyVersion": 9, "ReencryptedAt": ts("2025-01-01T00:00:00")},
        {"Id": 5, "KeyVersion": None},
        {"Id": 6, "KeyVersion": 2, "DeletedAt": ts("2025-01-01T00:00:00")},
        {"Id": 7, "KeyVersion": 5, "ReencryptedAt": ts("2025-01-01T00:00:00")},
    ])
    k = key_rows(spark)
    assert {r["Id"] for r in keys.reencrypt_backlog(recs, k).collect()} == {1, 3}
    rotated_backlog, rotated = keys.key_rotation_backlog(recs, k, activate=5)
    st = {r["KeyVersion"]: r["Status"] for r in rotated.collect()}
    assert st[4] == "retiring" and st[5] == "active" and st[1] == "retired"
    assert {r["Id"] for r in rotated_backlog.collect()} == {1, 2, 3}
    batch, items = keys.plan_reencryption_batch(recs, k, None, limit=1)
    assert batch.first()["FromKeyVersion"] == 1 and [r["MedicalRecordId"] for r in items.collect()] == [1]
    assert {r["Status"] for r in keys.retire_key(k, 5).filter("KeyVersion = 5").collect()} == {r["Status"] for r in k.filter("KeyVersion = 5").collect()}
    with pytest.raises(ValueError):
        keys.activate_key(k, 42)


def test_reencryption_progress_completes_batches(spark):
    recs = make(spark, "medical_records", [{"Id": i, "KeyVersion": 1} for i in range(1, 5)])
    batch, items = keys.plan_reencryption_batch(recs, key_rows(spark), None, limit=10)
    ids = [r["Id"] for r in items.orderBy("Id").collect()]
    results = spark.createDataFrame([(1, ids[0], False, "boom"), (2, ids[0], True, None), (1, ids[1], False, "x"),
                                     (1, ids[2], True, None)], "seq long, ItemId long, success boolean, error string")
    new_items, new_batches = keys.reencryption_progress(items, batch, results)
    it = {r["Id"]: r for r in new_items.collect()}
    assert it[ids[0]]["Status"] == "done" and it[ids[0]]["Attempts"] == 2 and it[ids[0]]["LastError"] is None
    assert it[ids[1]]["Status"] == "error" and it[ids[1]]["LastError"] == "x"
    b = new_batches.first()
    assert b["ProcessedItems"] == 3 and b["Status"] == "pending"
    done = spark.createDataFrame([(3, ids[3], True, None)], "seq long, ItemId long, success boolean, error string")
    _, b2 = keys.reencryption_progress(new_items, new_batches, done)
    assert b2.first()["Status"] == "completed" and b2.first()["CompletedAt"] is not None


def test_record_denials(spark):
    c = make(spark, "insurance_claims", [{"Id": 1, "Status": "paid", "DenialReason": "old"},
                                         {"Id": 2, "Status": "denied", "DenialReason": "keep"},
                                         {"Id": 3, "Status": "pending"}])
    cmds = spark.createDataFrame([(1, 1, "CO-16", None, "u", None), (2, 2, "PR-1", "new text", "u", None),
                                  (3, 3, "XX-00", "no", "u", None), (4, 9, "CO-16", None, "u", None)],
                                 "seq long, ClaimId long, code string, free_text string, user_id string, "
                                 "changed_at timestamp")
    changed, hist, audit, rejected = claims.record_denials(c, cmds, [r[0] for r in claims.DENIAL_REASONS])
    got = {r["Id"]: (r["Status"], r["DenialReasonCode"], r["DenialReason"], r["OldStatus"]) for r in changed.collect()}
    assert got == {1: ("denied", "CO-16", "old", "paid"), 2: ("denied", "PR-1", "new text", "denied")}
    assert [r["ClaimId"] for r in hist.collect()] == [1]
    assert audit.count() == 2 and {r["ClaimId"] for r in rejected.collect()} == {3, 9}


def test_dead_letters(spark):
    ob = spark.createDataFrame([(1, "e", "Patient", 5, "{}", "failed", 10, "stored"),
                                (1, "e", "Patient", 5, "{}", "pending", 12, None),
                                (2, "e", "Patient", 5, "{}", "failed", 9, None),
                                (3, "e", "Patient", 5, "{}", "published", 0, None)],
                               "Id long, EventType string, AggregateType string, AggregateId long, Payload string, "
                               "Status string, RetryCount int, ErrorMessage string").withColumn(
        "CorrelationId", F.lit(None).cast("string"))
    moves = spark.createDataFrame([(1, None), (3, "manual"), (-1, None)], "Id long, error string")
    letters, remaining = outbox.dead_letter_move(ob, moves)
    assert sorted((r["OriginalEventId"], r["ErrorMessage"] or "") for r in letters.collect()) == [
        (1, ""), (1, "stored"), (3, "manual")]
    assert [r["Id"] for r in remaining.collect()] == [2]
    routed, stay = outbox.dead_letter_route(ob)
    assert [r["OriginalEventId"] for r in routed.collect()] == [1] and stay.count() == 3
