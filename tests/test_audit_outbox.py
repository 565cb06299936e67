"""Audit and outbox twins: late and repeated deliveries, restarts, flags."""

from pyspark.sql import functions as F

from carebeam.session import scratch_path
from carebeam.sources.tables import read_table
from carebeam.streaming import audit_outbox
from carebeam.streaming.common import run_available
from helpers import bag, duck, make, sql_bag, ts


def change(seq, month, user="u", status="a"):
    return {"seq": seq, "TableName": "invoices", "Op": "UPDATE", "EntityId": seq, "UserId": user, "ChangedAt": ts(f"2025-{month:02d}-28T23:30:00"),
            "After": f'{{"Id": {seq}, "Status": "{status}"}}', "IngestedAt": ts("2025-12-01T00:00:00")}


def deliver(spark, base, rows):
    make(spark, "change_feed", rows).coalesce(1).write.mode("append").parquet(f"{base}/change_feed.parquet")


def test_late_and_repeated_deliveries_over_restarts(spark):
    base, root = scratch_path(spark, "ao-src"), scratch_path(spark, "ao-out")
    run = lambda: run_available(audit_outbox.start(spark, base, root, f"{root}/_checkpoint", max_files_per_trigger=1))
    deliver(spark, base, [change(1, 3), change(1, 3), change(2, 3, user=None)])
    deliver(spark, base, [change(3, 5), change(1, 3)])
    run()
    deliver(spark, base, [change(4, 1), change(2, 3, user=None), change(3, 5)])
    run()
    run()
    twins = audit_outbox.twin_rows(spark, root).collect()
    assert sorted((r["source"], r["Id"], r["month"]) for r in twins) == [
        ("audit", 1, "202503"), ("audit", 3, "202505"), ("audit", 4, "202501"),
        ("outbox", 1, "202503"), ("outbox", 2, "202503"), ("outbox", 3, "202505"), ("outbox", 4, "202501")]
    for source in ("audit", "outbox"):
        base_rows = audit_outbox.stored_rows(spark, root, source)
        assert bag(base_rows) == bag(audit_outbox.stored_rows(spark, root, source, twin=True).select(*base_rows.columns))
    outbox = audit_outbox.stored_rows(spark, root, "outbox").where("Id = 4").first()
    assert (outbox["EventType"], outbox["Status"], outbox["Payload"]) == ("invoices.update", "pending", '{"Id": 4, "Status": "a"}')


def test_a_batch_that_failed_between_its_tables_is_completed(spark, monkeypatch):
    base, root = scratch_path(spark, "ao-src"), scratch_path(spark, "ao-out")
    deliver(spark, base, [change(1, 3), change(2, 4)])
    write = audit_outbox.write_batch

    def failing(rows, path, *rest, **named):
        if path.endswith("outbox_by_month"):
            raise OSError("store not reached")
        write(rows, path, *rest, **named)

    monkeypatch.setattr(audit_outbox, "write_batch", failing)
    try:
        run_available(audit_outbox.start(spark, base, root, f"{root}/_checkpoint"))
        assert False, "the failure must surface"
    except Exception as exc:
        assert "store not reached" in str(exc)
    monkeypatch.setattr(audit_outbox, "write_batch", write)
    run_available(audit_outbox.start(spark, base, root, f"{root}/_checkpoint"))
    assert sorted((r["source"], r["Id"]) for r in audit_outbox.twin_rows(spark, root).collect()) == [
        ("audit", 1), ("audit", 2), ("outbox", 1), ("outbox", 2)]
    assert audit_outbox.stored_rows(spark, root, "audit").count() == 2


def test_each_flag_governs_its_own_twin(spark, odd):
    changes = read_table(spark, odd, "change_feed").select("seq", "UserId").distinct()
    users = changes.where(F.col("UserId").isNotNull()).count()
    for flags, twins in ((("off", "on"), {"outbox": changes.count()}), (("on", "off"), {"audit": users}), (("off", "off"), {})):
        root = scratch_path(spark, "ao-flags")
        run_available(audit_outbox.start(spark, odd, root, f"{root}/_checkpoint", *flags))
        assert {r["source"]: r["count"] for r in audit_outbox.twin_rows(spark, root).groupBy("source").count().collect()} == twins
        assert audit_outbox.stored_rows(spark, root, "audit").count() == users
        assert audit_outbox.stored_rows(spark, root, "outbox").count() == changes.count()


def test_twins_equal_the_sql_statement(spark, odd):
    got = audit_outbox.audit_outbox_dual_write_job(spark, odd)
    assert bag(got) == sql_bag(duck(odd), audit_outbox.AUDIT_OUTBOX_DUAL_WRITE_SQL, got.columns)
