"""Streaming jobs: stream equals batch, exact first-per-key, restart without duplicates."""

import os

from pyspark.sql import functions as F

from carebeam.operators.history import all_status_histories
from carebeam.plans.revenue import revenue_mart_refresh_job
from carebeam.session import scratch_path
from carebeam.sources.tables import read_table
from carebeam.streaming import change_feed_ingest, dual_write, inbound_ingest, revenue_incremental
from carebeam.streaming.common import run_available
from helpers import bag, make, ts


def split_copy(spark, src_base, name, dst_base, parts, order_col):
    """Copy a table into a folder of `parts` files, in order of order_col."""
    df = read_table(spark, src_base, name)
    df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col).write.parquet(
        os.path.join(dst_base, f"{name}.parquet"))


def test_change_feed_stream_equals_batch_and_restarts(spark, odd):
    base = scratch_path(spark, "cf-src")
    feed = read_table(spark, odd, "change_feed")
    path = os.path.join(base, "change_feed.parquet")
    # Newest rows are written (and so streamed) first: arrival order must not matter.
    us = F.unix_micros("IngestedAt")
    lo, hi = feed.select(F.percentile(us, 0.33), F.percentile(us, 0.66)).first()
    for cond in (us >= hi, (us >= lo) & (us < hi), us < lo):
        feed.filter(cond).coalesce(1).write.mode("append").parquet(path)
    root = scratch_path(spark, "cf-out")
    ck = f"{root}/_checkpoint"
    run_available(change_feed_ingest.start(spark, base, root, ck, max_files_per_trigger=1))
    first = change_feed_ingest.history_rows(spark, root)
    want = all_status_histories(read_table(spark, odd, "change_feed"), change_feed_ingest.HISTORY_TABLES)
    assert bag(first) == bag(want.select(*first.columns))
    raw = spark.read.parquet(f"{root}/history")
    n_raw = raw.count()
    run_available(change_feed_ingest.start(spark, base, root, ck, max_files_per_trigger=1))
    assert spark.read.parquet(f"{root}/history").count() == n_raw


def test_inbound_ingest_keeps_earliest_even_when_it_arrives_late(spark):
    base = scratch_path(spark, "ib-src")
    path = os.path.join(base, "inbound_events.parquet")
    late_copy = make(spark, "inbound_events", [
        {"Id": 2, "SourceSystem": "s", "DedupKey": "k", "EventType": "e", "Status": "received", "Payload": "{}",
         "ReceivedAt": ts("2025-01-05T00:00:00")},
        {"Id": 3, "SourceSystem": "s", "DedupKey": None, "EventType": "e", "Status": "received", "Payload": "{}",
         "ReceivedAt": ts("2025-01-05T00:00:00")},
        {"Id": 4, "SourceSystem": "s", "DedupKey": "j", "EventType": "e", "Status": "received",
         "Payload": "not json {", "ReceivedAt": ts("2025-01-05T00:00:00")}])
    early_copy = make(spark, "inbound_events", [
        {"Id": 1, "SourceSystem": "s", "DedupKey": "k", "EventType": "e", "Status": "received", "Payload": "{}",
         "ReceivedAt": ts("2025-01-01T00:00:00")},
        {"Id": 5, "SourceSystem": "s", "DedupKey": "k", "EventType": "e", "Status": "received", "Payload": "{}",
         "ReceivedAt": ts("2025-02-01T00:00:00")}])
    late_copy.coalesce(1).write.parquet(path)
    root = scratch_path(spark, "ib-out")
    ck = f"{root}/_checkpoint"
    run_available(inbound_ingest.start(spark, base, root, ck))
    early_copy.coalesce(1).write.mode("append").parquet(path)
    run_available(inbound_ingest.start(spark, base, root, ck))
    kept = {r["Id"]: r["month"] for r in inbound_ingest.kept_rows(spark, root).collect()}
    assert kept == {1: "202501", 3: "202501"}
    assert [r["Id"] for r in spark.read.parquet(f"{root}/quarantine").collect()] == [4]


def test_inbound_ingest_equals_batch_dedup(spark, sf001):
    from carebeam.operators.inbound import first_per_key
    root = scratch_path(spark, "ib2-out")
    run_available(inbound_ingest.start(spark, sf001, root, f"{root}/_checkpoint"))
    got = inbound_ingest.kept_rows(spark, root).select("Id")
    ev = read_table(spark, sf001, "inbound_events").filter(F.try_parse_json("Payload").isNotNull())
    assert bag(got) == bag(first_per_key(ev).select("Id"))


def test_dual_write_twin_and_flag(spark, sf001):
    root = scratch_path(spark, "dw")
    ck = f"{root}/_checkpoint"
    run_available(dual_write.start(spark, sf001, root, ck))
    run_available(dual_write.start(spark, sf001, root, ck))
    twin = dual_write.twin_rows(spark, root)
    src = read_table(spark, sf001, "inbound_events")
    assert twin.count() == src.count() and twin.select("Id").distinct().count() == src.count()
    off = scratch_path(spark, "dw-off")
    run_available(dual_write.start(spark, sf001, off, f"{off}/_checkpoint", flag="off"))
    assert dual_write.twin_rows(spark, off).count() == 0
    assert spark.read.parquet(f"{off}/base").count() == src.count()


def test_incremental_revenue_equals_full_refresh(spark, odd):
    base = scratch_path(spark, "rev-src")
    for t in ("invoices", "invoice_adjustments"):
        read_table(spark, odd, t).write.parquet(os.path.join(base, f"{t}.parquet"))
    split_copy(spark, odd, "payment_transactions", base, 4, "CreatedAt")
    root = scratch_path(spark, "rev-out")
    ck = f"{root}/_checkpoint"
    run_available(revenue_incremental.start(spark, base, root, ck, max_files_per_trigger=1))
    run_available(revenue_incremental.start(spark, base, root, ck, max_files_per_trigger=1))
    got = revenue_incremental.current_mart(spark, root)
    want = revenue_mart_refresh_job(spark, odd)
    assert bag(got.select(*want.columns)) == bag(want)


def test_dead_letter_route_stream(spark):
    from carebeam.streaming import dead_letters
    src = scratch_path(spark, "outbox-src")
    rows = [(i, "e", "Patient", 1, "{}", ["pending", "failed"][i % 2], i % 13, None, None) for i in range(40)]
    spark.createDataFrame(rows, "Id long, EventType string, AggregateType string, AggregateId long, Payload string, "
                                "Status string, RetryCount int, ErrorMessage string, CorrelationId string") \
        .repartition(4).write.parquet(src)
    updates = spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", 1).parquet(src)
    root = scratch_path(spark, "outbox-out")
    run_available(dead_letters.start(updates, root, f"{root}/_checkpoint"))
    letters = {r["OriginalEventId"] for r in spark.read.parquet(f"{root}/dead_letters").collect()}
    assert letters == {i for i in range(40) if i % 2 == 1 and i % 13 >= 10}
    assert spark.read.parquet(f"{root}/outbox").count() == 40 - len(letters)


def test_watermarked_dedup_keeps_one_per_key(spark, sf001):
    ev = read_table(spark, sf001, "inbound_events")
    src = scratch_path(spark, "wm-src")
    ev.write.parquet(os.path.join(src, "inbound_events.parquet"))
    from carebeam.sources.streams import stream_table
    stream = inbound_ingest.watermarked_dedup(stream_table(spark, src, "inbound_events"), "3650 days")
    root = scratch_path(spark, "wm-out")
    q = stream.writeStream.format("parquet").option("checkpointLocation", f"{root}/_ck").trigger(
        availableNow=True).start(f"{root}/out")
    run_available(q)
    out = spark.read.parquet(f"{root}/out")
    keyed = out.filter("DedupKey IS NOT NULL")
    assert keyed.count() == keyed.select("SourceSystem", "DedupKey").distinct().count()
    assert keyed.select("SourceSystem", "DedupKey").distinct().count() == ev.filter(
        "DedupKey IS NOT NULL").select("SourceSystem", "DedupKey").distinct().count()
    assert out.filter("DedupKey IS NULL").count() == ev.filter("DedupKey IS NULL").count()


def test_inbound_ingest_keeps_times_in_any_session_zone(spark):
    base, root = scratch_path(spark, "zone-src"), scratch_path(spark, "zone-out")
    # The night that clocks in Los Angeles go back: 08:30 and 09:30 UTC both read 01:30 there.
    make(spark, "inbound_events", [
        {"Id": i, "SourceSystem": "s", "DedupKey": key, "Payload": "{}", "ReceivedAt": ts(f"2024-11-03T0{hour}:30:00")}
        for i, key, hour in [(1, "a", 8), (2, "a", 9), (3, None, 9), (4, "b", 9)]]).write.parquet(f"{base}/inbound_events.parquet")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        run_available(inbound_ingest.start(spark, base, root, f"{root}/_checkpoint"))
        kept = inbound_ingest.kept_rows(spark, root).selectExpr("Id", "unix_seconds(ReceivedAt) s").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r["Id"]: r["s"] - int(ts("2024-11-03T00:30:00").timestamp()) for r in kept} == {1: 8 * 3600, 3: 9 * 3600, 4: 9 * 3600}


def test_inbound_ingest_counts_a_row_once_that_several_batches_deliver(spark):
    base, root = scratch_path(spark, "twice-src"), scratch_path(spark, "twice-out")
    row = {"Id": 1, "SourceSystem": None, "DedupKey": "k", "Payload": "{}", "ReceivedAt": ts("2025-01-01T00:00:00")}
    for _ in range(3):
        make(spark, "inbound_events", [row]).coalesce(1).write.mode("append").parquet(f"{base}/inbound_events.parquet")
    run_available(inbound_ingest.start(spark, base, root, f"{root}/_checkpoint", max_files_per_trigger=1))
    assert [r["Id"] for r in inbound_ingest.kept_rows(spark, root).collect()] == [1]


def test_a_replayed_batch_changes_nothing(spark):
    from carebeam.streaming.common import read_batches, write_batch
    root = scratch_path(spark, "replay")
    for _ in range(2):
        write_batch(spark.range(5), root, 0)
    write_batch(spark.range(5, 7), root, 1)
    assert sorted(r["id"] for r in read_batches(spark, root).collect()) == list(range(7))
