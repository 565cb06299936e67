"""Versioned storage, mart refresh with a failing mart, and the quality-scan writer."""

import os

from pyspark.sql import functions as F

from carebeam.operators import marts, quality
from carebeam.plans.revenue import refresh_marts
from carebeam.session import materialize, scratch_path
from carebeam.sources.snapshots import current_version, read_current, write_version


def test_failed_write_keeps_previous_version(spark):
    root = scratch_path(spark, "versions")
    good = write_version(spark.range(3), root)
    bad = spark.range(5).select((F.lit(1) / (F.col("id") - 2)).cast("int").alias("x"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        write_version(bad, root)
    except Exception:
        pass
    assert current_version(spark, root) == good
    assert read_current(spark, root).count() == 3


def test_refresh_marts_reports_failure_and_continues(spark, sf001):
    def broken(spark_, base):
        raise ValueError("mart source missing")

    builders = dict(marts.MARTS)
    builders["mv_daily_appointments"] = broken
    root = scratch_path(spark, "marts")
    report = {r["mart"]: r for r in refresh_marts(spark, sf001, root, builders).collect()}
    assert list(report) == sorted(builders)
    assert report["mv_daily_appointments"]["rows"] is None and "mart source missing" in report[
        "mv_daily_appointments"]["error"]
    assert report["mv_daily_revenue"]["error"] is None
    assert read_current(spark, f"{root}/mv_daily_revenue").count() == report["mv_daily_revenue"]["rows"]


def test_quality_scan_writer_splits_every_table(spark, odd):
    root = scratch_path(spark, "quality")
    quality.run_quality_scan(spark, odd, root)
    tables = quality.load_quality_tables(spark, odd)
    for t in quality.QUALITY_TABLES:
        clean = spark.read.parquet(os.path.join(root, t, "state=clean"))
        rejected = spark.read.parquet(os.path.join(root, t)).filter("state = 'rejected'")
        assert clean.count() + rejected.count() == tables[t].count()
        assert rejected.filter(F.size("rejected_rules") == 0).count() == 0


def test_stored_intermediates_take_less_room_than_by_default(spark):
    size = lambda df: sum(os.path.getsize(f.removeprefix("file:")) for f in df.inputFiles())
    texts = spark.range(20_000, numPartitions=2).select(F.concat_ws(" ", *[F.conv(F.xxhash64("id", F.lit(i)) % 5000, 10, 26) for i in range(20)]).alias("text"))
    plain = spark.read.parquet(write_version(texts, scratch_path(spark, "plain")))
    stored = materialize(texts, "compact")
    assert size(stored) < 0.85 * size(plain)
    assert stored.exceptAll(plain).count() == 0 and stored.count() == 20_000
