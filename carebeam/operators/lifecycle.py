"""Retention, month-partitioned copies, backfill and cutover.

Partitioned copies are plain Parquet datasets written with
`partitionBy("month")`, where month is the UTC yyyyMM of the row's
business time, so a `month = m` filter prunes to one folder.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from carebeam.functions.timeutil import parse_instant, ts_lit, utc_month
from carebeam.operators.ids import assign_ids
from carebeam.operators.stats import nth_smallest
from carebeam.session import materialize, scratch_path
from carebeam.sources.snapshots import exists, write_version

RETENTION_AS_OF = "2026-02-15T00:00:00Z"
AS_OF = "2026-01-01T00:00:00Z"

# The seeded retention policies: table name and days to retain (all enabled).
RETENTION_POLICIES = [
    ("AuditEvents", 365),
    ("ServiceMetrics", 730),
    ("OutboxEvents", 30),
    ("IntegrationLogs", 90),
    ("NotificationQueue", 30),
    ("InboundEvents", 90),
]

# Policy table name -> landed dataset name.
POLICY_DATASETS = {"InboundEvents": "inbound_events", "AuditEvents": "audit_events",
                   "OutboxEvents": "outbox_events"}

TIME_COLUMNS = ["Timestamp", "CreatedAt", "UpdatedAt", "Date"]

REPORT = StructType([
    StructField("table_name", StringType()), StructField("deleted_count", LongType()),
    StructField("cutoff", TimestampType()),
])


def time_column(df: DataFrame) -> str | None:
    """The first of Timestamp, CreatedAt, UpdatedAt, Date the table has."""
    for c in TIME_COLUMNS:
        if c in df.columns:
            return c
    return None


def _cutoff(as_of, days: int) -> datetime:
    return parse_instant(as_of) - timedelta(days=days)


def expired_rows(df: DataFrame, days: int, as_of) -> tuple[DataFrame, DataFrame]:
    """(kept, removed): removed rows have time < as_of - days; a null time stays."""
    col = time_column(df)
    old = F.coalesce(F.col(col) < ts_lit(_cutoff(as_of, days)), F.lit(False))
    return df.filter(~old), df.filter(old)


def retention_report(tables: dict[str, DataFrame], as_of: str | datetime = RETENTION_AS_OF,
                     policies: list[tuple[str, int]] | None = None) -> DataFrame:
    """(table_name, deleted_count, cutoff) per enabled policy whose table is
    given and has a time column; nothing is removed."""
    parts = []
    for name, days in policies or RETENTION_POLICIES:
        df = tables.get(name)
        if df is None or time_column(df) is None:
            continue
        _, removed = expired_rows(df, days, as_of)
        parts.append(removed.agg(F.count(F.lit(1)).alias("deleted_count")).select(
            F.lit(name).alias("table_name"), "deleted_count", ts_lit(_cutoff(as_of, days)).alias("cutoff")))
    if not parts:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([], REPORT)
    return reduce(DataFrame.unionByName, parts)


def enforce_retention(tables: dict[str, DataFrame], as_of: str | datetime = RETENTION_AS_OF,
                      dry_run: bool = True, out_root: str | None = None,
                      policies: list[tuple[str, int]] | None = None) -> DataFrame:
    """Count, and unless dry_run write the kept rows of each table as a new
    snapshot under out_root/<table>.  Returns the same report either way."""
    report = retention_report(tables, as_of, policies).cache()
    if not dry_run:
        if out_root is None:
            raise ValueError("out_root is required unless dry_run")
        for name, days in policies or RETENTION_POLICIES:
            df = tables.get(name)
            if df is None or time_column(df) is None:
                continue
            kept, _ = expired_rows(df, days, as_of)
            write_version(kept, f"{out_root}/{name}")
    return report


def retention_purge(events: DataFrame, as_of: str | datetime = RETENTION_AS_OF, days: int = 90) -> DataFrame:
    """The rows retention keeps."""
    return expired_rows(events, days, as_of)[0]


# ---- month-partitioned copies -------------------------------------------------------------------

def with_month(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn("month", utc_month(F.col(ts_col)))


def write_month_partitioned(df: DataFrame, path: str, ts_col: str, mode: str = "append") -> None:
    """Write rows under month=yyyyMM folders of their UTC business time.

    Rows of a month are brought together first, in as many tasks as their size
    needs, so a month gets few files."""
    with_month(df, ts_col).hint("rebalance", F.col("month")).write.mode(mode).partitionBy("month").parquet(path)


def read_month(spark: SparkSession, path: str, month: str, schema: StructType | None = None) -> DataFrame:
    """One month of a partitioned copy; the filter prunes to that folder.

    Pass the copy's schema (with month as a string) to keep labels like
    202403 from being read back as numbers."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).filter(F.col("month") == month)


def backfill_batch(source: DataFrame, target: DataFrame, ts_col: str = "ReceivedAt", batch_limit: int = 100_000,
                   max_age: timedelta | None = None, as_of: str | datetime = AS_OF) -> DataFrame:
    """The next batch to copy: the oldest source rows (by time, then Id) whose
    Id the target lacks, at most batch_limit, each with its month.

    Counts find the time and Id at which the batch ends, so its rows are
    filtered where they lie, and no task gathers them.  Rows without a time
    come last.  Repeats of the last row come along, so none is left behind.
    """
    cand = source.join(target.select("Id"), "Id", "left_anti")
    if max_age is not None:
        cand = cand.filter(F.col(ts_col) < ts_lit(parse_instant(as_of) - max_age))
    # After all real times; far enough from the largest long to be counted on with.
    time = F.coalesce(F.unix_micros(ts_col), F.lit(1 << 61))
    keys = materialize(cand.select(time.alias("value"), "Id"), "backfill-keys")
    last_time = nth_smallest(keys, batch_limit)
    if last_time is not None:
        tied = keys.filter(F.col("value") == last_time).select(F.col("Id").alias("value"))
        last_id = nth_smallest(tied, batch_limit - keys.filter(F.col("value") < last_time).count())
        cand = cand.filter((time < last_time) | ((time == last_time) & (F.col("Id") <= last_id)))
    elif batch_limit < 1:
        cand = cand.limit(0)
    return with_month(cand.orderBy(F.col(ts_col).asc_nulls_last(), "Id"), ts_col)


def _side_counts(**sides: DataFrame) -> DataFrame:
    """One row with the row count of each named input, from one aggregate over a tagged union."""
    tagged = None
    for name, df in sides.items():
        t = df.select(F.lit(name).alias("_side"))
        tagged = t if tagged is None else tagged.unionByName(t)
    return tagged.agg(*[F.count_if(F.col("_side") == name).alias(name) for name in sides])


def backfill_progress(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: total source rows and rows copied to the target."""
    return _side_counts(total=source, copied=target)


def verify_sync(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: source_count, parent_count and their difference (counts only)."""
    p = backfill_progress(source, target)
    return p.select(F.col("total").alias("source_count"), F.col("copied").alias("parent_count"),
                    (F.col("total") - F.col("copied")).alias("delta"))


def tail_rows(source: DataFrame, target: DataFrame, ts_col: str = "ReceivedAt") -> DataFrame:
    """Every source row whose Id the target lacks, with its month."""
    return with_month(source.join(target.select("Id"), "Id", "left_anti"), ts_col)


def tail_sync(source: DataFrame, target: DataFrame, ts_col: str = "ReceivedAt") -> DataFrame:
    """The tail rows, after checking that copying them makes the counts agree.

    Raises before anything is written when they would not (for example when
    the target holds rows the source lacks, or repeats an Id).
    """
    tail = tail_rows(source, target, ts_col)
    counts = _side_counts(s=source, t=target, m=tail.drop("month")).first()
    if counts["t"] + counts["m"] != counts["s"]:
        raise RuntimeError(f"cutover aborted: source {counts['s']} != target {counts['t']} + tail {counts['m']}")
    return tail


def partition_cutover(spark: SparkSession, source: DataFrame, target_path: str, ts_col: str = "ReceivedAt",
                      batch_limit: int = 100_000, max_age: timedelta | None = None,
                      as_of: str | datetime = AS_OF) -> tuple[DataFrame, list[int]]:
    """Backfill in batches until none remain, copy the tail, verify counts.

    The missing rows are numbered once, oldest first, and stored by batch, so a
    batch reads its own rows only.  Returns (one-row report source_count,
    parent_count, delta; rows copied per batch).  Aborts with an error unless
    delta is 0.
    """
    schema = StructType(source.schema.fields + [StructField("month", StringType())])

    def target() -> DataFrame:
        return spark.read.schema(schema).parquet(target_path) if exists(spark, target_path) else spark.createDataFrame([], schema)

    missing = tail_rows(source, target(), ts_col)
    if max_age is not None:
        missing = missing.filter(F.col(ts_col) < ts_lit(parse_instant(as_of) - max_age))
    numbered = assign_ids(missing, -1, [F.col(ts_col).asc_nulls_last(), F.col("Id")], "_n")
    staged = scratch_path(spark, "cutover")
    numbered.withColumn("_batch", F.floor(F.col("_n") / batch_limit)).drop("_n").write.partitionBy("_batch").parquet(staged)
    batches = spark.read.schema(StructType(schema.fields + [StructField("_batch", LongType())])).parquet(staged)
    total = batches.count()
    copied = []
    for start in range(0, total, batch_limit):
        batch = batches.filter(F.col("_batch") == start // batch_limit).drop("_batch")
        copied.append(batch.count())
        batch.write.mode("append").partitionBy("month").parquet(target_path)
    tail = tail_sync(source, target(), ts_col)
    if tail.limit(1).count() > 0:
        tail.write.mode("append").partitionBy("month").parquet(target_path)
    report = verify_sync(source, target()).cache()
    if report.first()["delta"] != 0:
        raise RuntimeError("cutover aborted: counts differ after tail sync")
    return report, copied


# ---- retention and partitioned copies stated in SQL (DuckDB dialect), used to test the jobs -----

RETENTION_REPORT_SQL = """
SELECT 'InboundEvents' AS table_name,
       count(*) FILTER (WHERE CreatedAt < TIMESTAMPTZ '2025-11-17 00:00:00+00') AS deleted_count,
       TIMESTAMPTZ '2025-11-17 00:00:00+00' AS cutoff
FROM inbound_events
"""

RETENTION_PURGE_SQL = """
SELECT Id, CreatedAt FROM inbound_events
WHERE CreatedAt IS NULL OR CreatedAt >= TIMESTAMPTZ '2025-11-17 00:00:00+00'
"""

MONTH_PARTITIONED_WRITE_SQL = """
SELECT Id, ReceivedAt, strftime(ReceivedAt AT TIME ZONE 'UTC', '%Y%m') AS month FROM inbound_events
"""


def append_backfill_batch(spark: SparkSession, source: DataFrame, target_path: str, ts_col: str = "ReceivedAt",
                          batch_limit: int = 100_000, max_age: timedelta | None = None,
                          as_of: str | datetime = AS_OF) -> int:
    """Append one backfill batch to the month-partitioned target; returns the
    number of rows really copied (rows already present are never counted)."""
    schema = StructType(source.schema.fields + [StructField("month", StringType())])
    target = (spark.read.schema(schema).parquet(target_path) if exists(spark, target_path)
              else spark.createDataFrame([], schema))
    batch = backfill_batch(source, target, ts_col, batch_limit, max_age, as_of).cache()
    n = batch.count()
    if n:
        batch.write.mode("append").partitionBy("month").parquet(target_path)
    batch.unpersist()
    return n


def append_tail(spark: SparkSession, source: DataFrame, target_path: str, ts_col: str = "ReceivedAt") -> int:
    """Append every source row the target lacks, after checking the counts will
    agree; raises (writing nothing) when they would not.  Returns rows copied."""
    schema = StructType(source.schema.fields + [StructField("month", StringType())])
    tail = tail_sync(source, spark.read.schema(schema).parquet(target_path), ts_col).cache()
    n = tail.count()
    if n:
        tail.write.mode("append").partitionBy("month").parquet(target_path)
    tail.unpersist()
    return n
