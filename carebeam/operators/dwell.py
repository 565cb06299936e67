"""How long appointments, invoices, claims and work items stay in each status.

A stay runs from the change that brings a status to the one that replaces or
removes it, so every change needs the one before it and the one after it.  One
automated item can hold a tenth of all changes, too many to sort in one task.
Changes are therefore compared within blocks of consecutive numbers, and only
the first and last of each block are compared across blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.functions.timeutil import seconds_between
from carebeam.operators.history import HISTORY_LAYOUT
from carebeam.operators.stats import exact_median
from carebeam.session import materialize
from carebeam.sources.change_feed import distinct_changes, image
from carebeam.sources.tables import read_table

ENTITY = ["TableName", "EntityId"]
#: Change numbers that a block spans: at most so many rows of an entity are sorted together.
BLOCK = 1_000_000


def with_neighbour(rows: DataFrame, value: str, name: str, after: bool = False, block: int = BLOCK) -> DataFrame:
    """rows with the value of the same entity's change before or after, wrapped in a struct; null where there is none."""
    blocks = [*ENTITY, "_block"]
    rows = rows.withColumn("_block", F.floor(F.col("seq") / block)).withColumn("_value", F.struct(F.col(value).alias("value")))
    order = lambda column: F.desc(column) if after else F.asc(column)
    nearest = F.min_by if after else F.max_by
    inside = rows.withColumn("_near", F.lag("_value").over(Window.partitionBy(*blocks).orderBy(order("seq"))))
    edges = (rows.groupBy(*blocks).agg(nearest("_value", "seq").alias("_edge"))
             .withColumn("_edge", F.lag("_edge").over(Window.partitionBy(*ENTITY).orderBy(order("_block")))))
    return (inside.join(edges, blocks).withColumn(name, F.coalesce("_near", "_edge")).drop("_block", "_value", "_near", "_edge"))


def stays(feed: DataFrame, block: int = BLOCK) -> DataFrame:
    """TableName, EntityId, Status, since and until (null while it lasts) of every stay.

    A change without a readable new status keeps the old one; a deletion ends
    the stay.  Copies of a change count once, in whatever order they arrive.
    """
    changes = distinct_changes(feed.where(F.col("TableName").isin(list(HISTORY_LAYOUT)))).select(
        *ENTITY, "seq", "ChangedAt", F.when(F.col("Op") != "DELETE", image("After")["Status"]).alias("Status"), (F.col("Op") == "DELETE").alias("gone"))
    told = changes.where(F.col("gone") | F.col("Status").isNotNull()).drop("gone")
    before = F.col("before.value")
    # A deletion has a null status, and so has an entity before its first change.
    turns = materialize(with_neighbour(told, "Status", "before", block=block).where(~before.eqNullSafe(F.col("Status"))).drop("before"), "status-turns")
    return (with_neighbour(turns, "ChangedAt", "next", after=True, block=block).where(F.col("Status").isNotNull())
            .select(*ENTITY, "Status", F.col("ChangedAt").alias("since"), F.col("next.value").alias("until")))


def status_dwell_times(feed: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per TableName and Status: stays, open_stays and the median length of the ended ones in seconds."""
    group = ["TableName", "Status"]
    every = materialize(stays(feed, block).withColumn("seconds", seconds_between(F.col("until"), F.col("since"))), "stays")
    counts = every.groupBy(*group).agg(F.count("*").alias("stays"), F.count_if(F.col("until").isNull()).alias("open_stays"))
    return counts.join(exact_median(every, group, "seconds", "median_seconds"), group, "left").select(*group, "stays", "open_stays", "median_seconds")


def status_dwell_times_job(spark: SparkSession, base: str) -> DataFrame:
    return status_dwell_times(read_table(spark, base, "change_feed"))


# The same figures stated in SQL (DuckDB dialect), used to test the job.
STATUS_DWELL_TIMES_SQL = """
WITH c AS (SELECT DISTINCT TableName, EntityId, seq, ChangedAt, Op = 'DELETE' AS gone,
                  CASE WHEN Op <> 'DELETE' AND json_valid(After) THEN json_extract_string(After, '$.Status') END AS Status
           FROM change_feed WHERE TableName IN ('appointments', 'invoices', 'insurance_claims', 'work_items')),
t AS (SELECT *, lag(Status) OVER (PARTITION BY TableName, EntityId ORDER BY seq) AS before FROM c WHERE gone OR Status IS NOT NULL),
s AS (SELECT *, lead(ChangedAt) OVER (PARTITION BY TableName, EntityId ORDER BY seq) AS until FROM t WHERE Status IS DISTINCT FROM before)
SELECT TableName, Status, count(*) AS stays, count(*) - count(until) AS open_stays,
       median((epoch_us(until) - epoch_us(ChangedAt)) / 1000000.0) AS median_seconds
FROM s WHERE Status IS NOT NULL GROUP BY ALL
"""
