"""How many appointments, invoices, claims and work items were in each status at the end of every day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.functions.timeutil import date_lit, utc_date
from carebeam.operators.history import HISTORY_LAYOUT
from carebeam.sources.change_feed import image
from carebeam.sources.tables import read_table

FROM_DATE, TO_DATE = "2023-01-01", "2026-06-30"
ENTITY = ["TableName", "EntityId"]


def status_days(feed: DataFrame) -> DataFrame:
    """TableName, EntityId, Status (null once deleted), day and until: the days at whose end an entity had a status.

    A change decides from its day on, unless a change with a higher number
    happened before.  Each entity's changes are first reduced to one for each
    day, so its rows stay few however often it changes; copies do no harm.
    """
    deleted = F.col("Op") == "DELETE"
    told = (feed.where(F.col("TableName").isin(list(HISTORY_LAYOUT)))
            .select(*ENTITY, "seq", utc_date(F.col("ChangedAt")).alias("day"), deleted.alias("deleted"),
                    F.when(~deleted, image("After")["Status"]).alias("Status"))
            .where(F.col("deleted") | F.col("Status").isNotNull()))
    daily = told.groupBy(*ENTITY, "day").agg(F.max(F.struct("seq", "Status")).alias("last"))
    by_day = Window.partitionBy(*ENTITY).orderBy("day")
    before = F.max("last.seq").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    deciding = daily.withColumn("before", before).where("before is null or last.seq > before")
    return deciding.select(*ENTITY, "last.Status", "day", F.lead("day").over(by_day).alias("until"))


def daily_status_counts(feed: DataFrame, from_date: str | date = FROM_DATE, to_date: str | date = TO_DATE) -> DataFrame:
    """Day, TableName, Status and entities for every day from from_date to to_date and status that any entity has.

    Arrivals and departures are summed for each day and status; only these sums,
    never the entities, are carried on from day to day.
    """
    first, after = date_lit(from_date), F.date_add(date_lit(to_date), 1)
    stays = (status_days(feed).where(F.col("Status").isNotNull())
             .withColumn("day", F.greatest("day", first)).withColumn("until", F.least("until", after))
             .where(F.col("day") < F.col("until")))
    moves = F.explode(F.array(F.struct(F.col("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"))))
    sums = stays.select("TableName", "Status", moves.alias("m")).groupBy("TableName", "Status", "m.day").agg(F.sum("m.n").alias("n"))
    order = Window.partitionBy("TableName", "Status").orderBy("day")
    levels = sums.select("TableName", "Status", "day", F.sum("n").over(order).alias("entities"), F.lead("day").over(order).alias("next"))
    return levels.where("entities > 0").select(
        F.explode(F.sequence("day", F.date_sub("next", 1))).alias("Day"), "TableName", "Status", "entities")


def daily_status_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_status_counts(read_table(spark, base, "change_feed"))


# The same counts stated in SQL (DuckDB dialect): every day looks at all changes up to it.  Used to test the job.
DAILY_STATUS_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT TableName, EntityId, seq, (ChangedAt AT TIME ZONE 'UTC')::DATE AS day, Op = 'DELETE' AS gone,
                  CASE WHEN Op <> 'DELETE' AND json_valid(After) THEN json_extract_string(After, '$.Status') END AS Status
           FROM change_feed WHERE TableName IN ('appointments', 'invoices', 'insurance_claims', 'work_items')),
d AS (SELECT unnest(range(DATE '2023-01-01', DATE '2026-07-01', INTERVAL 1 DAY))::DATE AS Day),
s AS (SELECT d.Day, TableName, EntityId, arg_max(coalesce(Status, ''), seq) AS Status, arg_max(gone, seq) AS gone
      FROM d JOIN c ON c.day <= d.Day WHERE gone OR Status IS NOT NULL GROUP BY ALL)
SELECT Day, TableName, Status, count(*) AS entities FROM s WHERE NOT gone GROUP BY ALL
"""
