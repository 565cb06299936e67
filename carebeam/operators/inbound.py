"""Partner events: deduplication and keyed appends.

The first event per (SourceSystem, DedupKey) is chosen with `min_by`
over the ordering (ReceivedAt nulls last, Id), an aggregate that combines
map-side, so a key redelivered millions of times never gathers in one
task.  Events without a key never clash and bypass the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.sources.tables import read_table

KEY = ["SourceSystem", "DedupKey"]


def _order():
    return F.struct(F.col("ReceivedAt").isNull(), F.col("ReceivedAt"), F.col("Id"))


def first_per_key(events: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The earliest row of every non-null key; rows with a null key part are all kept."""
    key = key or KEY
    has_key = reduce_and([F.col(k).isNotNull() for k in key])
    keyed = events.filter(has_key)
    cols = events.columns
    firsts = keyed.groupBy(*key).agg(F.min_by(F.struct(*cols), _order()).alias("_r")).select("_r.*")
    return firsts.unionByName(events.filter(~has_key))


def reduce_and(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def inbound_dedup(events: DataFrame) -> DataFrame:
    return first_per_key(events)


def insert_if_absent(stored: DataFrame, incoming: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Stored rows plus incoming rows whose key is new; among incoming rows of
    one key only the first is added; null keys always are."""
    key = key or KEY
    fresh = first_per_key(incoming, key)
    has_key = reduce_and([F.col(k).isNotNull() for k in key])
    keyed_new = fresh.filter(has_key).join(stored.select(*key).filter(has_key), key, "left_anti")
    return stored.unionByName(keyed_new.select(*stored.columns)).unionByName(
        fresh.filter(~has_key).select(*stored.columns))


def inbound_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    return inbound_dedup(read_table(spark, base, "inbound_events").select("Id", "SourceSystem", "DedupKey", "ReceivedAt"))


# The deduplication stated in SQL (DuckDB dialect), used to test the job.
INBOUND_DEDUP_SQL = """
SELECT Id, SourceSystem, DedupKey, ReceivedAt FROM (
  SELECT *, row_number() OVER (PARTITION BY SourceSystem, DedupKey ORDER BY ReceivedAt ASC NULLS LAST, Id) AS rn
  FROM inbound_events WHERE DedupKey IS NOT NULL) WHERE rn = 1
UNION ALL SELECT Id, SourceSystem, DedupKey, ReceivedAt FROM inbound_events WHERE DedupKey IS NULL
"""
