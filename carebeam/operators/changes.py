"""Applying captured changes and commands to snapshots.

Parquet tables are immutable, so an update is a join of the snapshot with
the folded changes and a projection, written as a new snapshot.  Folds use
`max_by`/`min_by` keyed by `seq`: they aggregate partially on the map
side, so one entity with a tenth of all changes does not pin a task, and
identical repeated deliveries fold to the same answer without a
deduplication shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.schemas import FOREIGN_KEYS, SOFT_DELETE_TABLES
from carebeam.sources.change_feed import image
from carebeam.sources.tables import read_table


def _updates(feed: DataFrame, table: str) -> DataFrame:
    return feed.filter((F.col("TableName") == table) & (F.col("Op") == "UPDATE")).withColumn(
        "after", image("After"))


def apply_updates(snapshot: DataFrame, feed: DataFrame, table: str = "appointments") -> DataFrame:
    """Each row's last update (largest seq) sets Status (a null keeps the stored
    one) and stamps UpdatedAt with its time, even when nothing changed."""
    last = _updates(feed, table).groupBy(F.col("EntityId").alias("_eid")).agg(
        F.max_by(F.struct(F.col("after.Status").alias("s"), F.col("ChangedAt").alias("t")), F.col("seq")).alias("u"))
    j = snapshot.join(last, snapshot["Id"] == last["_eid"], "left")
    hit = F.col("u").isNotNull()
    return j.withColumn("Status", F.when(hit, F.coalesce(F.col("u.s"), F.col("Status"))).otherwise(F.col("Status"))) \
        .withColumn("UpdatedAt", F.when(hit, F.col("u.t")).otherwise(F.col("UpdatedAt"))) \
        .select(*snapshot.columns)


def apply_workitem_status(items: DataFrame, feed: DataFrame) -> DataFrame:
    """Status commands folded per work item, in seq order.

    Status and UpdatedAt come from the last command; StartedAt keeps a stored
    value, else the first 'in_progress'; CompletedAt, CancelledAt and
    BlockedAt take their latest matching command, else stay as stored.
    Only items with at least one command are returned.
    """
    cmds = _updates(feed, "work_items").filter(F.col("after.Status").isNotNull()).select(
        "EntityId", "seq", "ChangedAt", F.col("after.Status").alias("st"))

    def last_when(status: str):
        hit = F.col("st") == status
        return F.max_by(F.when(hit, F.col("ChangedAt")), F.when(hit, F.col("seq")))

    hit_ip = F.col("st") == "in_progress"
    fold = cmds.groupBy(F.col("EntityId").alias("_eid")).agg(
        F.max_by(F.col("st"), F.col("seq")).alias("_status"),
        F.max_by(F.col("ChangedAt"), F.col("seq")).alias("_updated"),
        F.min_by(F.when(hit_ip, F.col("ChangedAt")), F.when(hit_ip, F.col("seq"))).alias("_started"),
        last_when("completed").alias("_completed"),
        last_when("cancelled").alias("_cancelled"),
        last_when("blocked").alias("_blocked"),
    )
    j = items.join(fold, items["Id"] == fold["_eid"], "inner")
    return (
        j.withColumn("Status", F.col("_status"))
        .withColumn("StartedAt", F.coalesce(F.col("StartedAt"), F.col("_started")))
        .withColumn("CompletedAt", F.coalesce(F.col("_completed"), F.col("CompletedAt")))
        .withColumn("CancelledAt", F.coalesce(F.col("_cancelled"), F.col("CancelledAt")))
        .withColumn("BlockedAt", F.coalesce(F.col("_blocked"), F.col("BlockedAt")))
        .withColumn("UpdatedAt", F.col("_updated"))
        .select(*items.columns)
    )


def merge_changes(snapshot: DataFrame, feed: DataFrame, table: str = "work_items") -> DataFrame:
    """Upsert a table's changes by each key's last change.

    A last DELETE removes the row; a last INSERT or UPDATE sets Status from
    its After image (null keeps the stored value) and creates unknown ids.
    Arrival order does not matter, so a rerun gives the same snapshot.
    """
    ch = feed.filter(F.col("TableName") == table).withColumn("after", image("After"))
    last = ch.groupBy(F.col("EntityId").alias("_eid")).agg(
        F.max_by(F.struct(F.col("Op").alias("op"), F.col("after.Status").alias("s")), F.col("seq")).alias("c"))
    j = snapshot.join(last, snapshot["Id"] == last["_eid"], "full_outer")
    out = (
        j.filter(F.col("c").isNull() | (F.col("c.op") != "DELETE"))
        .withColumn("Id", F.coalesce(F.col("Id"), F.col("_eid")))
        .withColumn("Status", F.when(F.col("c").isNotNull(), F.coalesce(F.col("c.s"), F.col("Status")))
                    .otherwise(F.col("Status")))
    )
    return out.select(*snapshot.columns)


def delete_requests(feed: DataFrame, table: str = "patients") -> DataFrame:
    """Distinct ids with a DELETE change of the table: (Id)."""
    return feed.filter((F.col("TableName") == table) & (F.col("Op") == "DELETE")).select(
        F.col("EntityId").alias("Id")).distinct()


def soft_delete(tables: dict[str, DataFrame], requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply soft-delete requests (seq, TableName, EntityId, UserId, ChangedAt).

    Returns (newly deleted rows as (TableName, Id, DeletedAt, DeletedBy),
    rejected requests for tables without soft delete).  The earliest request
    by seq wins; rows already deleted and unknown ids change nothing.
    """
    allowed = [t for t in SOFT_DELETE_TABLES if t in tables]
    rejected = requests.filter(~F.col("TableName").isin(allowed)).select(
        "seq", "TableName", "EntityId", F.lit("table has no soft delete").alias("reason"))
    first = requests.filter(F.col("TableName").isin(allowed)).groupBy("TableName", "EntityId").agg(
        F.min_by(F.struct(F.col("ChangedAt").alias("t"), F.col("UserId").alias("u")), F.col("seq")).alias("r"))
    hits = []
    for t in allowed:
        live_ids = tables[t].filter(F.col("DeletedAt").isNull()).select(F.col("Id"))
        req = first.filter(F.col("TableName") == t)
        hits.append(req.join(live_ids, req["EntityId"] == live_ids["Id"], "inner").select(
            "TableName", "Id", F.col("r.t").alias("DeletedAt"), F.col("r.u").alias("DeletedBy")))
    return reduce(DataFrame.unionByName, hits), rejected


def apply_soft_deletes(table: DataFrame, name: str, deleted: DataFrame) -> DataFrame:
    """A new snapshot of one table with its newly deleted rows stamped."""
    d = deleted.filter(F.col("TableName") == name).select(
        F.col("Id").alias("_id"), F.col("DeletedAt").alias("_at"), F.col("DeletedBy").alias("_by"))
    j = table.join(d, table["Id"] == d["_id"], "left")
    return j.withColumn("DeletedAt", F.coalesce(F.col("_at"), F.col("DeletedAt"))) \
        .withColumn("DeletedBy", F.when(F.col("_at").isNotNull(), F.col("_by")).otherwise(F.col("DeletedBy"))) \
        .select(*table.columns)


def plan_hard_deletes(tables: dict[str, DataFrame], root_table: str, requested: DataFrame) -> DataFrame:
    """What hard-deleting `requested` ids of root_table does along foreign keys.

    Returns (TableName, Id, action) with action 'deleted', 'nulled' or
    'blocked'.  Cascades are followed from parent to child, carrying the
    requested root id; a root is blocked when a restricting reference
    points at any row it would delete, and then nothing of it is removed.
    Soft-deleted rows count as present.  The key graph is the declared
    schema, so the loop runs over edges, never over data.
    """
    root_ids = tables[root_table].select("Id").join(requested.select("Id").distinct(), "Id")
    doomed = {root_table: root_ids.withColumn("root", F.col("Id"))}
    frontier = [root_table]
    while frontier:
        parent = frontier.pop(0)
        for child, col, par, action in FOREIGN_KEYS:
            if par != parent or action != "cascade" or child not in tables:
                continue
            p = doomed[parent].select(F.col("Id").alias("_pid"), "root")
            rows = tables[child].select("Id", col).join(p, F.col(col) == F.col("_pid")).select("Id", "root")
            doomed[child] = rows if child not in doomed else doomed[child].unionByName(rows)
            frontier.append(child)
    blocked = []
    for child, col, par, action in FOREIGN_KEYS:
        if action != "restrict" or par not in doomed or child not in tables:
            continue
        p = doomed[par].select(F.col("Id").alias("_pid"), "root")
        blocked.append(tables[child].select(col).join(p, F.col(col) == F.col("_pid")).select("root"))
    blocked_roots = reduce(DataFrame.unionByName, blocked).distinct() if blocked else None
    out = []
    final = {}
    for t, rows in doomed.items():
        kept = rows if blocked_roots is None else rows.join(blocked_roots, "root", "left_anti")
        final[t] = kept.select("Id").distinct()
        out.append(final[t].select(F.lit(t).alias("TableName"), "Id", F.lit("deleted").alias("action")))
    for child, col, par, action in FOREIGN_KEYS:
        if action != "set_null" or par not in final or child not in tables:
            continue
        gone = final[par].select(F.col("Id").alias("_pid"))
        rows = tables[child].select("Id", col).join(gone, F.col(col) == F.col("_pid")).select("Id")
        if child in final:
            rows = rows.join(final[child], "Id", "left_anti")
        out.append(rows.select(F.lit(child).alias("TableName"), "Id", F.lit("nulled").alias("action")))
    if blocked_roots is not None:
        out.append(blocked_roots.select(F.lit(root_table).alias("TableName"), F.col("root").alias("Id"),
                                        F.lit("blocked").alias("action")))
    return reduce(DataFrame.unionByName, out).dropDuplicates(["TableName", "Id", "action"])


def apply_hard_deletes(tables: dict[str, DataFrame], plan: DataFrame) -> dict[str, DataFrame]:
    """New snapshots of every table the plan touches."""
    out = {}
    for name, df in tables.items():
        gone = plan.filter((F.col("TableName") == name) & (F.col("action") == "deleted")).select("Id")
        new = df.join(gone, "Id", "left_anti")
        for child, col, par, action in FOREIGN_KEYS:
            if child != name or action != "set_null":
                continue
            parent_gone = plan.filter((F.col("TableName") == par) & (F.col("action") == "deleted")).select(
                F.col("Id").alias("_gone")).withColumn("_hit", F.lit(True))
            new = new.join(parent_gone, new[col] == parent_gone["_gone"], "left").withColumn(
                col, F.when(F.col("_hit"), F.lit(None).cast(df.schema[col].dataType)).otherwise(F.col(col))
            ).drop("_gone", "_hit")
        out[name] = new.select(*df.columns)
    return out


# ---- jobs over a folder of landed tables -------------------------------------------------------

def apply_updates_job(spark: SparkSession, base: str) -> DataFrame:
    out = apply_updates(read_table(spark, base, "appointments"), read_table(spark, base, "change_feed"))
    return out.select("Id", "Status", "UpdatedAt")


def apply_workitem_status_job(spark: SparkSession, base: str) -> DataFrame:
    out = apply_workitem_status(read_table(spark, base, "work_items"), read_table(spark, base, "change_feed"))
    return out.select("Id", "Status", "StartedAt", "CompletedAt", "CancelledAt", "BlockedAt", "UpdatedAt")


def change_feed_merge_job(spark: SparkSession, base: str) -> DataFrame:
    out = merge_changes(read_table(spark, base, "work_items"), read_table(spark, base, "change_feed"))
    return out.select("Id", "Status")


DELETE_TABLES = ["patients", "appointments", "invoices", "medical_records", "insurance_claims",
                 "provider_time_slots"]


def delete_with_references_job(spark: SparkSession, base: str) -> DataFrame:
    tables = {t: read_table(spark, base, t) for t in DELETE_TABLES}
    return plan_hard_deletes(tables, "patients", delete_requests(read_table(spark, base, "change_feed")))


# ---- the same snapshots stated in SQL (DuckDB dialect), used to test the jobs ------------------

APPLY_UPDATES_SQL = """
WITH u AS (
  SELECT EntityId, arg_max({'s': CASE WHEN json_valid(After) THEN json_extract_string(After, '$.Status') END,
                            't': ChangedAt}, seq) AS u
  FROM change_feed WHERE TableName = 'appointments' AND Op = 'UPDATE' GROUP BY 1)
SELECT a.Id, CASE WHEN u.EntityId IS NULL THEN a.Status ELSE coalesce(u.u.s, a.Status) END AS Status,
       CASE WHEN u.EntityId IS NULL THEN a.UpdatedAt ELSE u.u.t END AS UpdatedAt
FROM appointments a LEFT JOIN u ON u.EntityId = a.Id
"""

CHANGE_FEED_MERGE_SQL = """
WITH c AS (
  SELECT EntityId, arg_max({'op': Op, 's': CASE WHEN json_valid(After)
                                           THEN json_extract_string(After, '$.Status') END}, seq) AS c
  FROM change_feed WHERE TableName = 'work_items' GROUP BY 1)
SELECT coalesce(w.Id, c.EntityId) AS Id,
       CASE WHEN c.EntityId IS NULL THEN w.Status ELSE coalesce(c.c.s, w.Status) END AS Status
FROM work_items w FULL OUTER JOIN c ON c.EntityId = w.Id
WHERE c.c.op IS NULL OR c.c.op <> 'DELETE'
"""

APPLY_WORKITEM_STATUS_SQL = """
WITH c AS (
  SELECT DISTINCT seq, EntityId, ChangedAt, json_extract_string(After, '$.Status') AS st
  FROM change_feed
  WHERE TableName = 'work_items' AND Op = 'UPDATE' AND json_valid(After)
    AND json_extract_string(After, '$.Status') IS NOT NULL),
f AS (
  SELECT EntityId, arg_max(st, seq) AS st, arg_max(ChangedAt, seq) AS upd,
         arg_min(ChangedAt, seq) FILTER (WHERE st = 'in_progress') AS started,
         arg_max(ChangedAt, seq) FILTER (WHERE st = 'completed') AS completed,
         arg_max(ChangedAt, seq) FILTER (WHERE st = 'cancelled') AS cancelled,
         arg_max(ChangedAt, seq) FILTER (WHERE st = 'blocked') AS blocked
  FROM c GROUP BY 1)
SELECT w.Id, f.st AS Status, coalesce(w.StartedAt, f.started) AS StartedAt,
       coalesce(f.completed, w.CompletedAt) AS CompletedAt, coalesce(f.cancelled, w.CancelledAt) AS CancelledAt,
       coalesce(f.blocked, w.BlockedAt) AS BlockedAt, f.upd AS UpdatedAt
FROM work_items w JOIN f ON f.EntityId = w.Id
"""

DELETE_WITH_REFERENCES_SQL = """
WITH req AS (SELECT DISTINCT EntityId AS Id FROM change_feed WHERE TableName = 'patients' AND Op = 'DELETE'),
p AS (SELECT DISTINCT Id FROM patients WHERE Id IN (SELECT Id FROM req)),
blocked AS (SELECT Id FROM p WHERE Id IN (SELECT PatientId FROM invoices WHERE PatientId IS NOT NULL)),
dp AS (SELECT Id FROM p WHERE Id NOT IN (SELECT Id FROM blocked)),
da AS (SELECT DISTINCT Id FROM appointments WHERE PatientId IN (SELECT Id FROM dp)),
dr AS (SELECT DISTINCT Id FROM medical_records WHERE PatientId IN (SELECT Id FROM dp))
SELECT 'patients' AS TableName, Id, 'deleted' AS action FROM dp
UNION ALL SELECT 'appointments', Id, 'deleted' FROM da
UNION ALL SELECT 'medical_records', Id, 'deleted' FROM dr
UNION ALL SELECT 'patients', Id, 'blocked' FROM blocked
UNION ALL SELECT DISTINCT 'invoices', Id, 'nulled' FROM invoices WHERE AppointmentId IN (SELECT Id FROM da)
UNION ALL SELECT DISTINCT 'insurance_claims', Id, 'nulled' FROM insurance_claims WHERE AppointmentId IN (SELECT Id FROM da)
UNION ALL SELECT DISTINCT 'provider_time_slots', Id, 'nulled' FROM provider_time_slots
  WHERE AppointmentId IN (SELECT Id FROM da)
UNION ALL SELECT DISTINCT 'medical_records', Id, 'nulled' FROM medical_records
  WHERE AppointmentId IN (SELECT Id FROM da) AND Id NOT IN (SELECT Id FROM dr)
"""
