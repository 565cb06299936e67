"""History, audit and outbox rows derived from the change feed.

Each derived row comes from one change (one `seq`), not from a folded
result, so a batch of changes yields the same rows as applying them one
at a time.  Repeated deliveries are dropped by `seq` after the row
filters, so only the changes that matter are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.sources.change_feed import changes_for, distinct_changes, image, status_changed
from carebeam.sources.tables import read_table

# Table -> (entity id column, old column, new column) of its status history.
HISTORY_LAYOUT = {
    "appointments": ("AppointmentId", "OldStatus", "NewStatus"),
    "invoices": ("InvoiceId", "OldStatus", "NewStatus"),
    "insurance_claims": ("ClaimId", "OldStatus", "NewStatus"),
    "work_items": ("WorkItemId", "FromStatus", "ToStatus"),
}


def status_history(feed: DataFrame, table: str) -> DataFrame:
    """One row per UPDATE of `table` whose status changes (null-safe)."""
    id_col, old_col, new_col = HISTORY_LAYOUT[table]
    ch = feed.filter((F.col("TableName") == table) & (F.col("Op") == "UPDATE"))
    ch = ch.withColumn("before", image("Before")).withColumn("after", image("After")).filter(status_changed())
    return distinct_changes(ch).select(
        "seq", F.col("EntityId").alias(id_col), F.col("before.Status").alias(old_col),
        F.col("after.Status").alias(new_col), F.col("UserId").alias("ChangedBy"), "ChangedAt",
    )


def all_status_histories(feed: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Status changes of several tables in one pass: (TableName, EntityId, seq,
    OldStatus, NewStatus, ChangedBy, ChangedAt)."""
    tables = tables or list(HISTORY_LAYOUT)
    ch = feed.filter(F.col("TableName").isin(tables) & (F.col("Op") == "UPDATE"))
    ch = ch.withColumn("before", image("Before")).withColumn("after", image("After")).filter(status_changed())
    return distinct_changes(ch).select(
        "TableName", "EntityId", "seq", F.col("before.Status").alias("OldStatus"),
        F.col("after.Status").alias("NewStatus"), F.col("UserId").alias("ChangedBy"), "ChangedAt",
    )


def audit_events(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(audit rows, rejected changes).  A change without a user is rejected."""
    ch = distinct_changes(feed)
    audit = ch.filter(F.col("UserId").isNotNull()).select(
        "seq", F.col("TableName").alias("EntityType"), "EntityId", F.lower("Op").alias("Action"), "UserId",
        "ActorRole", F.col("ChangedAt").alias("Timestamp"), F.lit("success").alias("Outcome"),
        F.lit("{}").alias("Metadata"), F.lit(None).cast("string").alias("ErrorCode"),
        F.lit(None).cast("string").alias("CorrelationId"),
    )
    rejected = ch.filter(F.col("UserId").isNull()).select(
        "seq", "TableName", "EntityId", "Op", F.lit("missing user").alias("reason"))
    return audit, rejected


def patient_audit(feed: DataFrame) -> DataFrame:
    """One 'patient' audit row per patient change, holding the unmasked old and new rows."""
    ch = distinct_changes(feed.filter((F.col("TableName") == "patients") & F.col("UserId").isNotNull()))
    return ch.select(
        "seq", F.lit("patient").alias("EntityType"), "EntityId", F.lower("Op").alias("Action"), "UserId",
        F.col("ChangedAt").alias("Timestamp"),
        F.when(F.col("Op") == "INSERT", F.lit(None).cast("string")).otherwise(F.col("Before")).alias("old_row"),
        F.when(F.col("Op") == "DELETE", F.lit(None).cast("string")).otherwise(F.col("After")).alias("new_row"),
    )


RECORD_AUDIT_FIELDS = ["key_version", "sensitivity", "content_hash"]


def medical_record_audit(changes: DataFrame) -> DataFrame:
    """Audit rows for record changes; never the content.

    `changes` carries (op, user_id, changed_at, old, new) where old and new
    are record structs (PatientId, RecordType, KeyVersion, Sensitivity,
    ContentHash, Id).  Inserts and deletes carry the one image; updates
    carry the three mutable fields as _old and _new pairs.
    """
    img = F.when(F.col("op") == "DELETE", F.col("old")).otherwise(F.col("new"))
    is_update = F.col("op") == "UPDATE"
    return changes.select(
        F.lit("medical_record").alias("EntityType"), img["Id"].alias("EntityId"),
        F.lower("op").alias("Action"), F.col("user_id").alias("UserId"), F.col("changed_at").alias("Timestamp"),
        img["PatientId"].alias("patient_id"), img["RecordType"].alias("record_type"),
        F.when(~is_update, img["KeyVersion"]).alias("key_version"),
        F.when(~is_update, img["Sensitivity"]).alias("sensitivity"),
        F.when(~is_update, img["ContentHash"]).alias("content_hash"),
        F.when(is_update, F.col("old.KeyVersion")).alias("key_version_old"),
        F.when(is_update, F.col("new.KeyVersion")).alias("key_version_new"),
        F.when(is_update, F.col("old.Sensitivity")).alias("sensitivity_old"),
        F.when(is_update, F.col("new.Sensitivity")).alias("sensitivity_new"),
        F.when(is_update, F.col("old.ContentHash")).alias("content_hash_old"),
        F.when(is_update, F.col("new.ContentHash")).alias("content_hash_new"),
    )


def outbox_enqueue(feed: DataFrame) -> DataFrame:
    """Each distinct change wrapped as a pending outbox event keyed by seq."""
    return distinct_changes(feed).select(
        "seq", F.concat(F.col("TableName"), F.lit("."), F.lower("Op")).alias("EventType"),
        F.col("TableName").alias("AggregateType"), F.col("EntityId").alias("AggregateId"),
        F.coalesce(F.col("After"), F.lit("{}")).alias("Payload"), F.col("ChangedAt").alias("OccurredAt"),
        F.lit(None).cast("string").alias("CorrelationId"), F.lit("pending").alias("Status"),
        F.lit(0).alias("RetryCount"), F.lit(1).alias("SchemaVersion"), F.col("ChangedAt").alias("CreatedAt"),
    )


# ---- jobs over a folder of landed tables -------------------------------------------------------

def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "change_feed")


def appointment_status_history_job(spark: SparkSession, base: str) -> DataFrame:
    return status_history(_feed(spark, base), "appointments")


def invoice_status_history_job(spark: SparkSession, base: str) -> DataFrame:
    return status_history(_feed(spark, base), "invoices")


def claim_status_history_job(spark: SparkSession, base: str) -> DataFrame:
    return status_history(_feed(spark, base), "insurance_claims")


def workitem_status_history_job(spark: SparkSession, base: str) -> DataFrame:
    return status_history(_feed(spark, base), "work_items")


def audit_events_job(spark: SparkSession, base: str) -> DataFrame:
    return audit_events(_feed(spark, base))[0].drop("ErrorCode", "CorrelationId")


def patient_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return patient_audit(_feed(spark, base))


def outbox_enqueue_job(spark: SparkSession, base: str) -> DataFrame:
    return outbox_enqueue(_feed(spark, base)).drop("CorrelationId", "CreatedAt")


# ---- the same rows stated in SQL (DuckDB dialect), used to test the jobs -----------------------

def _status_json(col: str) -> str:
    return f"CASE WHEN json_valid({col}) THEN json_extract_string({col}, '$.Status') END"


def status_history_sql(table: str) -> str:
    id_col, old_col, new_col = HISTORY_LAYOUT[table]
    return f"""
SELECT DISTINCT seq, EntityId AS {id_col}, {_status_json('Before')} AS {old_col}, {_status_json('After')} AS {new_col},
       UserId AS ChangedBy, ChangedAt
FROM change_feed
WHERE TableName = '{table}' AND Op = 'UPDATE' AND {_status_json('Before')} IS DISTINCT FROM {_status_json('After')}
"""


APPOINTMENT_STATUS_HISTORY_SQL = status_history_sql("appointments")
INVOICE_STATUS_HISTORY_SQL = status_history_sql("invoices")
CLAIM_STATUS_HISTORY_SQL = status_history_sql("insurance_claims")
WORKITEM_STATUS_HISTORY_SQL = status_history_sql("work_items")

AUDIT_EVENTS_SQL = """
SELECT DISTINCT seq, TableName AS EntityType, EntityId, lower(Op) AS Action, UserId, ActorRole,
       ChangedAt AS Timestamp, 'success' AS Outcome, '{}' AS Metadata
FROM change_feed WHERE UserId IS NOT NULL
"""

PATIENT_AUDIT_SQL = """
SELECT DISTINCT seq, 'patient' AS EntityType, EntityId, lower(Op) AS Action, UserId, ChangedAt AS Timestamp,
       CASE WHEN Op = 'INSERT' THEN NULL ELSE Before END AS old_row,
       CASE WHEN Op = 'DELETE' THEN NULL ELSE After END AS new_row
FROM change_feed WHERE TableName = 'patients' AND UserId IS NOT NULL
"""

OUTBOX_ENQUEUE_SQL = """
SELECT DISTINCT seq, TableName || '.' || lower(Op) AS EventType, TableName AS AggregateType, EntityId AS AggregateId,
       coalesce(After, '{}') AS Payload, ChangedAt AS OccurredAt, 'pending' AS Status, 0 AS RetryCount,
       1 AS SchemaVersion
FROM change_feed
"""
