"""Encryption-key rotation and the record re-encryption backlog.

The key table is a small dimension (one row per key version), so the
current key is resolved to a scalar and the table is broadcast to the
record scans after its size is checked.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from carebeam.functions.timeutil import ts_lit
from carebeam.operators.ids import assign_ids

AS_OF = "2026-01-01T00:00:00Z"
STALE_KEY_STATUSES = ["retiring", "retired", "compromised"]

KEY_SCHEMA = StructType([
    StructField("KeyVersion", IntegerType()), StructField("KMSAlias", StringType()),
    StructField("Status", StringType()), StructField("CreatedAt", TimestampType()),
    StructField("ActivatedAt", TimestampType()), StructField("RetiredAt", TimestampType()),
    StructField("CompromisedAt", TimestampType()),
])


ITEM_SCHEMA = StructType([
    StructField("BatchId", LongType()),
    StructField("MedicalRecordId", LongType()),
    StructField("OldKeyVersion", IntegerType()), StructField("NewKeyVersion", IntegerType()),
    StructField("Status", StringType()), StructField("Attempts", IntegerType()),
    StructField("LastError", StringType()), StructField("ProcessedAt", TimestampType()),
    StructField("Id", LongType()),
])


def current_key(keys: DataFrame) -> int | None:
    """The active key with the latest ActivatedAt (nulls last; ties: highest version)."""
    row = (keys.filter(F.col("Status") == "active")
           .orderBy(F.col("ActivatedAt").desc_nulls_last(), F.col("KeyVersion").desc())
           .select("KeyVersion").first())
    return None if row is None else int(row[0])


def ensure_current_key(keys: DataFrame, as_of: str | datetime = AS_OF) -> tuple[DataFrame, int]:
    """(keys, current version); registers an active 'primary' key when none is active."""
    cur = current_key(keys)
    if cur is not None:
        return keys, cur
    top = keys.agg(F.max("KeyVersion")).first()[0] or 0
    spark = keys.sparkSession
    now = ts_lit(as_of)
    new = spark.range(1).select(
        F.lit(int(top) + 1).cast("int").alias("KeyVersion"), F.lit("primary").alias("KMSAlias"),
        F.lit("active").alias("Status"), now.alias("CreatedAt"), now.alias("ActivatedAt"))
    for c in keys.columns:
        if c not in new.columns:
            new = new.withColumn(c, F.lit(None).cast(keys.schema[c].dataType))
    return keys.unionByName(new.select(*keys.columns)), int(top) + 1


def assign_current_key(records: DataFrame, keys: DataFrame, as_of: str | datetime = AS_OF
                       ) -> tuple[DataFrame, DataFrame]:
    """(records with a null KeyVersion given the current key, key table)."""
    keys, cur = ensure_current_key(keys, as_of)
    return records.withColumn("KeyVersion", F.coalesce(F.col("KeyVersion"), F.lit(cur).cast("int"))), keys


def reencrypt_backlog(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Live records on a non-current key that is retiring, retired or
    compromised, or that were never re-encrypted.  Empty with no active key."""
    cur = current_key(keys)
    if cur is None:
        return records.filter(F.lit(False)).select("Id", "PatientId", "KeyVersion",
                                                    F.lit(None).cast("string").alias("key_status"),
                                                    F.lit(None).cast("int").alias("active_key"))
    k = keys.select("KeyVersion", F.col("Status").alias("key_status"))
    live = records.filter(F.col("DeletedAt").isNull() & F.col("KeyVersion").isNotNull()
                          & (F.col("KeyVersion") != F.lit(cur)))
    j = live.join(k, "KeyVersion", "left")
    stale = F.coalesce(F.col("key_status").isin(STALE_KEY_STATUSES), F.lit(False)) | F.col("ReencryptedAt").isNull()
    return j.filter(stale).select("Id", "PatientId", "KeyVersion", "key_status",
                                  F.lit(cur).cast("int").alias("active_key"))


def activate_key(keys: DataFrame, version: int, as_of: str | datetime = AS_OF) -> DataFrame:
    """Activate a key from any status; other active keys turn retiring with
    RetiredAt stamped unless already set.  An unknown version is an error."""
    if keys.filter(F.col("KeyVersion") == version).limit(1).count() == 0:
        raise ValueError(f"unknown key version {version}")
    now = ts_lit(as_of)
    me = F.col("KeyVersion") == version
    other_active = ~me & (F.col("Status") == "active")
    return (keys.withColumn("ActivatedAt", F.when(me, now).otherwise(F.col("ActivatedAt")))
            .withColumn("RetiredAt", F.when(other_active, F.coalesce(F.col("RetiredAt"), now))
                        .otherwise(F.col("RetiredAt")))
            .withColumn("Status", F.when(me, F.lit("active")).when(other_active, F.lit("retiring"))
                        .otherwise(F.col("Status"))))


def retire_key(keys: DataFrame, version: int, as_of: str | datetime = AS_OF) -> DataFrame:
    """Retire a key that is active or retiring; in any other status it stays as it is."""
    me = (F.col("KeyVersion") == version) & F.col("Status").isin("active", "retiring")
    return (keys.withColumn("RetiredAt", F.when(me, F.coalesce(F.col("RetiredAt"), ts_lit(as_of)))
                            .otherwise(F.col("RetiredAt")))
            .withColumn("Status", F.when(me, F.lit("retired")).otherwise(F.col("Status"))))


def records_on_key(records: DataFrame, keys: DataFrame, version: int) -> DataFrame:
    """Live records encrypted under a key, with the key's status; unknown keys have none."""
    key = keys.filter(F.col("KeyVersion") == version).select("KeyVersion", F.col("Status").alias("key_status"), "RetiredAt")
    live = records.filter(F.col("DeletedAt").isNull() & (F.col("KeyVersion") == version))
    return live.select("Id", "PatientId", "KeyVersion").join(key, "KeyVersion", "left").select(
        "Id", "PatientId", "KeyVersion", "key_status", "RetiredAt")


def key_rotation_backlog(records: DataFrame, keys: DataFrame, activate: int, as_of: str | datetime = AS_OF
                         ) -> tuple[DataFrame, DataFrame]:
    """(backlog against the rotated keys, rotated key table)."""
    rotated = activate_key(keys, activate, as_of).cache()
    return reencrypt_backlog(records, rotated), rotated


def plan_reencryption_batch(records: DataFrame, keys: DataFrame, to_key_version: int | None = None,
                            limit: int = 500, batch_id: int = 1, as_of: str | datetime = AS_OF, last_item: int = 0
                            ) -> tuple[DataFrame | None, DataFrame]:
    """(batch row or None, item rows) for one re-encryption batch.

    The source version is the lowest non-null KeyVersion other than the
    target among live records; items are its first `limit` live records by
    Id.  Records already planned are not skipped.  Item ids continue after
    last_item, the largest one stored.
    """
    target = to_key_version if to_key_version is not None else current_key(keys)
    if target is None:
        raise ValueError("no target key: none given and no active key")
    live = records.filter(F.col("DeletedAt").isNull())
    src = live.filter(F.col("KeyVersion").isNotNull() & (F.col("KeyVersion") != target)).agg(
        F.min("KeyVersion")).first()[0]
    spark = records.sparkSession
    if src is None:
        empty = spark.createDataFrame([], ITEM_SCHEMA)
        return None, empty
    items = (live.filter(F.col("KeyVersion") == src).select("Id").orderBy("Id").limit(limit)
             .select(F.lit(batch_id).cast("long").alias("BatchId"), F.col("Id").alias("MedicalRecordId"),
                     F.lit(int(src)).cast("int").alias("OldKeyVersion"),
                     F.lit(int(target)).cast("int").alias("NewKeyVersion"),
                     F.lit("pending").alias("Status"), F.lit(0).alias("Attempts"),
                     F.lit(None).cast("string").alias("LastError"),
                     F.lit(None).cast("timestamp").alias("ProcessedAt")))
    items = assign_ids(items, last_item, ["MedicalRecordId"])
    total = items.count()
    batch = spark.range(1).select(
        F.lit(batch_id).cast("long").alias("Id"), F.lit(int(src)).cast("int").alias("FromKeyVersion"),
        F.lit(int(target)).cast("int").alias("ToKeyVersion"), F.lit(total).cast("int").alias("TotalItems"),
        F.lit(0).alias("ProcessedItems"), F.lit("pending").alias("Status"), ts_lit(as_of).alias("CreatedAt"),
        F.lit(None).cast("timestamp").alias("StartedAt"), F.lit(None).cast("timestamp").alias("CompletedAt"),
        F.lit(None).cast("string").alias("Error"))
    return batch, items



def reencryption_progress(items: DataFrame, batches: DataFrame, results: DataFrame, as_of: str | datetime = AS_OF
                          ) -> tuple[DataFrame, DataFrame]:
    """Apply item outcomes (seq, ItemId, success, error) to items and batches.

    Each outcome marks its item done or error, adds an attempt, and sets
    LastError (cleared on success) and ProcessedAt.  Each touched batch gets
    ProcessedItems = done + error and becomes completed once none is
    pending; the first CompletedAt stays.  Returns (items, batches).
    """
    now = ts_lit(as_of)
    fold = results.groupBy(F.col("ItemId")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct(F.col("success").alias("ok"), F.col("error").alias("err")), F.col("seq")).alias("_last"))
    j = items.join(fold, items["Id"] == fold["ItemId"], "left")
    hit = F.col("_n").isNotNull()
    new_items = (
        j.withColumn("Status", F.when(hit, F.when(F.col("_last.ok"), F.lit("done")).otherwise(F.lit("error")))
                     .otherwise(F.col("Status")))
        .withColumn("Attempts", F.when(hit, F.col("Attempts") + F.col("_n").cast("int")).otherwise(F.col("Attempts")))
        .withColumn("LastError", F.when(hit, F.when(F.col("_last.ok"), F.lit(None).cast("string"))
                                        .otherwise(F.col("_last.err"))).otherwise(F.col("LastError")))
        .withColumn("ProcessedAt", F.when(hit, now).otherwise(F.col("ProcessedAt")))
        .withColumn("_touched", hit)
    )
    per_batch = new_items.groupBy("BatchId").agg(
        F.count_if(F.col("Status").isin("done", "error")).alias("_processed"),
        F.count_if(F.col("Status") == "pending").alias("_pending"),
        F.max(F.col("_touched").cast("int")).alias("_hit"))
    b = batches.join(per_batch, batches["Id"] == per_batch["BatchId"], "left")
    touched = F.coalesce(F.col("_hit"), F.lit(0)) == 1
    done = touched & (F.col("_pending") == 0)
    new_batches = (
        b.withColumn("ProcessedItems", F.when(touched, F.col("_processed").cast("int")).otherwise(F.col("ProcessedItems")))
        .withColumn("CompletedAt", F.when(done, F.coalesce(F.col("CompletedAt"), now)).otherwise(F.col("CompletedAt")))
        .withColumn("Status", F.when(done, F.lit("completed")).otherwise(F.col("Status")))
        .select(*batches.columns)
    )
    return new_items.select(*items.columns), new_batches


def mark_reencrypted(records: DataFrame, commands: DataFrame, as_of: str | datetime = AS_OF) -> DataFrame:
    """Records (live or not) listed in commands (Id, new_key_version) get the new
    KeyVersion, ReencryptedAt = UpdatedAt = as_of.  Content never changes."""
    now = ts_lit(as_of)
    order = F.col("seq") if "seq" in commands.columns else F.col("new_key_version")
    last = commands.groupBy(F.col("Id").alias("_id")).agg(F.max_by("new_key_version", order).alias("_v"))
    j = records.join(last, records["Id"] == last["_id"], "left")
    hit = F.col("_id").isNotNull()
    return (j.withColumn("KeyVersion", F.when(hit, F.col("_v").cast("int")).otherwise(F.col("KeyVersion")))
            .withColumn("ReencryptedAt", F.when(hit, now).otherwise(F.col("ReencryptedAt")))
            .withColumn("UpdatedAt", F.when(hit, now).otherwise(F.col("UpdatedAt")))
            .select(*records.columns))


def key_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A key table from (KeyVersion, KMSAlias, Status, CreatedAt, ActivatedAt, RetiredAt, CompromisedAt) rows."""
    return spark.createDataFrame(rows, KEY_SCHEMA)
