"""Claim denials and the denial-reason summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType, StringType, StructField, StructType

from carebeam.functions.numeric import percent_2dp
from carebeam.sources.tables import read_table

# The seeded claim denial reasons: Code, Category, Severity, Description.
DENIAL_REASONS = [
    ("CO-16", "eligibility", 3, "Claim/service lacks information or has submission/billing error"),
    ("PR-1", "patient_responsibility", 2, "Deductible amount"),
    ("CO-97", "contractual", 3, "Procedure not paid separately"),
    ("CO-109", "coding", 4, "Claim not covered by this payer/contractor"),
]

REASON_SCHEMA = StructType([
    StructField("Code", StringType()), StructField("Category", StringType()),
    StructField("Severity", ShortType()), StructField("Description", StringType()),
])


def denial_reasons(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DENIAL_REASONS, REASON_SCHEMA)


def claim_denials_summary(claims: DataFrame, reasons: DataFrame) -> DataFrame:
    """Per reason: claims carrying its code, how many are denied, and the
    denial percent; unused reasons show 0, 0 and null."""
    per_code = claims.filter(F.col("DenialReasonCode").isNotNull()).groupBy(
        F.col("DenialReasonCode").alias("Code")).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("Status") == "denied").alias("denied_count"))
    j = reasons.join(per_code, "Code", "left")
    total = F.coalesce(F.col("total_claims"), F.lit(0).cast("long"))
    denied = F.coalesce(F.col("denied_count"), F.lit(0).cast("long"))
    return j.select("Code", "Category", "Severity", "Description", denied.alias("denied_count"),
                    total.alias("total_claims"), percent_2dp(denied, total).alias("denial_rate_percent"))


def record_denials(claims: DataFrame, commands: DataFrame, known_codes: list[str]):
    """Apply denial commands (seq, ClaimId, code, free_text, user_id, changed_at).

    Returns (changed claims with OldStatus, status-history rows, audit rows,
    rejected commands).  Any status may be denied; the code is overwritten
    and the free text replaced only when given.  Unknown codes and unknown
    claims are rejected with no effect.
    """
    ids = claims.select(F.col("Id").alias("ClaimId"))
    cmd = commands.join(ids.withColumn("_known_claim", F.lit(True)), "ClaimId", "left")
    ok = F.coalesce(F.col("code").isin(known_codes), F.lit(False)) & F.col("_known_claim").isNotNull()
    rejected = cmd.filter(~ok).select(
        "seq", "ClaimId", "code",
        F.when(~F.col("code").isin(known_codes) | F.col("code").isNull(), F.lit("unknown reason code"))
        .otherwise(F.lit("unknown claim")).alias("reason"))
    good = cmd.filter(ok).drop("_known_claim")
    fold = good.groupBy("ClaimId").agg(
        F.max_by(F.col("code"), F.col("seq")).alias("_code"),
        F.max_by(F.col("free_text"), F.when(F.col("free_text").isNotNull(), F.col("seq"))).alias("_text"),
        F.min("seq").alias("_first_seq"),
    )
    j = claims.join(fold, claims["Id"] == fold["ClaimId"], "inner")
    changed = j.select(
        "Id", F.lit("denied").alias("Status"), F.col("_code").alias("DenialReasonCode"),
        F.coalesce(F.col("_text"), F.col("DenialReason")).alias("DenialReason"), F.col("Status").alias("OldStatus"),
        "_first_seq",
    )
    first_cmd = good.select(F.col("seq").alias("_first_seq"), "user_id", "changed_at")
    history = changed.filter(~F.col("OldStatus").eqNullSafe(F.lit("denied"))).join(first_cmd, "_first_seq").select(
        F.col("_first_seq").alias("seq"), F.col("Id").alias("ClaimId"), "OldStatus",
        F.lit("denied").alias("NewStatus"), F.col("user_id").alias("ChangedBy"), F.col("changed_at").alias("ChangedAt"))
    audit = good.select(
        "seq", F.lit("insurance_claim").alias("EntityType"), F.col("ClaimId").alias("EntityId"),
        F.lit("denial").alias("Action"), F.col("user_id").alias("UserId"), F.col("changed_at").alias("Timestamp"),
        F.lit("success").alias("Outcome"),
        F.to_json(F.struct(F.col("code").alias("reason_code"), F.col("free_text").alias("free_text")),
                  {"ignoreNullFields": "false"}).alias("Metadata"))
    return changed.drop("_first_seq"), history, audit, rejected


def apply_denials(claims: DataFrame, changed: DataFrame) -> DataFrame:
    """A new claim snapshot with denied claims updated."""
    c = changed.select(F.col("Id").alias("_id"), F.col("DenialReasonCode").alias("_code"),
                       F.col("DenialReason").alias("_text"))
    j = claims.join(c, claims["Id"] == c["_id"], "left")
    hit = F.col("_id").isNotNull()
    return (j.withColumn("Status", F.when(hit, F.lit("denied")).otherwise(F.col("Status")))
            .withColumn("DenialReasonCode", F.when(hit, F.col("_code")).otherwise(F.col("DenialReasonCode")))
            .withColumn("DenialReason", F.when(hit, F.col("_text")).otherwise(F.col("DenialReason")))
            .select(*claims.columns))


def claim_denials_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return claim_denials_summary(read_table(spark, base, "insurance_claims"), F.broadcast(denial_reasons(spark)))


# The summary stated in SQL (DuckDB dialect), used to test the job.
CLAIM_DENIALS_SUMMARY_SQL = """
WITH r(Code, Category, Severity, Description) AS (VALUES
  ('CO-16', 'eligibility', 3, 'Claim/service lacks information or has submission/billing error'),
  ('PR-1', 'patient_responsibility', 2, 'Deductible amount'),
  ('CO-97', 'contractual', 3, 'Procedure not paid separately'),
  ('CO-109', 'coding', 4, 'Claim not covered by this payer/contractor')),
c AS (SELECT DenialReasonCode AS Code, count(*) AS total, count(*) FILTER (WHERE Status = 'denied') AS denied
      FROM insurance_claims WHERE DenialReasonCode IS NOT NULL GROUP BY 1)
SELECT r.Code, r.Category, CAST(r.Severity AS SMALLINT) AS Severity, r.Description,
       coalesce(c.denied, 0) AS denied_count, coalesce(c.total, 0) AS total_claims,
       CASE WHEN coalesce(c.total, 0) > 0 THEN CAST(((20000 * c.denied + c.total) // (2 * c.total)) / 100.0
            AS DECIMAL(10,2)) END AS denial_rate_percent
FROM r LEFT JOIN c ON c.Code = r.Code
"""
