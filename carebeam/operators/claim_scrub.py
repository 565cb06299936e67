"""Problems for which a payer would refuse a claim, found before it is sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.timeutil import utc_date
from carebeam.operators.views import live
from carebeam.sources.tables import read_table


def claim_scrub(claims: DataFrame, appointments: DataFrame, policies: DataFrame, lines: DataFrame) -> DataFrame:
    """(ClaimId, Problem), each problem once per claim.

    Soft-deleted visits and policies count as missing, and what depends on a
    missing one is not checked.  Claims meet one row each of visits, policies,
    lines and repeated pairs, so no join multiplies them.
    """
    pair = ["AppointmentId", "PolicyId"]
    visits = live(appointments).select(F.col("Id").alias("AppointmentId"), F.struct(
        "PatientId", "Status", utc_date(F.col("ScheduledAt")).alias("day")).alias("visit"))
    covers = live(policies).select(F.col("Id").alias("PolicyId"), F.struct("PatientId", "EffectiveDate", "ExpiryDate").alias("policy"))
    coded = lines.groupBy(F.col("ClaimId").alias("Id")).agg(F.max(F.col("CodeId").isNull() & F.col("Code").isNull()).alias("uncoded"))
    repeated = (claims.dropna(subset=pair).groupBy(*pair).agg(F.min("Id").alias("first"), F.max("Id").alias("last"))
                .where("first < last").select(*pair, F.lit(True).alias("repeated")))
    joined = (claims.select("Id", *pair).join(visits, "AppointmentId", "left").join(covers, "PolicyId", "left")
              .join(coded, "Id", "left").join(repeated, pair, "left"))
    day = F.col("visit.day")
    problems = {
        "no_visit": F.col("visit").isNull(),
        "no_policy": F.col("policy").isNull(),
        "visit_not_completed": F.col("visit.Status") != "completed",
        "other_patient": F.col("visit.PatientId") != F.col("policy.PatientId"),
        "not_in_force": (day < F.col("policy.EffectiveDate")) | (day > F.col("policy.ExpiryDate")),
        "no_lines": F.col("uncoded").isNull(),
        "uncoded_line": F.col("uncoded"),
        "duplicate": F.col("repeated"),
    }
    found = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in problems.items()]))
    return joined.select(F.col("Id").alias("ClaimId"), F.explode(found).alias("Problem")).distinct()


def claim_scrub_job(spark: SparkSession, base: str) -> DataFrame:
    return claim_scrub(*[read_table(spark, base, t) for t in
                         ("insurance_claims", "appointments", "patient_insurance_policies", "claim_line_items")])


# The same problems stated in SQL (DuckDB dialect), one rule after another, used to test the job.
CLAIM_SCRUB_SQL = """
WITH v AS (SELECT *, (ScheduledAt AT TIME ZONE 'UTC')::DATE AS day FROM appointments WHERE DeletedAt IS NULL),
p AS (SELECT * FROM patient_insurance_policies WHERE DeletedAt IS NULL),
b AS (SELECT c.Id, v.PatientId AS visitor, p.PatientId AS holder, day, EffectiveDate, ExpiryDate
      FROM insurance_claims c JOIN v ON v.Id = AppointmentId JOIN p ON p.Id = PolicyId)
SELECT Id AS ClaimId, 'no_visit' AS Problem FROM insurance_claims c WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.Id = c.AppointmentId)
UNION SELECT Id, 'no_policy' FROM insurance_claims c WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.Id = c.PolicyId)
UNION SELECT c.Id, 'visit_not_completed' FROM insurance_claims c JOIN v ON v.Id = AppointmentId WHERE v.Status <> 'completed'
UNION SELECT Id, 'other_patient' FROM b WHERE visitor <> holder
UNION SELECT Id, 'not_in_force' FROM b WHERE day < EffectiveDate OR day > ExpiryDate
UNION SELECT Id, 'no_lines' FROM insurance_claims c WHERE NOT EXISTS (SELECT 1 FROM claim_line_items l WHERE l.ClaimId = c.Id)
UNION SELECT c.Id, 'uncoded_line' FROM insurance_claims c JOIN claim_line_items l ON l.ClaimId = c.Id WHERE CodeId IS NULL AND Code IS NULL
UNION SELECT c.Id, 'duplicate' FROM insurance_claims c JOIN insurance_claims d USING (AppointmentId, PolicyId) WHERE c.Id <> d.Id
"""
