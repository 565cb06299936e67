"""Named row sets: live rows, bookable slots, open queues and working sets."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.timeutil import date_lit, ts_lit
from carebeam.schemas import ENUMS
from carebeam.sources.tables import read_table

AS_OF = "2026-01-01T00:00:00Z"


def live(df: DataFrame) -> DataFrame:
    """Rows not soft-deleted.  Activity flags are not consulted."""
    return df.filter(F.col("DeletedAt").isNull())


def active_patients(patients: DataFrame) -> DataFrame:
    return live(patients)


def active_providers(providers: DataFrame) -> DataFrame:
    return live(providers)


def available_time_slots(slots: DataFrame, as_of: str | datetime = AS_OF) -> DataFrame:
    """Live slots with status 'available' starting at or after as_of."""
    return live(slots).filter((F.col("Status") == "available") & (F.col("StartTime") >= ts_lit(as_of)))


def open_duplicates(candidates: DataFrame) -> DataFrame:
    """Duplicate-patient pairs still awaiting a decision."""
    return candidates.filter(F.col("Status").isin("new", "reviewed"))


def upcoming_appointments(appointments: DataFrame, as_of: str | datetime = AS_OF) -> DataFrame:
    """Live scheduled or in-progress appointments at or after as_of, earliest first."""
    return (
        live(appointments)
        .filter(F.col("Status").isin("scheduled", "in_progress") & (F.col("ScheduledAt") >= ts_lit(as_of)))
        .orderBy(F.col("ScheduledAt").asc_nulls_last())
    )


def priority_rank(col: str = "Priority"):
    """Position of a priority in its declared order (low=1 ... urgent=4); 0 if unknown."""
    labels = F.array(*[F.lit(x) for x in ENUMS["work_item_priority"]])
    return F.array_position(labels, F.col(col))


def open_work_items(items: DataFrame, as_of: str | datetime = AS_OF) -> DataFrame:
    """Open, in-progress and blocked items: soonest breach first, then most urgent."""
    return (
        items.filter(F.col("Status").isin("open", "in_progress", "blocked"))
        .orderBy(F.coalesce(F.col("BreachAt"), ts_lit(as_of)).asc(), priority_rank().desc())
    )


def working_sets(appointments: DataFrame, records: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Named (set_name, Id) memberships of the filtered subsets kept indexed."""
    return _memberships({
        "open_appointments": appointments.filter(F.col("Status").isin("scheduled", "in_progress")),
        "keyed_records": records.filter(F.col("KeyVersion").isNotNull()),
        "coded_lines": claim_lines.filter(F.col("CodeId").isNotNull()),
    })


def _memberships(sets: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("set_name"), "Id") for name, rows in sets.items()])


def daily_work_sets(outbox: DataFrame, audit: DataFrame, addresses: DataFrame, policies: DataFrame, providers: DataFrame,
                    as_of: str | date = AS_OF) -> DataFrame:
    """(set_name, Id) of the rows that daily work starts from; soft-deleted ones are among them."""
    return _memberships({
        "pending_events": outbox.filter(F.col("Status") == "pending"),
        "failed_actions": audit.filter(F.col("Outcome") != "success"),
        "primary_addresses": addresses.filter("IsPrimary"),
        "current_policies": policies.filter(F.col("ExpiryDate").isNull() | (F.col("ExpiryDate") >= date_lit(as_of))),
        "active_providers": providers.filter("IsActive"),
    })


# ---- jobs over a folder of landed tables -------------------------------------------------------

def active_patients_job(spark: SparkSession, base: str) -> DataFrame:
    return active_patients(read_table(spark, base, "patients")).select("Id", "FirstName", "LastName", "IsActive",
                                                                     "DeletedAt")


def available_time_slots_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return available_time_slots(read_table(spark, base, "provider_time_slots"), as_of).select(
        "Id", "ProviderId", "StartTime", "EndTime", "Status")


def upcoming_appointments_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return upcoming_appointments(read_table(spark, base, "appointments"), as_of).select(
        "Id", "PatientId", "ProviderId", "Status", "ScheduledAt")


def open_work_items_job(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return open_work_items(read_table(spark, base, "work_items"), as_of).select("Id", "Status", "Priority", "BreachAt")


def working_sets_job(spark: SparkSession, base: str) -> DataFrame:
    return working_sets(read_table(spark, base, "appointments"), read_table(spark, base, "medical_records"),
                        read_table(spark, base, "claim_line_items"))


# ---- the same row sets stated in SQL (DuckDB dialect), used to test the jobs -------------------

ACTIVE_PATIENTS_SQL = "SELECT * FROM patients WHERE DeletedAt IS NULL"

AVAILABLE_TIME_SLOTS_SQL = """
SELECT * FROM provider_time_slots
WHERE DeletedAt IS NULL AND Status = 'available' AND StartTime >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

UPCOMING_APPOINTMENTS_SQL = """
SELECT * FROM appointments
WHERE DeletedAt IS NULL AND Status IN ('scheduled', 'in_progress')
  AND ScheduledAt >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
ORDER BY ScheduledAt
"""

OPEN_WORK_ITEMS_SQL = """
SELECT * FROM work_items WHERE Status IN ('open', 'in_progress', 'blocked')
ORDER BY coalesce(BreachAt, TIMESTAMPTZ '2026-01-01 00:00:00+00'),
         list_position(['low', 'normal', 'high', 'urgent'], Priority) DESC
"""

WORKING_SETS_SQL = """
SELECT 'open_appointments' AS set_name, Id FROM appointments WHERE Status IN ('scheduled', 'in_progress')
UNION ALL SELECT 'keyed_records', Id FROM medical_records WHERE KeyVersion IS NOT NULL
UNION ALL SELECT 'coded_lines', Id FROM claim_line_items WHERE CodeId IS NOT NULL
"""


def expired_licences(providers: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Providers, deleted ones too, whose licence expired before as_of; breaks_rule marks those still active."""
    return providers.filter(F.col("LicenseExpiry") < F.lit(as_of).cast("date")).select(
        "Id", "LicenseExpiry", "IsActive", F.coalesce("IsActive", F.lit(False)).alias("breaks_rule"))


def provider_license_checks_job(spark: SparkSession, base: str) -> DataFrame:
    return expired_licences(read_table(spark, base, "providers"))


def given_consents(consents: DataFrame) -> DataFrame:
    """Consents given and not revoked; an expired one stays."""
    return consents.filter(F.col("ConsentGiven") & F.col("RevokedAt").isNull())


def consent_working_set_job(spark: SparkSession, base: str) -> DataFrame:
    return given_consents(read_table(spark, base, "consent_records")).select(
        "Id", "PatientId", "ConsentType", "ConsentDate", "ExpiryDate")


PROVIDER_LICENSE_CHECKS_SQL = """
SELECT Id, LicenseExpiry, IsActive, coalesce(IsActive, false) AS breaks_rule
FROM providers WHERE LicenseExpiry < DATE '2026-01-01'
"""
CONSENT_WORKING_SET_SQL = """
SELECT Id, PatientId, ConsentType, ConsentDate, ExpiryDate FROM consent_records WHERE ConsentGiven AND RevokedAt IS NULL
"""
