"""Role-scoped and masked extracts.

A context is a role and an optional patient id.  A null role reads as ''
and roles compare exactly.  The context is a literal, so Catalyst folds
the role branches away and each extract is one filter and one projection
with no shuffle.  These extracts shape what a role is shown; they are not
an access boundary for someone who can read the files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.masking import mask_email, mask_mrn, mask_name, mask_phone
from carebeam.functions.timeutil import date_lit
from carebeam.schemas import DELETE_ROLES, WRITE_ROLES
from carebeam.sources.tables import read_table

AS_OF_DATE = "2026-01-01"

# Highest record sensitivity each role may read; admin has no ceiling.
SENSITIVITY_CEILING = {"clinician": 9, "billing": 3, "patient": 3}
DEFAULT_CEILING = 1


def _role(role: str | None) -> str:
    return "" if role is None else role


def _none(df: DataFrame) -> DataFrame:
    return df.filter(F.lit(False))


def sensitivity_allowed(role: str | None):
    """Column predicate: the row's Sensitivity is within the role's ceiling."""
    r = _role(role)
    if r == "admin":
        return F.lit(True)
    ceiling = SENSITIVITY_CEILING.get(r, DEFAULT_CEILING)
    return F.coalesce(F.col("Sensitivity") <= ceiling, F.lit(False))


def sensitivity_filter(records: DataFrame, role: str | None) -> DataFrame:
    return records.filter(sensitivity_allowed(role))


def visible_patients(patients: DataFrame, role: str | None, patient_id: int | None = None) -> DataFrame:
    r = _role(role)
    if r in ("admin", "clinician", "billing"):
        return patients
    if patient_id is None:
        return _none(patients)
    return patients.filter(F.col("Id") == F.lit(patient_id))


def visible_medical_records(records: DataFrame, role: str | None, patient_id: int | None = None) -> DataFrame:
    r = _role(role)
    if r in ("admin", "clinician"):
        return records
    if r == "patient" and patient_id is not None:
        return records.filter((F.col("PatientId") == F.lit(patient_id)) & sensitivity_allowed(r))
    return _none(records)


def visible_invoices(invoices: DataFrame, role: str | None, patient_id: int | None = None) -> DataFrame:
    r = _role(role)
    if r in ("admin", "billing"):
        return invoices
    if patient_id is None:
        return _none(invoices)
    return invoices.filter(F.col("PatientId") == F.lit(patient_id))


def visible_claims(claims: DataFrame, lines: DataFrame, role: str | None) -> DataFrame:
    """(kind, Id, ClaimId) for every claim and claim line the role may read."""
    c = claims.select(F.lit("claim").alias("kind"), "Id", F.col("Id").alias("ClaimId"))
    l_ = lines.select(F.lit("line").alias("kind"), "Id", "ClaimId")
    out = c.unionByName(l_)
    if _role(role) in ("admin", "billing", "clinician"):
        return out
    return _none(out)


def protect_patient_columns(patients: DataFrame, role: str | None, as_of: str | date = AS_OF_DATE) -> DataFrame:
    """Patients with identifying columns masked unless the role may see them.

    Names and birth date are clear for admin and clinician; record number,
    email and phone also for billing.  AgeYears (completed years at as_of)
    is given to every role in place of the birth date.
    """
    r = _role(role)
    clinical = r in ("admin", "clinician")
    contact = r in ("admin", "clinician", "billing")
    age = F.timestamp_diff("YEAR", F.col("DateOfBirth"), date_lit(as_of)).cast("int")
    return patients.select(
        "Id",
        (F.col("FirstName") if clinical else mask_name(F.col("FirstName"))).alias("FirstName"),
        (F.col("LastName") if clinical else mask_name(F.col("LastName"))).alias("LastName"),
        (F.col("DateOfBirth") if clinical else F.lit(None).cast("date")).alias("DateOfBirth"),
        age.alias("AgeYears"),
        (F.col("MedicalRecordNumber") if contact else mask_mrn(F.col("MedicalRecordNumber"))).alias(
            "MedicalRecordNumber"),
        "Gender",
        (F.col("Email") if contact else mask_email(F.col("Email"))).alias("Email"),
        (F.col("Phone") if contact else mask_phone(F.col("Phone"))).alias("Phone"),
        "IsActive", "CreatedAt", "UpdatedAt",
    )


def patients_protected(patients: DataFrame, role: str | None, as_of: str | date = AS_OF_DATE) -> DataFrame:
    """All live patients, masked for the role."""
    return protect_patient_columns(patients.filter(F.col("DeletedAt").isNull()), role, as_of)


def masked_patient_extract(patients: DataFrame, role: str | None, patient_id: int | None = None,
                           as_of: str | date = AS_OF_DATE) -> DataFrame:
    """The live patient rows a context may see, masked for its role."""
    rows = visible_patients(patients.filter(F.col("DeletedAt").isNull()), role, patient_id)
    return protect_patient_columns(rows, role, as_of)


def role_scoped_invoice_summary(invoices: DataFrame, role: str | None, patient_id: int | None = None) -> DataFrame:
    """Invoice financial summary restricted to the invoices a context may see."""
    rows = visible_invoices(invoices.filter(F.col("DeletedAt").isNull()), role, patient_id)
    net = F.coalesce(F.col("Total"), F.lit(0)) + F.coalesce(F.col("AdjustmentsTotal"), F.lit(0))
    return rows.select(
        "Id", "PatientId", "Status", "Total", "AdjustmentsTotal", "PaidAmount", net.alias("NetTotal"),
        (net - F.coalesce(F.col("PaidAmount"), F.lit(0))).alias("Outstanding"),
    )


def authorize_changes(feed: DataFrame) -> DataFrame:
    """(seq, TableName, Op, role, allowed) per distinct change.

    Inserts and updates on row-secured tables need one of the table's write
    roles, deletes need admin; tables without row security allow all.
    """
    role = F.coalesce(F.col("ActorRole"), F.lit(""))
    allowed = F.lit(True)
    cond = None
    for table, roles in WRITE_ROLES.items():
        rule = (
            F.when(F.col("Op") == "DELETE", role.isin(DELETE_ROLES))
            .when(F.col("Op").isin("INSERT", "UPDATE"), role.isin(roles))
            .otherwise(F.lit(False))
        )
        cond = (F.when(F.col("TableName") == table, rule) if cond is None
                else cond.when(F.col("TableName") == table, rule))
    allowed = cond.otherwise(F.lit(True))
    return feed.dropDuplicates(["seq"]).select("seq", "TableName", "Op", role.alias("role"), allowed.alias("allowed"))


def split_authorized(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes split into (allowed, denied)."""
    marked = authorize_changes(feed)
    return marked.filter("allowed"), marked.filter(~F.col("allowed"))


# ---- jobs over a folder of landed tables (for billing, or clinicians' records, unless given) ---------------------------

def sensitivity_filter_job(spark: SparkSession, base: str, role: str | None = None) -> DataFrame:
    return sensitivity_filter(read_table(spark, base, "medical_records"), role).select("Id", "PatientId",
                                                                                       "Sensitivity")


def visible_patients_job(spark: SparkSession, base: str, role: str | None = "billing",
                         patient_id: int | None = None) -> DataFrame:
    return visible_patients(read_table(spark, base, "patients"), role, patient_id).select("Id", "FirstName",
                                                                                         "LastName")


def visible_medical_records_job(spark: SparkSession, base: str, role: str | None = "clinician",
                                patient_id: int | None = None) -> DataFrame:
    return visible_medical_records(read_table(spark, base, "medical_records"), role, patient_id).select(
        "Id", "PatientId", "Sensitivity", "RecordType")


def visible_invoices_job(spark: SparkSession, base: str, role: str | None = "billing",
                         patient_id: int | None = None) -> DataFrame:
    return visible_invoices(read_table(spark, base, "invoices"), role, patient_id).select("Id", "PatientId", "Total")


def visible_claims_job(spark: SparkSession, base: str, role: str | None = "billing") -> DataFrame:
    return visible_claims(read_table(spark, base, "insurance_claims"), read_table(spark, base, "claim_line_items"),
                          role)


def patients_protected_job(spark: SparkSession, base: str, role: str | None = None) -> DataFrame:
    return patients_protected(read_table(spark, base, "patients"), role)


def masked_patient_extract_job(spark: SparkSession, base: str, role: str | None = "billing",
                               patient_id: int | None = None) -> DataFrame:
    return masked_patient_extract(read_table(spark, base, "patients"), role, patient_id)


def role_scoped_invoice_summary_job(spark: SparkSession, base: str, role: str | None = "billing",
                                    patient_id: int | None = None) -> DataFrame:
    return role_scoped_invoice_summary(read_table(spark, base, "invoices"), role, patient_id)


def authorize_changes_job(spark: SparkSession, base: str) -> DataFrame:
    return authorize_changes(read_table(spark, base, "change_feed"))


def mask_names_job(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, "patients")
    return p.select("Id", mask_name(F.col("FirstName")).alias("FirstName"),
                    mask_name(F.col("LastName")).alias("LastName"))


def mask_emails_job(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "patients").select("Id", mask_email(F.col("Email")).alias("Email"))


def mask_phones_job(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "patients").select("Id", mask_phone(F.col("Phone")).alias("Phone"))


def mask_record_numbers_job(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, "patients")
    return p.select("Id", mask_mrn(F.col("MedicalRecordNumber")).alias("MedicalRecordNumber"))


# ---- masks and extracts stated in SQL (DuckDB dialect), used to test the jobs ------------------
# The visible_ and role-scoped ones state the jobs' default roles, the others an unset role.

MASK_NAME_SQL = """CASE WHEN {c} IS NULL THEN NULL WHEN length({c}) <= 1 THEN {c} || '.'
  ELSE left({c}, 1) || repeat('*', length({c}) - 2) || right({c}, 1) END"""


def _mask_name_sql(c: str) -> str:
    return MASK_NAME_SQL.format(c=c)


def _mask_email_sql(c: str) -> str:
    local = f"split_part({c}, '@', 1)"
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN position('@' IN {c}) = 0 THEN {_mask_name_sql(c)} "
            f"ELSE (CASE WHEN length({local}) <= 2 THEN left({local}, 1) || '*' ELSE {_mask_name_sql(local)} END)"
            f" || substr({c}, position('@' IN {c})) END")


def _mask_phone_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE '***-***-' || right(regexp_replace({c}, '[^0-9]', '', 'g'), 2) END"


def _mask_mrn_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL "
            f"ELSE left({c}, 2) || repeat('*', greatest(length({c}) - 4, 0)) || right({c}, 2) END")


MASK_NAMES_SQL = (f"SELECT Id, {_mask_name_sql('FirstName')} AS FirstName, {_mask_name_sql('LastName')} AS LastName "
                  "FROM patients")
MASK_EMAILS_SQL = f"SELECT Id, {_mask_email_sql('Email')} AS Email FROM patients"
MASK_PHONES_SQL = f"SELECT Id, {_mask_phone_sql('Phone')} AS Phone FROM patients"
MASK_RECORD_NUMBERS_SQL = f"SELECT Id, {_mask_mrn_sql('MedicalRecordNumber')} AS MedicalRecordNumber FROM patients"

PATIENTS_PROTECTED_SQL = f"""
SELECT Id, {_mask_name_sql('FirstName')} AS FirstName, {_mask_name_sql('LastName')} AS LastName,
       CAST(NULL AS DATE) AS DateOfBirth, CAST(date_sub('year', DateOfBirth, DATE '2026-01-01') AS INTEGER) AS AgeYears,
       {_mask_mrn_sql('MedicalRecordNumber')} AS MedicalRecordNumber, Gender, {_mask_email_sql('Email')} AS Email,
       {_mask_phone_sql('Phone')} AS Phone, IsActive, CreatedAt, UpdatedAt
FROM patients WHERE DeletedAt IS NULL
"""

SENSITIVITY_FILTER_SQL = "SELECT Id, PatientId, Sensitivity FROM medical_records WHERE Sensitivity <= 1"

AUTHORIZE_CHANGES_SQL = """
SELECT DISTINCT seq, TableName, Op, coalesce(ActorRole, '') AS role,
  CASE WHEN TableName IN ('patients', 'medical_records') THEN
         CASE WHEN Op = 'DELETE' THEN coalesce(ActorRole, '') = 'admin'
              WHEN Op IN ('INSERT', 'UPDATE') THEN coalesce(ActorRole, '') IN ('admin', 'clinician') ELSE false END
       WHEN TableName IN ('invoices', 'insurance_claims', 'claim_line_items') THEN
         CASE WHEN Op = 'DELETE' THEN coalesce(ActorRole, '') = 'admin'
              WHEN Op IN ('INSERT', 'UPDATE') THEN coalesce(ActorRole, '') IN ('admin', 'billing') ELSE false END
       ELSE true END AS allowed
FROM change_feed
"""

VISIBLE_PATIENTS_SQL = "SELECT Id, FirstName, LastName FROM patients"
VISIBLE_INVOICES_SQL = "SELECT Id, PatientId, Total FROM invoices"
VISIBLE_MEDICAL_RECORDS_SQL = "SELECT Id, PatientId, Sensitivity, RecordType FROM medical_records"
VISIBLE_CLAIMS_SQL = """
SELECT 'claim' AS kind, Id, Id AS ClaimId FROM insurance_claims
UNION ALL SELECT 'line' AS kind, Id, ClaimId FROM claim_line_items
"""
MASKED_PATIENT_EXTRACT_SQL = f"""
SELECT Id, {_mask_name_sql('FirstName')} AS FirstName, {_mask_name_sql('LastName')} AS LastName,
       CAST(NULL AS DATE) AS DateOfBirth, CAST(date_sub('year', DateOfBirth, DATE '2026-01-01') AS INTEGER) AS AgeYears,
       MedicalRecordNumber, Gender, Email, Phone, IsActive, CreatedAt, UpdatedAt
FROM patients WHERE DeletedAt IS NULL
"""
ROLE_SCOPED_INVOICE_SUMMARY_SQL = """
SELECT Id, PatientId, Status, Total, AdjustmentsTotal, PaidAmount,
       coalesce(Total, 0) + coalesce(AdjustmentsTotal, 0) AS NetTotal,
       coalesce(Total, 0) + coalesce(AdjustmentsTotal, 0) - coalesce(PaidAmount, 0) AS Outstanding
FROM invoices WHERE DeletedAt IS NULL
"""
