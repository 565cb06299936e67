"""Role-scoped extracts on invented patients and records."""

import datetime as dt
from decimal import Decimal as D

from carebeam.operators import privacy
from helpers import make, ts


def patients(spark):
    # Invented people for the test.
    return make(spark, "patients", [
        {"Id": 1, "FirstName": "Alice", "LastName": "Li", "DateOfBirth": dt.date(2000, 2, 29), "Email": "al@x.org",
         "Phone": "555-0142", "MedicalRecordNumber": "MRN12345"},
        {"Id": 2, "FirstName": "B", "LastName": "Stone", "DateOfBirth": dt.date(1990, 1, 1),
         "DeletedAt": ts("2024-01-01T00:00:00")},
    ])


def test_roles_on_patients(spark):
    p = patients(spark)
    assert privacy.visible_patients(p, "billing").count() == 2
    assert privacy.visible_patients(p, None).count() == 0
    assert [r["Id"] for r in privacy.visible_patients(p, "patient", 2).collect()] == [2]
    assert [r["Id"] for r in privacy.visible_patients(p, "Admin", 1).collect()] == [1]
    clear = privacy.patients_protected(p, "clinician", "2023-02-28").first()
    assert clear["FirstName"] == "Alice" and clear["AgeYears"] == 22
    masked = privacy.masked_patient_extract(p, "billing", None).first()
    assert masked["FirstName"] == "A***e" and masked["DateOfBirth"] is None and masked["Email"] == "al@x.org"
    other = privacy.masked_patient_extract(p, "", 1).first()
    assert (other["LastName"], other["MedicalRecordNumber"], other["Email"], other["Phone"]) == (
        "Li", "MR****45", "a*@x.org", "***-***-42")
    assert privacy.masked_patient_extract(p, "", 2).count() == 0


def test_records_invoices_claims(spark):
    recs = make(spark, "medical_records", [{"Id": 1, "PatientId": 1, "Sensitivity": 3},
                                           {"Id": 2, "PatientId": 1, "Sensitivity": 4},
                                           {"Id": 3, "PatientId": 1, "Sensitivity": None},
                                           {"Id": 4, "PatientId": 2, "Sensitivity": 0}])
    assert privacy.sensitivity_filter(recs, "admin").count() == 4
    assert privacy.sensitivity_filter(recs, "clinician").count() == 3
    assert privacy.sensitivity_filter(recs, None).count() == 1
    assert [r["Id"] for r in privacy.visible_medical_records(recs, "patient", 1).collect()] == [1]
    assert privacy.visible_medical_records(recs, "billing", 1).count() == 0
    inv = make(spark, "invoices", [{"Id": 1, "PatientId": 1, "Total": D("10"), "PaidAmount": D("15")},
                                   {"Id": 2, "PatientId": 2, "Total": D("10"), "DeletedAt": ts("2024-01-01T00:00:00")}])
    assert privacy.visible_invoices(inv, "clinician", 2).count() == 1
    summary = privacy.role_scoped_invoice_summary(inv, "patient", 1).first()
    assert summary["Outstanding"] == D("-5.00")
    cl = make(spark, "insurance_claims", [{"Id": 1}])
    lines = make(spark, "claim_line_items", [{"Id": 1, "ClaimId": 1}, {"Id": 2, "ClaimId": 99}])
    assert privacy.visible_claims(cl, lines, "clinician").count() == 3
    assert privacy.visible_claims(cl, lines, "patient").count() == 0


def test_authorize_changes(spark):
    f = make(spark, "change_feed", [
        {"seq": 1, "TableName": "patients", "Op": "UPDATE", "ActorRole": "clinician"},
        {"seq": 2, "TableName": "patients", "Op": "DELETE", "ActorRole": "clinician"},
        {"seq": 3, "TableName": "invoices", "Op": "INSERT", "ActorRole": None},
        {"seq": 4, "TableName": "work_items", "Op": "DELETE", "ActorRole": None},
        {"seq": 4, "TableName": "work_items", "Op": "DELETE", "ActorRole": None},
        {"seq": 5, "TableName": "insurance_claims", "Op": "UPDATE", "ActorRole": "billing"}])
    got = {r["seq"]: (r["role"], r["allowed"]) for r in privacy.authorize_changes(f).collect()}
    assert got == {1: ("clinician", True), 2: ("clinician", False), 3: ("", False), 4: ("", True),
                   5: ("billing", True)}
