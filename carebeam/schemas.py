"""Declared layout of the healthcare-operations tables.

One module holds what the loaders, the quality checks and the delete
propagation all read: column types, enum label lists, required columns,
defaults, primary and unique keys, and foreign-key edges.  Keeping it
declarative means a new rule is a new row here, not new code.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
QUANTITY = DecimalType(10, 2)

# Enum label lists in their declared (sort) order.
ENUMS: dict[str, list[str]] = {
    "appointment_status": ["scheduled", "in_progress", "completed", "cancelled"],
    "provider_verification_status": ["pending", "submitted", "verified", "rejected", "expired"],
    "medical_record_type": ["consultation", "lab_result", "prescription", "imaging", "note"],
    "audit_outcome": ["success", "failure", "partial"],
    "outbox_status": ["pending", "processing", "published", "failed"],
    "invoice_status": ["draft", "issued", "paid", "void", "refunded", "partial"],
    "payment_method_type": ["card", "ach", "insurance", "other"],
    "claim_status": ["pending", "submitted", "accepted", "rejected", "denied", "paid", "partial"],
    "notification_channel": ["email", "sms", "push"],
    "notification_status": ["pending", "scheduled", "sending", "sent", "failed", "cancelled"],
    "timeslot_status": ["available", "booked", "blocked", "held"],
    "payment_tx_type": ["charge", "refund", "adjustment"],
    "payment_tx_status": ["initiated", "authorized", "captured", "settled", "failed", "refunded", "voided"],
    "key_status": ["pending", "active", "retiring", "retired", "compromised"],
    "data_classification": ["public", "internal", "pii", "phi", "secret"],
    "inbound_event_status": ["received", "validated", "processed", "failed", "ignored"],
    "reencrypt_batch_status": ["pending", "in_progress", "completed", "failed"],
    "reencrypt_item_status": ["pending", "processing", "done", "error"],
    "invoice_adjustment_type": ["writeoff", "discount", "manual_correction", "refund_allocation", "claim_adjustment"],
    "duplicate_candidate_status": ["new", "reviewed", "merged", "dismissed"],
    "work_item_status": ["open", "in_progress", "blocked", "completed", "cancelled", "expired"],
    "work_item_priority": ["low", "normal", "high", "urgent"],
}


def _stamps() -> list[StructField]:
    return [StructField("CreatedAt", TimestampType()), StructField("UpdatedAt", TimestampType())]


def _deleted() -> list[StructField]:
    return [StructField("DeletedAt", TimestampType()), StructField("DeletedBy", StringType())]


def _s(*fields: tuple[str, object]) -> list[StructField]:
    return [StructField(n, t) for n, t in fields]


L, S, TS, B, I = LongType(), StringType(), TimestampType(), BooleanType(), IntegerType()

TABLES: dict[str, StructType] = {
    "patients": StructType(
        _s(("Id", L), ("ExternalId", S), ("FirstName", S), ("LastName", S), ("DateOfBirth", DateType()),
           ("Gender", S), ("Email", S), ("Phone", S), ("MedicalRecordNumber", S), ("IsActive", B),
           ("ComplianceFlags", S)) + _stamps() + _deleted()),
    "appointments": StructType(
        _s(("Id", L), ("PatientId", L), ("ProviderId", L), ("ServiceTypeId", L), ("Status", S),
           ("ScheduledAt", TS), ("StartedAt", TS), ("CompletedAt", TS), ("Location", S), ("Notes", S),
           ("FacilityId", L), ("ProviderTimeSlotId", L)) + _stamps() + _deleted()),
    "provider_time_slots": StructType(
        _s(("Id", L), ("ProviderId", L), ("ServiceTypeId", L), ("FacilityId", L), ("StartTime", TS),
           ("EndTime", TS), ("Status", S), ("AppointmentId", L)) + _stamps() + _deleted()),
    "invoices": StructType(
        _s(("Id", L), ("PatientId", L), ("AppointmentId", L), ("Status", S), ("Currency", S),
           ("SubTotal", MONEY), ("Tax", MONEY), ("Total", MONEY), ("PaidAmount", MONEY),
           ("DueDate", DateType()), ("IssuedAt", TS), ("PaidAt", TS), ("Metadata", S),
           ("AdjustmentsTotal", MONEY)) + _stamps() + _deleted()),
    "payment_transactions": StructType(
        _s(("Id", L), ("InvoiceId", L), ("PaymentMethodId", L), ("Type", S), ("Status", S),
           ("Amount", MONEY), ("Currency", S), ("ProcessorRef", S), ("ProcessorMeta", S),
           ("OccurredAt", TS), ("SettledAt", TS)) + _stamps()),
    "invoice_adjustments": StructType(
        _s(("Id", L), ("InvoiceId", L), ("Type", S), ("Amount", MONEY), ("Reason", S), ("Metadata", S),
           ("CreatedBy", S)) + _stamps()),
    "insurance_claims": StructType(
        _s(("Id", L), ("AppointmentId", L), ("PolicyId", L), ("ClaimNumber", S), ("Status", S),
           ("SubmittedAt", TS), ("ResponseAt", TS), ("ApprovedAmount", MONEY), ("DenialReason", S),
           ("Metadata", S), ("BilledAmount", MONEY), ("PaidAmount", MONEY), ("DenialReasonCode", S))
        + _stamps()),
    "claim_line_items": StructType(
        _s(("Id", L), ("ClaimId", L), ("CodeId", L), ("CodeSystemId", L), ("Code", S), ("Description", S),
           ("Quantity", QUANTITY), ("UnitCharge", MONEY), ("ApprovedAmount", MONEY), ("DeniedAmount", MONEY),
           ("Status", S), ("Metadata", S)) + _stamps()),
    "work_items": StructType(
        _s(("Id", L), ("EntityType", S), ("EntityId", L), ("Type", S), ("Status", S), ("Priority", S),
           ("AssignedTo", S), ("SlaDefinitionId", I), ("SLASecondsTarget", I), ("DueAt", TS), ("BreachAt", TS),
           ("StartedAt", TS), ("CompletedAt", TS), ("CancelledAt", TS), ("BlockedAt", TS), ("Metadata", S))
        + _stamps()),
    "inbound_events": StructType(
        _s(("Id", L), ("SourceSystem", S), ("EventType", S), ("ExternalId", S), ("DedupKey", S), ("Status", S),
           ("Payload", S), ("ReceivedAt", TS), ("ProcessedAt", TS), ("Error", S), ("CorrelationId", S),
           ("Metadata", S)) + _stamps()),
    "medical_records": StructType(
        _s(("Id", L), ("PatientId", L), ("AppointmentId", L), ("ProviderId", L), ("RecordType", S),
           ("Content", S), ("IsEncrypted", B), ("ContentHash", S), ("KeyVersion", I),
           ("Sensitivity", ShortType()), ("ReencryptedAt", TS)) + _stamps() + _deleted()),
    "change_feed": StructType(
        _s(("seq", L), ("TableName", S), ("Op", S), ("EntityId", L), ("ChangedAt", TS), ("UserId", S),
           ("ActorRole", S), ("Before", S), ("After", S), ("IngestedAt", TS))),
}

# Columns that may never be null.
REQUIRED: dict[str, list[str]] = {
    "patients": ["Id", "FirstName", "LastName", "DateOfBirth"],
    "appointments": ["Id", "PatientId", "ServiceTypeId", "Status", "ScheduledAt"],
    "provider_time_slots": ["Id", "ProviderId", "StartTime", "EndTime", "Status"],
    "invoices": ["Id", "PatientId", "Status", "Currency"],
    "payment_transactions": ["Id", "Type", "Status", "Amount", "Currency"],
    "invoice_adjustments": ["Id", "InvoiceId", "Type", "Amount"],
    "insurance_claims": ["Id", "Status"],
    "claim_line_items": ["Id", "ClaimId"],
    "work_items": ["Id", "EntityType", "EntityId", "Type", "Status", "Priority"],
    "inbound_events": ["Id", "SourceSystem", "EventType", "Status", "Payload"],
    "medical_records": ["Id", "PatientId", "RecordType", "Content"],
}

# (table, column) -> enum name.
ENUM_COLUMNS: dict[tuple[str, str], str] = {
    ("appointments", "Status"): "appointment_status",
    ("provider_time_slots", "Status"): "timeslot_status",
    ("invoices", "Status"): "invoice_status",
    ("payment_transactions", "Type"): "payment_tx_type",
    ("payment_transactions", "Status"): "payment_tx_status",
    ("invoice_adjustments", "Type"): "invoice_adjustment_type",
    ("insurance_claims", "Status"): "claim_status",
    ("claim_line_items", "Status"): "claim_status",
    ("work_items", "Status"): "work_item_status",
    ("work_items", "Priority"): "work_item_priority",
    ("inbound_events", "Status"): "inbound_event_status",
    ("medical_records", "RecordType"): "medical_record_type",
}

# Column defaults; "now" means the job's as_of time.
DEFAULTS: dict[str, dict[str, object]] = {
    "patients": {"IsActive": True, "CreatedAt": "now", "UpdatedAt": "now"},
    "appointments": {"Status": "scheduled", "CreatedAt": "now", "UpdatedAt": "now"},
    "provider_time_slots": {"Status": "available", "CreatedAt": "now", "UpdatedAt": "now"},
    "invoices": {"Status": "draft", "Currency": "USD", "SubTotal": 0, "Tax": 0, "Total": 0, "PaidAmount": 0,
                 "AdjustmentsTotal": 0, "CreatedAt": "now", "UpdatedAt": "now"},
    "payment_transactions": {"Status": "initiated", "Currency": "USD", "OccurredAt": "now",
                             "CreatedAt": "now", "UpdatedAt": "now"},
    "invoice_adjustments": {"CreatedAt": "now", "UpdatedAt": "now"},
    "insurance_claims": {"Status": "pending", "CreatedAt": "now", "UpdatedAt": "now"},
    "claim_line_items": {"Quantity": 1, "UnitCharge": 0, "Status": "pending", "CreatedAt": "now",
                         "UpdatedAt": "now"},
    "work_items": {"Status": "open", "Priority": "normal", "CreatedAt": "now", "UpdatedAt": "now"},
    "inbound_events": {"Status": "received", "ReceivedAt": "now", "CreatedAt": "now", "UpdatedAt": "now"},
    "medical_records": {"RecordType": "note", "IsEncrypted": True, "Sensitivity": 0, "CreatedAt": "now",
                        "UpdatedAt": "now"},
    "change_feed": {},
}

PRIMARY_KEYS: dict[str, list[str]] = {t: ["Id"] for t in REQUIRED}

# Unique keys beyond the primary key; a key with any null part never clashes.
UNIQUE_KEYS: list[tuple[str, list[str]]] = [
    ("patients", ["ExternalId"]),
    ("patients", ["MedicalRecordNumber"]),
    ("insurance_claims", ["ClaimNumber"]),
    ("inbound_events", ["SourceSystem", "DedupKey"]),
    ("work_items", ["EntityType", "EntityId", "Type"]),
    ("provider_time_slots", ["AppointmentId"]),
]

# Foreign-key edges between landed tables: (child, column, parent, on-delete action).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("appointments", "PatientId", "patients", "cascade"),
    ("invoices", "PatientId", "patients", "restrict"),
    ("medical_records", "PatientId", "patients", "cascade"),
    ("invoices", "AppointmentId", "appointments", "set_null"),
    ("insurance_claims", "AppointmentId", "appointments", "set_null"),
    ("medical_records", "AppointmentId", "appointments", "set_null"),
    ("provider_time_slots", "AppointmentId", "appointments", "set_null"),
    ("appointments", "ProviderTimeSlotId", "provider_time_slots", "set_null"),
    ("payment_transactions", "InvoiceId", "invoices", "set_null"),
    ("invoice_adjustments", "InvoiceId", "invoices", "cascade"),
    ("claim_line_items", "ClaimId", "insurance_claims", "cascade"),
]

# Tables whose rows carry soft-delete columns and may be soft-deleted by request.
SOFT_DELETE_TABLES = ["patients", "appointments", "medical_records"]

# Tables under row security, keyed to the roles that may insert or update them.
WRITE_ROLES: dict[str, list[str]] = {
    "patients": ["admin", "clinician"],
    "medical_records": ["admin", "clinician"],
    "invoices": ["admin", "billing"],
    "insurance_claims": ["admin", "billing"],
    "claim_line_items": ["admin", "billing"],
}
DELETE_ROLES = ["admin"]

# Source-system table names of the landed datasets.
SOURCE_TABLE_NAMES = {
    "Patients": "patients", "Appointments": "appointments", "ProviderTimeSlots": "provider_time_slots",
    "Invoices": "invoices", "PaymentTransactions": "payment_transactions",
    "InvoiceAdjustments": "invoice_adjustments", "InsuranceClaims": "insurance_claims",
    "ClaimLineItems": "claim_line_items", "WorkItems": "work_items", "InboundEvents": "inbound_events",
    "MedicalRecords": "medical_records",
}
