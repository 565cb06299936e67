"""Change-feed folds, histories, deletes and workflows on small feeds."""

import json

from carebeam.operators import changes, history, workflow
from helpers import make, ts


def feed(spark, rows):
    out = []
    for r in rows:
        r = dict(r)
        for k in ("Before", "After"):
            if isinstance(r.get(k), dict):
                r[k] = json.dumps(r[k])
        out.append(r)
    return make(spark, "change_feed", out)


def test_status_history_example(spark):
    f = feed(spark, [
        {"seq": 1, "TableName": "appointments", "Op": "INSERT", "EntityId": 7, "After": {"Id": 7, "Status": "scheduled"},
         "ChangedAt": ts("2025-01-01T00:00:00"), "UserId": "u"},
        {"seq": 2, "TableName": "appointments", "Op": "UPDATE", "EntityId": 7, "Before": {"Status": "scheduled"},
         "After": {"Status": "scheduled"}, "ChangedAt": ts("2025-01-02T00:00:00")},
        {"seq": 3, "TableName": "appointments", "Op": "UPDATE", "EntityId": 7, "Before": {"Status": "scheduled"},
         "After": {"Status": "completed"}, "ChangedAt": ts("2025-01-03T00:00:00"), "UserId": "v"},
        {"seq": 3, "TableName": "appointments", "Op": "UPDATE", "EntityId": 7, "Before": {"Status": "scheduled"},
         "After": {"Status": "completed"}, "ChangedAt": ts("2025-01-03T00:00:00"), "UserId": "v"},
        {"seq": 4, "TableName": "appointments", "Op": "UPDATE", "EntityId": 8, "Before": "not json",
         "After": {"Status": "cancelled"}, "ChangedAt": ts("2025-01-04T00:00:00")},
        {"seq": 5, "TableName": "appointments", "Op": "UPDATE", "EntityId": 9, "Before": {"Id": 9},
         "After": {"Id": 9}, "ChangedAt": ts("2025-01-04T00:00:00")},
    ])
    rows = sorted(history.status_history(f, "appointments").collect(), key=lambda r: r["seq"])
    assert [(r["seq"], r["OldStatus"], r["NewStatus"], r["ChangedBy"]) for r in rows] == [
        (3, "scheduled", "completed", "v"), (4, None, "cancelled", None)]


def test_apply_workitem_status_stamps(spark):
    items = make(spark, "work_items", [{"Id": 1, "Status": "open", "StartedAt": None},
                                       {"Id": 2, "Status": "open", "StartedAt": ts("2024-01-01T00:00:00")},
                                       {"Id": 3, "Status": "open"}])
    f = feed(spark, [
        {"seq": 10, "TableName": "work_items", "Op": "UPDATE", "EntityId": 1, "After": {"Status": "in_progress"},
         "ChangedAt": ts("2025-01-01T00:00:00")},
        {"seq": 11, "TableName": "work_items", "Op": "UPDATE", "EntityId": 1, "After": {"Status": "blocked"},
         "ChangedAt": ts("2025-01-02T00:00:00")},
        {"seq": 12, "TableName": "work_items", "Op": "UPDATE", "EntityId": 1, "After": {"Status": "in_progress"},
         "ChangedAt": ts("2025-01-03T00:00:00")},
        {"seq": 13, "TableName": "work_items", "Op": "UPDATE", "EntityId": 1, "After": {"Status": "completed"},
         "ChangedAt": ts("2025-01-04T00:00:00")},
        {"seq": 14, "TableName": "work_items", "Op": "UPDATE", "EntityId": 2, "After": {"Status": "in_progress"},
         "ChangedAt": ts("2025-01-05T00:00:00")},
        {"seq": 15, "TableName": "work_items", "Op": "UPDATE", "EntityId": 99, "After": {"Status": "completed"},
         "ChangedAt": ts("2025-01-05T00:00:00")},
        {"seq": 16, "TableName": "work_items", "Op": "UPDATE", "EntityId": 3, "After": None,
         "ChangedAt": ts("2025-01-05T00:00:00")},
    ])
    out = {r["Id"]: r for r in changes.apply_workitem_status(items, f).collect()}
    assert set(out) == {1, 2}
    assert out[1]["Status"] == "completed" and out[1]["StartedAt"] == ts("2025-01-01T00:00:00").replace(tzinfo=None)
    assert out[1]["BlockedAt"] == ts("2025-01-02T00:00:00").replace(tzinfo=None)
    assert out[2]["StartedAt"] == ts("2024-01-01T00:00:00").replace(tzinfo=None)


def test_merge_changes_upserts_and_deletes(spark):
    snap = make(spark, "work_items", [{"Id": 1, "Status": "open"}, {"Id": 2, "Status": "open"},
                                      {"Id": 3, "Status": "open"}])
    f = feed(spark, [
        {"seq": 2, "TableName": "work_items", "Op": "DELETE", "EntityId": 1, "Before": {"Status": "open"}},
        {"seq": 1, "TableName": "work_items", "Op": "UPDATE", "EntityId": 1, "After": {"Status": "blocked"}},
        {"seq": 3, "TableName": "work_items", "Op": "UPDATE", "EntityId": 2, "After": {"Id": 2}},
        {"seq": 4, "TableName": "work_items", "Op": "INSERT", "EntityId": 5, "After": {"Status": "open"}},
        {"seq": 5, "TableName": "appointments", "Op": "DELETE", "EntityId": 3},
    ])
    got = {r["Id"]: r["Status"] for r in changes.merge_changes(snap, f).collect()}
    assert got == {2: "open", 3: "open", 5: "open"}


def test_hard_delete_cascades_nulls_and_blocks(spark):
    tables = {
        "patients": make(spark, "patients", [{"Id": 1}, {"Id": 2}, {"Id": 3, "DeletedAt": ts("2024-01-01T00:00:00")}]),
        "appointments": make(spark, "appointments", [{"Id": 10, "PatientId": 1}, {"Id": 11, "PatientId": 2},
                                                     {"Id": 12, "PatientId": 3}]),
        "invoices": make(spark, "invoices", [{"Id": 100, "PatientId": 2, "AppointmentId": 10}]),
        "medical_records": make(spark, "medical_records", [{"Id": 200, "PatientId": 1, "AppointmentId": 10},
                                                           {"Id": 201, "PatientId": 2, "AppointmentId": 12}]),
        "insurance_claims": make(spark, "insurance_claims", [{"Id": 300, "AppointmentId": 12}]),
        "provider_time_slots": make(spark, "provider_time_slots", [{"Id": 400, "AppointmentId": 10}]),
    }
    req = spark.createDataFrame([(1,), (2,), (3,), (9,)], "Id long")
    plan = {(r["TableName"], r["Id"], r["action"]) for r in changes.plan_hard_deletes(tables, "patients", req).collect()}
    assert plan == {
        ("patients", 1, "deleted"), ("patients", 3, "deleted"), ("appointments", 10, "deleted"),
        ("appointments", 12, "deleted"), ("medical_records", 200, "deleted"), ("patients", 2, "blocked"),
        ("invoices", 100, "nulled"), ("provider_time_slots", 400, "nulled"), ("medical_records", 201, "nulled"),
        ("insurance_claims", 300, "nulled")}
    after = changes.apply_hard_deletes(tables, changes.plan_hard_deletes(tables, "patients", req))
    assert after["invoices"].first()["AppointmentId"] is None
    assert {r["Id"] for r in after["patients"].collect()} == {2}


def test_soft_delete_first_request_wins(spark):
    tables = {"patients": make(spark, "patients", [{"Id": 1}, {"Id": 2, "DeletedAt": ts("2024-01-01T00:00:00")}]),
              "appointments": make(spark, "appointments", [{"Id": 1}])}
    req = spark.createDataFrame(
        [(5, "patients", 1, "late", ts("2025-02-01T00:00:00")), (4, "patients", 1, "early", ts("2025-01-01T00:00:00")),
         (6, "patients", 2, "x", ts("2025-01-01T00:00:00")), (7, "invoices", 1, "x", ts("2025-01-01T00:00:00")),
         (8, "appointments", 1, "y", ts("2025-01-01T00:00:00"))],
        "seq long, TableName string, EntityId long, UserId string, ChangedAt timestamp")
    deleted, rejected = changes.soft_delete(tables, req)
    got = {(r["TableName"], r["Id"], r["DeletedBy"]) for r in deleted.collect()}
    assert got == {("patients", 1, "early"), ("appointments", 1, "y")}
    assert [r["TableName"] for r in rejected.collect()] == ["invoices"]


def test_workflow_start_and_advance(spark):
    f = feed(spark, [
        {"seq": 1, "TableName": "appointments", "Op": "INSERT", "EntityId": 1, "After": {"Status": "scheduled"},
         "ChangedAt": ts("2025-01-01T00:00:00")},
        {"seq": 2, "TableName": "appointments", "Op": "UPDATE", "EntityId": 1, "Before": {"Status": "scheduled"},
         "After": {"Status": "completed"}, "ChangedAt": ts("2025-01-02T00:00:00")},
        {"seq": 3, "TableName": "appointments", "Op": "UPDATE", "EntityId": 1, "Before": {"Status": "completed"},
         "After": {"Status": "scheduled"}, "ChangedAt": ts("2025-01-03T00:00:00")},
        {"seq": 4, "TableName": "appointments", "Op": "UPDATE", "EntityId": 2, "Before": {"Status": "scheduled"},
         "After": {"Status": "cancelled"}, "ChangedAt": ts("2025-01-03T00:00:00")},
    ])
    defs = spark.createDataFrame([(1, "d", "appointment", True)], "Id int, Name string, EntityType string, IsDefault boolean")
    inst, hist = workflow.workflow_start(f, defs)
    assert [(r["EntityId"], r["CurrentState"]) for r in inst.collect()] == [(1, "scheduled")]
    adv, h2 = workflow.workflow_advance(f, inst)
    r = adv.first()
    assert r["CurrentState"] == "scheduled" and r["CompletedAt"] is not None
    assert h2.count() == 2
    none_defs = defs.filter("false")
    assert workflow.workflow_start(f, none_defs)[0].count() == 0
