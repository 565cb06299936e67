"""Property tests: a batch of commands equals the same commands applied one at a time."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carebeam.operators import changes
from helpers import make

STATUSES = ["open", "in_progress", "blocked", "completed", "cancelled", "expired"]
BASE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

command = st.tuples(st.integers(min_value=1, max_value=3), st.sampled_from(STATUSES + [None]))


def feed_rows(cmds, start_seq=1):
    return [{"seq": start_seq + i, "TableName": "work_items", "Op": "UPDATE", "EntityId": eid,
             "After": json.dumps({"Status": s}) if s is not None else None,
             "ChangedAt": BASE + dt.timedelta(hours=start_seq + i)} for i, (eid, s) in enumerate(cmds)]


def snapshot(df):
    return {r["Id"]: tuple(r[c] for c in ("Status", "StartedAt", "CompletedAt", "CancelledAt", "BlockedAt"))
            for r in df.collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(command, min_size=1, max_size=5))
def test_workitem_batch_equals_sequence(spark, cmds):
    items = make(spark, "work_items", [{"Id": i, "Status": "open"} for i in (1, 2, 3)])
    batch = changes.apply_workitem_status(items, make(spark, "change_feed", feed_rows(cmds)))
    merged_batch = items.join(batch.select("Id"), "Id", "left_anti").unionByName(batch)
    current = items
    for i, c in enumerate(cmds):
        step = changes.apply_workitem_status(current, make(spark, "change_feed", feed_rows([c], start_seq=1 + i)))
        current = current.join(step.select("Id"), "Id", "left_anti").unionByName(step)
        current = spark.createDataFrame(current.collect(), current.schema)
    assert snapshot(merged_batch) == snapshot(current)


# Upserts fold by each key's last change; a last change without a status keeps the
# *stored* status, which a row created earlier in the same batch does not have yet.
# Changes that carry a status fold the same way in a batch as one at a time.
change = st.tuples(st.integers(min_value=1, max_value=4), st.sampled_from(["INSERT", "UPDATE", "DELETE"]),
                   st.sampled_from(["open", "blocked", "completed"]))


def change_rows(chs, start_seq=1):
    return [{"seq": start_seq + i, "TableName": "work_items", "Op": op, "EntityId": eid,
             "After": None if op == "DELETE" or s is None else json.dumps({"Status": s}),
             "ChangedAt": BASE + dt.timedelta(hours=start_seq + i)} for i, (eid, op, s) in enumerate(chs)]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=5))
def test_upsert_batch_equals_sequence(spark, chs):
    items = make(spark, "work_items", [{"Id": i, "Status": "open"} for i in (1, 2)])
    batch = {r["Id"]: r["Status"] for r in
             changes.merge_changes(items, make(spark, "change_feed", change_rows(chs))).collect()}
    current = items
    for i, c in enumerate(chs):
        current = changes.merge_changes(current, make(spark, "change_feed", change_rows([c], start_seq=1 + i)))
        current = spark.createDataFrame(current.collect(), current.schema)
    assert batch == {r["Id"]: r["Status"] for r in current.collect()}
