"""Write-side runners: apply a batch of changes or commands and store the results.

Each runner computes its outputs lazily with the operators, then stores
every new snapshot as a fresh version (readers switch only once it is
committed) and appends derived rows (history, audit, outbox) to their
append-only tables.  All outputs of one run go under one root, so a
caller can switch over after the whole run succeeded.  A run that failed
is repeated with the same run_id, which appends only what is missing.
Each returns a small dict of what it wrote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.operators import billing, changes, claims, history, identity, keys, workflow, workitems
from carebeam.operators.ids import max_id
from carebeam.session import materialize
from carebeam.sources.snapshots import append, commit_version, exists, new_version_path, run_name, write_version
from carebeam.sources.tables import read_table

AS_OF = "2026-01-01T00:00:00Z"


def run_change_feed_batch(spark: SparkSession, base: str, out_root: str,
                          run_id: str | None = None) -> dict[str, str]:
    """Apply the captured feed: new appointment and work-item snapshots, the
    four status histories, audit rows and outbox events."""
    run = run_name("changes", run_id)
    feed = read_table(spark, base, "change_feed")
    written = {
        "appointments": write_version(changes.apply_updates(read_table(spark, base, "appointments"), feed),
                                      f"{out_root}/appointments"),
        "work_items": write_version(changes.merge_changes(read_table(spark, base, "work_items"), feed),
                                    f"{out_root}/work_items"),
    }
    for table in history.HISTORY_LAYOUT:
        path = f"{out_root}/{table}_status_history"
        append(history.status_history(feed, table), path, run)
        written[f"{table}_status_history"] = path
    audit, rejected = history.audit_events(feed)
    append(audit, f"{out_root}/audit_events", run)
    append(rejected, f"{out_root}/rejected_changes", run)
    append(history.patient_audit(feed), f"{out_root}/patient_audit", run)
    append(history.outbox_enqueue(feed), f"{out_root}/outbox_events", run)
    written.update(audit_events=f"{out_root}/audit_events", patient_audit=f"{out_root}/patient_audit",
                   outbox_events=f"{out_root}/outbox_events")
    return written


def run_workitem_commands(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Fold status commands into the work-item snapshot (items without commands kept)."""
    items = read_table(spark, base, "work_items")
    updated = changes.apply_workitem_status(items, read_table(spark, base, "change_feed"))
    untouched = items.join(updated.select("Id"), "Id", "left_anti")
    return {"work_items": write_version(untouched.unionByName(updated), f"{out_root}/work_items")}


def run_soft_delete(spark: SparkSession, base: str, requests: DataFrame, out_root: str,
                    tables: tuple[str, ...] = ("patients", "appointments"),
                    run_id: str | None = None) -> dict[str, str]:
    """Stamp requested rows deleted in new snapshots; report rejected requests."""
    run = run_name("soft-delete", run_id)
    snaps = {t: read_table(spark, base, t) for t in tables}
    deleted, rejected = changes.soft_delete(snaps, requests)
    out = {t: write_version(changes.apply_soft_deletes(df, t, deleted), f"{out_root}/{t}") for t, df in snaps.items()}
    append(rejected, f"{out_root}/rejected_requests", run)
    return out


def run_hard_delete(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Carry the feed's patient deletes along foreign keys into new snapshots."""
    tables = {t: read_table(spark, base, t) for t in changes.DELETE_TABLES}
    plan = changes.plan_hard_deletes(tables, "patients", changes.delete_requests(read_table(spark, base, "change_feed")))
    plan_path = write_version(plan, f"{out_root}/delete_plan")
    stored_plan = spark.read.parquet(plan_path)
    out = {t: write_version(df, f"{out_root}/{t}") for t, df in changes.apply_hard_deletes(tables, stored_plan).items()}
    out["delete_plan"] = plan_path
    return out


def run_claim_denials(spark: SparkSession, base: str, commands: DataFrame, out_root: str,
                      run_id: str | None = None) -> dict[str, str]:
    """Deny claims: new claim snapshot, status history, denial audit, rejected commands."""
    run = run_name("denials", run_id)
    claims_df = read_table(spark, base, "insurance_claims")
    changed, hist, audit, rejected = claims.record_denials(claims_df, commands, [r[0] for r in claims.DENIAL_REASONS])
    stored = spark.read.parquet(write_version(changed, f"{out_root}/denied_claims"))
    out = {"insurance_claims": write_version(claims.apply_denials(claims_df, stored), f"{out_root}/insurance_claims")}
    append(hist, f"{out_root}/insurance_claims_status_history", run)
    append(audit, f"{out_root}/audit_events", run)
    append(rejected, f"{out_root}/rejected_commands", run)
    return out


def run_workflows(spark: SparkSession, base: str, definitions: DataFrame, out_root: str,
                  run_id: str | None = None) -> dict[str, str]:
    """Start instances for inserted appointments and advance them; append state history."""
    run = run_name("workflows", run_id)
    feed = read_table(spark, base, "change_feed")
    started, first_rows = workflow.workflow_start(feed, definitions)
    path = write_version(started, f"{out_root}/workflow_instances_started")
    advanced, moves = workflow.workflow_advance(feed, spark.read.parquet(path))
    append(first_rows.unionByName(moves.drop("seq")), f"{out_root}/workflow_state_history", run)
    return {"workflow_instances": write_version(advanced, f"{out_root}/workflow_instances")}


def run_work_item_upsert(spark: SparkSession, base: str, commands: DataFrame, out_root: str,
                         as_of: str | datetime = AS_OF) -> dict[str, str]:
    snapshot, _ = workitems.upsert_work_items(read_table(spark, base, "work_items"), commands, as_of)
    return {"work_items": write_version(snapshot, f"{out_root}/work_items")}


def run_key_rotation(spark: SparkSession, base: str, key_table: DataFrame, activate: int, out_root: str,
                     limit: int = 500, as_of: str | datetime = AS_OF,
                     run_id: str | None = None) -> dict[str, str]:
    """Activate a key, store the key table and the backlog, and plan one batch."""
    run = run_name("key-rotation", run_id)
    records = read_table(spark, base, "medical_records")
    backlog, rotated = keys.key_rotation_backlog(records, key_table, activate, as_of)
    out = {"encryption_keys": write_version(rotated, f"{out_root}/encryption_keys"),
           "backlog": write_version(backlog, f"{out_root}/reencrypt_backlog")}
    # Ids go on after those of other runs, so a repeated run gives its rows the same ones.
    last = {t: max_id(spark.read.parquet(f"{out_root}/{t}").where(F.col("run") != run))
            if exists(spark, f"{out_root}/{t}") else 0 for t in ("reencryption_batches", "reencryption_batch_items")}
    batch, items = keys.plan_reencryption_batch(records, rotated, activate, limit, last["reencryption_batches"] + 1, as_of,
                                                last["reencryption_batch_items"])
    if batch is not None:
        append(batch, f"{out_root}/reencryption_batches", run)
        append(items, f"{out_root}/reencryption_batch_items", run)
    return out


def run_flag_duplicates(pairs: DataFrame, flags: DataFrame, out_root: str, run_id: str | None = None) -> dict[str, str]:
    """Store the pair table after an upsert of scored flags, and report rejected self-pairs."""
    flagged, rejected = identity.flag_duplicates(pairs, flags)
    append(rejected, f"{out_root}/rejected_flags", run_name("duplicate-flags", run_id))
    return {"duplicate_candidates": write_version(flagged, f"{out_root}/duplicate_candidates"), "rejected_flags": f"{out_root}/rejected_flags"}


def run_patient_merge(spark: SparkSession, base: str, merges: DataFrame, out_root: str, user: str,
                      pairs: DataFrame | None = None, as_of: str | datetime = AS_OF,
                      run_id: str | None = None) -> dict[str, str]:
    """Merge patients across their tables; every output goes under out_root."""
    run = run_name("patient-merge", run_id)
    tables = {t: read_table(spark, base, t) for t in ("patients", "appointments", "invoices", "medical_records")}
    # Several outputs need the merges, which may come from a large table of pairs: they are worked out once.
    out = identity.merge_patients(tables, materialize(merges, "merges"), user=user, as_of=as_of, pairs=pairs)
    written = {}
    for name, df in out.items():
        if name in ("audit", "record_audit", "rejected"):
            append(df, f"{out_root}/{name}", run)
            written[name] = f"{out_root}/{name}"
        else:
            written[name] = write_version(df, f"{out_root}/{name}")
    return written


def run_holdings_merge(spark: SparkSession, base: str, requests: DataFrame, out_root: str, run_id: str | None = None) -> dict[str, str]:
    """Carry policies and addresses over to the winners of merge requests.

    Both tables are published in one version, so readers see neither without the
    other; what was dropped is stored beside them, and rejected requests are
    appended with their reason.
    """
    merged, rejected = identity.merge_holdings({t: read_table(spark, base, t) for t in ("patients", *identity.SAME_HOLDING)}, requests)
    append(rejected, f"{out_root}/rejected_merges", run_name("holdings-merge", run_id))
    version, written = new_version_path(f"{out_root}/holdings"), {"rejected_merges": f"{out_root}/rejected_merges"}
    for table, rows in merged.items():
        written[f"{table}_moves"] = f"{version}/{table}_moves"
        rows.write.parquet(written[f"{table}_moves"])
        stored = spark.read.parquet(written[f"{table}_moves"]).where(~F.col("_dropped")).withColumn("PatientId", F.col("_holder"))
        written[table] = f"{version}/{table}"
        stored.drop("_holder", "_dropped").write.parquet(written[table])
    commit_version(spark, version)
    return written


def run_key_retirement(spark: SparkSession, base: str, key_table: DataFrame, version: int, out_root: str,
                       as_of: str | datetime = AS_OF) -> dict[str, str]:
    """Retire a key: stores the key table and the list of live records that are still encrypted under the key."""
    path = write_version(keys.retire_key(key_table, version, as_of), f"{out_root}/encryption_keys")
    left = keys.records_on_key(read_table(spark, base, "medical_records"), spark.read.parquet(path), version)
    return {"encryption_keys": path, "records_on_key": write_version(left, f"{out_root}/records_on_key")}


def count_rows(spark: SparkSession, written: dict[str, str]) -> dict[str, int]:
    """Row counts of what a runner wrote (for reports and tests)."""
    return {k: spark.read.parquet(v).count() for k, v in written.items()}


def run_reconcile_claims(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Roll claim lines up into a new claim snapshot."""
    out = billing.reconcile_claims(read_table(spark, base, "insurance_claims"), read_table(spark, base, "claim_line_items"))
    return {"insurance_claims": write_version(out, f"{out_root}/insurance_claims")}


def run_record_keys(spark: SparkSession, base: str, key_table: DataFrame, commands: DataFrame | None, out_root: str,
                    as_of: str | datetime = AS_OF) -> dict[str, str]:
    """Give unkeyed records the current key, apply re-encryption commands
    (Id, new_key_version), and store the record snapshot and the key table."""
    records, key_table = keys.assign_current_key(read_table(spark, base, "medical_records"), key_table, as_of)
    if commands is not None:
        records = keys.mark_reencrypted(records, commands, as_of)
    return {"medical_records": write_version(records, f"{out_root}/medical_records"),
            "encryption_keys": write_version(key_table, f"{out_root}/encryption_keys")}
