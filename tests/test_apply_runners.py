"""Write-side runners store new versions and append derived rows."""

from pyspark.sql import functions as F

from carebeam.plans import apply
from carebeam.session import scratch_path
from carebeam.sources.snapshots import current_version, read_current
from carebeam.sources.tables import read_table
from helpers import ts


def test_change_feed_batch_writes_everything(spark, odd):
    root = scratch_path(spark, "apply-cdc")
    written = apply.run_change_feed_batch(spark, odd, root)
    counts = apply.count_rows(spark, written)
    assert counts["appointments"] == read_table(spark, odd, "appointments").count()
    assert counts["appointments_status_history"] > 0 and counts["outbox_events"] > 0
    assert current_version(spark, f"{root}/appointments") == written["appointments"]


def test_hard_delete_and_soft_delete_runners(spark, odd):
    root = scratch_path(spark, "apply-del")
    written = apply.run_hard_delete(spark, odd, root)
    plan = read_current(spark, f"{root}/delete_plan")
    gone = plan.filter("TableName = 'patients' AND action = 'deleted'").count()
    assert read_current(spark, f"{root}/patients").count() == read_table(spark, odd, "patients").count() - gone
    feed = read_table(spark, odd, "change_feed").filter("Op = 'DELETE'").dropDuplicates(["seq"])
    req = feed.select("seq", "TableName", "EntityId", "UserId", "ChangedAt")
    soft = apply.run_soft_delete(spark, odd, req, scratch_path(spark, "apply-soft"))
    snap = spark.read.parquet(soft["patients"])
    assert snap.count() == read_table(spark, odd, "patients").count()
    assert snap.filter(F.col("DeletedAt").isNotNull()).count() >= read_table(spark, odd, "patients").filter(
        F.col("DeletedAt").isNotNull()).count()


def test_workitem_commands_keep_every_item(spark, odd):
    root = scratch_path(spark, "apply-wi")
    written = apply.run_workitem_commands(spark, odd, root)
    assert spark.read.parquet(written["work_items"]).count() == read_table(spark, odd, "work_items").count()


def test_patient_merge_runner(spark, odd):
    root = scratch_path(spark, "apply-merge")
    pats = read_table(spark, odd, "patients").filter("DeletedAt IS NULL").orderBy("Id").limit(4).collect()
    merges = spark.createDataFrame([(pats[0]["Id"], pats[1]["Id"]), (pats[2]["Id"], pats[3]["Id"])],
                                   "LoserId long, WinnerId long")
    written = apply.run_patient_merge(spark, odd, merges, root, user="merge-test")
    patients = spark.read.parquet(written["patients"])
    gone = {r["Id"] for r in patients.filter("DeletedBy = 'merge-test'").collect()}
    assert gone == {pats[0]["Id"], pats[2]["Id"]}
    assert spark.read.parquet(written["audit"]).count() == 4


def test_patient_merge_works_out_its_merges_once(spark, odd):
    seen = spark.sparkContext.accumulator(0)

    def winner(loser):
        seen.add(1)
        return loser + 1

    merges = spark.range(1, 9, 2).select(F.col("id").alias("LoserId"), F.udf(winner, "long").asNondeterministic()("id").alias("WinnerId"))
    apply.run_patient_merge(spark, odd, merges, scratch_path(spark, "merge-once"), user="merge-test")
    assert seen.value == 4


def test_remaining_runners_write_their_outputs(spark, odd):
    import datetime as dt

    from carebeam.operators import keys
    root = scratch_path(spark, "apply-rest")
    defs = spark.createDataFrame([(1, "d", "appointment", True)], "Id int, Name string, EntityType string, IsDefault boolean")
    wf = apply.run_workflows(spark, odd, defs, f"{root}/wf")
    assert spark.read.parquet(wf["workflow_instances"]).count() > 0
    assert spark.read.parquet(f"{root}/wf/workflow_state_history").count() > 0

    claims_df = read_table(spark, odd, "insurance_claims")
    cmds = claims_df.filter("Id % 7 = 0").select(
        F.col("Id").alias("seq"), F.col("Id").alias("ClaimId"), F.lit("CO-97").alias("code"),
        F.lit(None).cast("string").alias("free_text"), F.lit("u").alias("user_id"),
        F.lit(None).cast("timestamp").alias("changed_at"))
    den = apply.run_claim_denials(spark, odd, cmds, f"{root}/den")
    snap = spark.read.parquet(den["insurance_claims"])
    assert snap.count() == claims_df.count()
    assert snap.filter("Id % 7 = 0").filter("Status <> 'denied'").count() == 0

    utc = dt.timezone.utc
    key_rows = keys.key_table(spark, [(1, "a", "retired", None, dt.datetime(2023, 1, 1, tzinfo=utc), None, None),
                                      (4, "b", "active", None, dt.datetime(2025, 1, 1, tzinfo=utc), None, None),
                                      (5, "c", "pending", None, None, None, None)])
    rot = apply.run_key_rotation(spark, odd, key_rows, 5, f"{root}/keys")
    st = {r["KeyVersion"]: r["Status"] for r in spark.read.parquet(rot["encryption_keys"]).collect()}
    assert st == {1: "retired", 4: "retiring", 5: "active"}
    rk = apply.run_record_keys(spark, odd, key_rows, None, f"{root}/rk")
    assert spark.read.parquet(rk["medical_records"]).filter("KeyVersion IS NULL").count() == 0

    rc = apply.run_reconcile_claims(spark, odd, f"{root}/rc")
    assert spark.read.parquet(rc["insurance_claims"]).count() == claims_df.count()

    denied = claims_df.filter("Status = 'denied'").select(
        F.col("Id").alias("seq"), F.lit("insurance_claim").alias("EntityType"), F.col("Id").alias("EntityId"),
        F.lit("denial_review").alias("Type"), F.lit("high").alias("priority"), F.lit(86400).alias("sla_seconds"),
        F.lit(None).cast("string").alias("assigned_to"), F.lit(None).cast("string").alias("metadata"))
    wi = apply.run_work_item_upsert(spark, odd, denied, f"{root}/wi")
    items = spark.read.parquet(wi["work_items"])
    assert items.select("Id").distinct().count() == items.count()


def test_a_repeated_run_appends_once(spark, odd):
    from carebeam.operators import keys
    root = scratch_path(spark, "apply-twice")
    first = apply.count_rows(spark, apply.run_change_feed_batch(spark, odd, root, run_id="monday"))
    assert apply.count_rows(spark, apply.run_change_feed_batch(spark, odd, root, run_id="monday")) == first
    later = apply.count_rows(spark, apply.run_change_feed_batch(spark, odd, root, run_id="tuesday"))
    assert later["outbox_events"] == 2 * first["outbox_events"]

    table = keys.key_table(spark, [(4, "b", "active", None, ts("2025-01-01T00:00:00"), None, None), (5, "c", "pending", None, None, None, None)])
    for run in ("one", "one", "two"):
        apply.run_key_rotation(spark, odd, table, 5, f"{root}/keys", limit=20, run_id=run)
    assert sorted(r["Id"] for r in spark.read.parquet(f"{root}/keys/reencryption_batches").collect()) == [1, 2]
    items = spark.read.parquet(f"{root}/keys/reencryption_batch_items")
    assert items.count() == items.select("Id").distinct().count() == 40


def test_flag_runner_reports_self_pairs(spark):
    pairs = spark.createDataFrame([], "PatientId1 long, PatientId2 long, SimilarityScore decimal(5,4), Reason string, Status string")
    flags = spark.createDataFrame([(1, 8, 8, 0.9, "self"), (2, 9, 8, 0.9, "name")], "seq long, PatientIdA long, PatientIdB long, SimilarityScore double, Reason string")
    written = apply.run_flag_duplicates(pairs, flags, scratch_path(spark, "flags"))
    assert apply.count_rows(spark, written) == {"duplicate_candidates": 1, "rejected_flags": 1}
