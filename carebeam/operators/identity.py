"""Duplicate-patient pairs, merge chains and patient merges.

A merge map (loser -> winner) is resolved to roots by pointer doubling:
each round joins every row to its current target's row, so a chain of
length n resolves in about log2(n) rounds.  Each round is checkpointed to
the shared folder to keep the plan small.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.functions.timeutil import ts_lit
from carebeam.session import materialize, shared_dir

AS_OF = "2026-01-01T00:00:00Z"
PAIR = ["PatientId1", "PatientId2"]


def flag_duplicates(pairs: DataFrame, flags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert scored flags (seq, PatientIdA, PatientIdB, SimilarityScore, Reason).

    Pairs are stored smaller id first.  A repeat replaces score and reason
    (the last flag by seq wins) but keeps the review status; a new pair
    starts 'new'.  Self-pairs are rejected.  Returns (pairs, rejected flags).
    """
    rejected = flags.filter(F.col("PatientIdA") == F.col("PatientIdB")).withColumn(
        "reason", F.lit("self pair"))
    ok = flags.filter(F.col("PatientIdA") != F.col("PatientIdB")).select(
        "seq", F.least("PatientIdA", "PatientIdB").alias("PatientId1"),
        F.greatest("PatientIdA", "PatientIdB").alias("PatientId2"), "SimilarityScore", "Reason")
    last = ok.groupBy(*PAIR).agg(
        F.max_by(F.struct(F.col("SimilarityScore").alias("s"), F.col("Reason").alias("r")), F.col("seq")).alias("f"))
    j = pairs.join(last, PAIR, "full_outer")
    hit = F.col("f").isNotNull()
    out = j.select(
        *PAIR,
        F.when(hit, F.col("f.s")).otherwise(F.col("SimilarityScore")).cast("decimal(5,4)").alias("SimilarityScore"),
        F.when(hit, F.col("f.r")).otherwise(F.col("Reason")).alias("Reason"),
        F.coalesce(F.col("Status"), F.lit("new")).alias("Status"),
    )
    return out, rejected


def resolve_merge_chains(merges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(PatientId, RootId, hops) for every merging patient, and rejected merges.

    merges is (LoserId, WinnerId).  Where it also has seq, the order in which
    the merges were made, the result has path: the seqs of the merges from the
    final winner back to the patient.  A loser merged into two different
    winners, a self-merge, every member of a cycle and every patient whose
    chain runs into a cycle are rejected.  Pointer doubling settles a chain
    of length n in ceil(log2 n) + 1 rounds, so the loop is bounded by the
    number of merges; whatever is unsettled after that sits on a cycle.
    """
    import math

    spark = merges.sparkSession
    shared_dir(spark)
    ordered = "seq" in merges.columns
    m = merges.groupBy("LoserId", "WinnerId").agg(F.min("seq" if ordered else F.lit(0)).alias("seq"))
    twice = m.groupBy("LoserId").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("LoserId")
    bad = m.filter(F.col("LoserId") == F.col("WinnerId")).select("LoserId").unionByName(twice).distinct()
    good = materialize(m.join(bad, "LoserId", "left_anti"), "merge-map")
    losers = good.select(F.col("LoserId").alias("_l"))
    rounds = math.ceil(math.log2(good.count() + 1)) + 1
    cur = good.select(F.col("LoserId").alias("PatientId"), F.col("WinnerId").alias("RootId"),
                      F.array("seq").alias("path"))
    for _ in range(rounds):
        if cur.join(losers, cur["RootId"] == losers["_l"], "left_semi").limit(1).count() == 0:
            break
        nxt = cur.select(F.col("PatientId").alias("_p"), F.col("RootId").alias("_r"), F.col("path").alias("_path"))
        j = cur.join(nxt, cur["RootId"] == nxt["_p"], "left")
        cur = j.select("PatientId", F.coalesce(F.col("_r"), F.col("RootId")).alias("RootId"),
                       F.coalesce(F.concat("_path", "path"), "path").alias("path"))
        cur = materialize(cur, "merge-chains")
    unsettled = cur.join(losers, cur["RootId"] == losers["_l"], "left_semi").select("PatientId")
    resolved = cur.join(unsettled, "PatientId", "left_anti")
    rejected = bad.select(F.col("LoserId").alias("PatientId"), F.lit("merged twice or into itself").alias("reason")) \
        .unionByName(unsettled.select("PatientId", F.lit("merge cycle").alias("reason")))
    return resolved.select("PatientId", "RootId", F.size("path").alias("hops"), *(["path"] if ordered else [])), rejected


def repoint(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace loser ids in `column` by their root winner."""
    r = roots.select(F.col("PatientId").alias("_loser"), F.col("RootId").alias("_root"))
    j = df.join(r, df[column] == r["_loser"], "left")
    return j.withColumn(column, F.coalesce(F.col("_root"), F.col(column))).select(*df.columns)


def accept_merges(patients: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected with reason) of merge requests (seq, LoserId, WinnerId) applied one after another.

    A request fails if loser and winner are one, if either is not a live
    patient, or if either lost an earlier accepted request.  Each round judges
    all requests by the losses of the round before, until nothing changes.
    """
    live = patients.filter(F.col("DeletedAt").isNull()).select("Id").distinct()
    known = (requests.join(live.select(F.col("Id").alias("LoserId"), F.lit(True).alias("_l")), "LoserId", "left")
             .join(live.select(F.col("Id").alias("WinnerId"), F.lit(True).alias("_w")), "WinnerId", "left"))
    reason = (F.when(F.col("LoserId") == F.col("WinnerId"), F.lit("loser is winner"))
              .when(F.col("_l").isNull() | F.col("_w").isNull(), F.lit("patient not live")))
    judged = materialize(known.select("seq", "LoserId", "WinnerId", reason.alias("_fixed"), reason.alias("reason")), "merge-requests")
    before = None
    while True:
        lost = materialize(judged.filter(F.col("reason").isNull()).groupBy("LoserId").agg(F.min("seq").alias("at")), "losses")
        now = lost.agg(F.count("*"), F.sum(F.xxhash64("LoserId", "at").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        late = (judged.join(lost.withColumnRenamed("at", "_l"), "LoserId", "left")
                .join(lost.select(F.col("LoserId").alias("WinnerId"), F.col("at").alias("_w")), "WinnerId", "left"))
        gone = F.when((F.col("_l") < F.col("seq")) | (F.col("_w") < F.col("seq")), F.lit("patient already merged"))
        judged = materialize(late.select("seq", "LoserId", "WinnerId", "_fixed", F.coalesce("_fixed", gone).alias("reason")),
                             "merge-requests")
    return (judged.filter(F.col("reason").isNull()).select("seq", "LoserId", "WinnerId"),
            judged.filter(F.col("reason").isNotNull()).drop("_fixed"))


def carry_over(rows: DataFrame, roots: DataFrame, same: list[str]) -> DataFrame:
    """rows (Id, PatientId, ...) with _holder, the patient who holds each after the merges, and _dropped.

    A moved row is dropped where its new holder has one by then that is equal
    in the `same` columns.  The row that stays is the holder's own, or else the
    one whose patient, or a winner before, was merged into the holder first; if
    roots has no order of merges, the one fewest merges away.  Of one patient's
    equal rows the smallest id moves on.  The holder's own rows all stay.
    """
    path = F.col("path") if "path" in roots.columns else F.array_repeat(F.lit(0), F.col("hops"))
    r = roots.select(F.col("PatientId").alias("_loser"), F.col("RootId").alias("_root"), path.alias("_path"))
    moved = rows.join(r, rows["PatientId"] == r["_loser"], "left").withColumn("_holder", F.coalesce("_root", "PatientId"))
    # Arrays compare item by item, and a patient's own rows come before those merged into it, as their path is shorter.
    place = F.struct(F.coalesce(F.col("_path"), F.array().cast(r.schema["_path"].dataType)).alias("w"), F.col("PatientId").alias("p"), F.col("Id").alias("i"))
    first = F.min(place).over(Window.partitionBy("_holder", *same))
    return (moved.withColumn("_dropped", F.col("_root").isNotNull() & (place != first))
            .select(*rows.columns, "_holder", "_dropped"))


#: What makes two rows of one patient the same policy or address.
SAME_HOLDING = {"patient_insurance_policies": ["PolicyNumber"], "patient_addresses": ["AddressId", "Type"]}


def merge_holdings(tables: dict[str, DataFrame], requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Policies and addresses after merge requests (seq, LoserId, WinnerId) made one after another, and rejected requests.

    tables has patients and the tables of SAME_HOLDING; each of these comes
    back as carry_over has it.
    """
    accepted, rejected = accept_merges(tables["patients"], requests)
    roots, _ = resolve_merge_chains(accepted)
    return {t: carry_over(tables[t], roots, same) for t, same in SAME_HOLDING.items()}, rejected


def merge_patients(tables: dict[str, DataFrame], merges: DataFrame, user: str = "system",
                   as_of: str | datetime = AS_OF, pairs: DataFrame | None = None) -> dict[str, DataFrame]:
    """Merge losers into winners across the patient's tables.

    merges is (LoserId, WinnerId).  Chains resolve to their final winner.
    Both patients must be live and distinct, or the merge is rejected.
    Children (appointments, medical records, invoices and any other table
    with PatientId) move to the winner and keep their ids, but for policies
    and addresses that the winner already has; the loser is
    soft-deleted; each accepted pair, where pairs are given, is marked merged,
    and other pairs keep their status; audit rows record
    merge_winner and merge_loser.  Returns new tables plus `audit`,
    `rejected` and `roots`.
    """
    patients = tables["patients"]
    live = patients.filter(F.col("DeletedAt").isNull()).select("Id")
    ok = (merges.join(live.withColumnRenamed("Id", "LoserId"), "LoserId", "left_semi")
          .join(live.withColumnRenamed("Id", "WinnerId"), "WinnerId", "left_semi"))
    not_live = merges.join(ok, ["LoserId", "WinnerId"], "left_anti").select(
        F.col("LoserId").alias("PatientId"), F.lit("patient not live").alias("reason"))
    roots, rejected = resolve_merge_chains(ok)
    roots = materialize(roots, "merge-roots")
    out: dict[str, DataFrame] = {}
    for name, df in tables.items():
        if name != "patients" and "PatientId" in df.columns:
            if name in SAME_HOLDING:
                kept = carry_over(df, roots, SAME_HOLDING[name]).filter(~F.col("_dropped"))
                out[name] = kept.withColumn("PatientId", F.col("_holder")).select(*df.columns)
            else:
                out[name] = repoint(df, "PatientId", roots)
    if "medical_records" in tables:
        out["record_audit"] = moved_record_audit(tables["medical_records"], roots, user, as_of)
    now = ts_lit(as_of)
    lose = roots.select(F.col("PatientId").alias("_l")).withColumn("_hit", F.lit(True))
    pj = patients.join(lose, patients["Id"] == lose["_l"], "left")
    out["patients"] = (pj.withColumn("DeletedAt", F.when(F.col("_hit"), now).otherwise(F.col("DeletedAt")))
                       .withColumn("DeletedBy", F.when(F.col("_hit"), F.lit(user)).otherwise(F.col("DeletedBy")))
                       .withColumn("UpdatedAt", F.when(F.col("_hit"), now).otherwise(F.col("UpdatedAt")))
                       .select(*patients.columns))
    if pairs is not None:
        done = ok.join(roots.select(F.col("PatientId").alias("LoserId")), "LoserId", "left_semi")
        rp = done.select(F.least("LoserId", "WinnerId").alias("PatientId1"),
                         F.greatest("LoserId", "WinnerId").alias("PatientId2")).distinct().withColumn("_m", F.lit(True))
        out["duplicate_candidates"] = pairs.join(rp, PAIR, "left").withColumn(
            "Status", F.when(F.col("_m"), F.lit("merged")).otherwise(F.col("Status"))).drop("_m")
    audit_w = roots.select(F.lit("patient").alias("EntityType"), F.col("RootId").alias("EntityId"),
                           F.lit("merge_winner").alias("Action"), F.lit(user).alias("UserId"), now.alias("Timestamp"),
                           F.to_json(F.struct(F.col("PatientId").alias("merged_from"))).alias("Metadata"))
    audit_l = roots.select(F.lit("patient").alias("EntityType"), F.col("PatientId").alias("EntityId"),
                           F.lit("merge_loser").alias("Action"), F.lit(user).alias("UserId"), now.alias("Timestamp"),
                           F.to_json(F.struct(F.col("RootId").alias("merged_into"))).alias("Metadata"))
    out["audit"] = audit_w.unionByName(audit_l)
    out["rejected"] = rejected.unionByName(not_live)
    out["roots"] = roots
    return out


def moved_record_audit(records: DataFrame, roots: DataFrame, user: str, as_of: str | datetime = AS_OF) -> DataFrame:
    """One medical-record audit row (an update) per record moved to a winner."""
    from carebeam.operators.history import medical_record_audit
    r = roots.select(F.col("PatientId").alias("_loser"), F.col("RootId").alias("_root"))
    moved = records.join(r, records["PatientId"] == r["_loser"])
    img = ["Id", "RecordType", "KeyVersion", "Sensitivity", "ContentHash"]
    old = F.struct(*[F.col(c) for c in img], F.col("PatientId"))
    new = F.struct(*[F.col(c) for c in img], F.col("_root").alias("PatientId"))
    changes = moved.select(F.lit("UPDATE").alias("op"), F.lit(user).alias("user_id"), ts_lit(as_of).alias("changed_at"),
                           old.alias("old"), new.alias("new"))
    return medical_record_audit(changes)
