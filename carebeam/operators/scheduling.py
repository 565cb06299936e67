"""Slot reservation.

A reservation asks for a provider's time range.  It books the live
'available' slot with the same provider, start and end whose service type
matches (or is unset); failing that it creates and books a new slot,
unless the range overlaps any live slot of the provider.  A request for
an appointment that already holds a slot is rejected.

The result is that of going through all requests by `seq`, but requests only
wait for earlier rivals: those for the same range, for an overlapping one, or for
the same appointment.  Each round settles every request without an earlier
rival, and rejects at once all those that can no longer succeed.  So of a
thousand requests for one range, the first is booked in one round and the others
fall in the next.  Ranges are compared instead of requests, as many requests
may ask for one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebeam.operators.ids import assign_ids, max_id
from carebeam.session import materialize

RANGE = ["ProviderId", "StartTime", "EndTime"]
RESULT = ["seq", "AppointmentId", *RANGE, "ServiceTypeId", "SlotId", "outcome"]


def overlap_pairs(left: DataFrame, right: DataFrame, lkey: str, rkey: str, bucket_seconds: int = 3600) -> DataFrame:
    """(lk, rk): values of lkey and rkey for rows of one provider whose half-open ranges overlap,
    by an equi-join on (ProviderId, time bucket) keeping the overlap's first bucket."""
    us = F.lit(bucket_seconds * 1_000_000)

    def bucketed(df, key, p):
        return (df.filter(F.col("EndTime") > F.col("StartTime"))
                .select(F.col(key).alias(f"{p}k"), F.col("ProviderId").alias(f"{p}prov"),
                        F.col("StartTime").alias(f"{p}s"), F.col("EndTime").alias(f"{p}e"))
                .withColumn(f"{p}b", F.explode(F.sequence(F.floor(F.unix_micros(f"{p}s") / us),
                                                          F.floor((F.unix_micros(f"{p}e") - 1) / us)))))
    a, b = bucketed(left, lkey, "l_"), bucketed(right, rkey, "r_")
    # Spark takes exploded rows for as few as those they come from, so without the hint it may broadcast them.
    j = a.join(b.hint("merge"), (F.col("l_prov") == F.col("r_prov")) & (F.col("l_b") == F.col("r_b"))
               & (F.col("l_s") < F.col("r_e")) & (F.col("r_s") < F.col("l_e")))
    first = F.floor(F.unix_micros(F.greatest("l_s", "r_s")) / us)
    return j.filter(F.col("l_b") == first).select(F.col("l_k").alias("lk"), F.col("r_k").alias("rk"))


def _settle_round(waiting: DataFrame, free: DataFrame, near: DataFrame) -> DataFrame:
    """waiting with outcome and SlotId, both null for requests that have to wait on.

    waiting has rank, AppointmentId, ServiceTypeId, range, full (the range overlaps
    a slot) and placed (the appointment has one); free has range, FreeId and
    service; near has the ranges (a, b) that overlap each other.
    """
    here = waiting.groupBy("range").agg(F.min("rank").alias("first_here"))
    beside = near.join(here, near["b"] == here["range"]).groupBy(F.col("a").alias("range")).agg(F.min("first_here").alias("first_near"))
    own = waiting.where(F.col("AppointmentId").isNotNull()).groupBy("AppointmentId").agg(F.min("rank").alias("first_own"))
    wanted = waiting.select("range", F.col("ServiceTypeId").alias("wants")).distinct()
    slot = (wanted.join(free, "range").where(F.col("service").isNull() | (F.col("service") == F.col("wants")))
            .groupBy("range", "wants").agg(F.min("FreeId").alias("FreeId")).withColumnRenamed("range", "_range"))
    rows = (waiting.join(here, "range").join(beside, "range", "left").join(own, "AppointmentId", "left")
            .join(slot, (F.col("range") == F.col("_range")) & F.col("ServiceTypeId").eqNullSafe(F.col("wants")), "left"))
    turn = F.coalesce(F.col("first_own") == F.col("rank"), F.lit(True))
    first = F.col("first_here") == F.col("rank")
    outcome = (F.when(F.col("placed"), F.lit("rejected_has_slot"))
               .when(turn & F.col("FreeId").isNull() & F.col("full"), F.lit("rejected_overlap"))
               .when(turn & first & F.col("FreeId").isNotNull(), F.lit("booked_existing"))
               .when(turn & first & F.col("FreeId").isNull() & (F.coalesce("first_near", "rank") >= F.col("rank")), F.lit("booked_new")))
    return (rows.withColumn("outcome", outcome).withColumn("SlotId", F.when(F.col("outcome") == "booked_existing", F.col("FreeId")))
            .select(*waiting.columns, "outcome", "SlotId"))


def reserve_slots(slots: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settle reservation requests (seq, AppointmentId, ProviderId, StartTime,
    EndTime, ServiceTypeId) against the slot table.

    Returns (outcomes, new slot snapshot).  Outcomes: booked_existing,
    booked_new, rejected_overlap, rejected_has_slot: one for each request.  An
    appointment may ask several times; once it has a slot, its later requests
    are rejected.  A new slot's id is the table's largest id plus the request's
    rank by seq within the batch.  Empty, reversed and incomplete ranges never
    get a new slot.

    The number of rounds is that of the longest chain of requests that wait for
    one another, which is short unless ranges overlap like tiles in the order of
    their requests.
    """
    live = slots.filter(F.col("DeletedAt").isNull())
    requests = assign_ids(requests, 0, ["seq"], id_col="rank")
    # A range is named by the first request for it.
    ranges = requests.groupBy(*RANGE).agg(F.min("rank").alias("range"))
    taken = overlap_pairs(ranges, live, "range", "Id").select(F.col("lk").alias("range"))
    bad = ranges.where(~F.coalesce(F.col("EndTime") > F.col("StartTime"), F.lit(False)) | F.col("ProviderId").isNull()).select("range")
    full = taken.unionByName(bad).distinct().withColumn("full", F.lit(True))
    ranges = materialize(ranges.join(full, "range", "left").withColumn("full", F.coalesce("full", F.lit(False))), "ranges")
    available = live.filter(F.col("Status") == "available").select(*RANGE, F.col("Id").alias("FreeId"), F.col("ServiceTypeId").alias("service"))
    free = ranges.join(available, RANGE).select("range", "FreeId", "service")
    open_ranges = ranges.where(~F.col("full"))
    near = materialize(overlap_pairs(open_ranges, open_ranges, "range", "range").where("lk <> rk")
                       .select(F.col("lk").alias("a"), F.col("rk").alias("b")), "overlapping-ranges")
    held = live.select("AppointmentId").where(F.col("AppointmentId").isNotNull()).distinct().withColumn("placed", F.lit(True))
    same = [requests[c].eqNullSafe(ranges[c]) for c in RANGE]
    waiting = (requests.join(ranges, same[0] & same[1] & same[2]).join(held, "AppointmentId", "left")
               .select("seq", "rank", "AppointmentId", "ServiceTypeId", "range", "full", F.coalesce("placed", F.lit(False)).alias("placed")))
    rounds: list[DataFrame] = []
    while True:
        last = materialize(_settle_round(waiting, free, near), "settled-requests")
        rounds.append(last.where(F.col("outcome").isNotNull()))
        counts = last.agg(F.count_if(F.col("outcome").isNull()), F.count_if(F.col("outcome") == "booked_existing")).first()
        if not counts[0]:
            break
        if counts[1]:
            free = materialize(free.join(last.select(F.col("SlotId").alias("FreeId")), "FreeId", "left_anti"), "free-slots")
        # Neighbours of a new slot's range are full from now on, and so is the range itself.
        made = last.where("outcome = 'booked_new'").select("range")
        closed = made.unionByName(near.join(made, near["a"] == made["range"]).select(F.col("b").alias("range"))).distinct()
        placed = last.where("outcome like 'booked%'").select("AppointmentId").distinct()
        waiting = (last.where(F.col("outcome").isNull()).drop("outcome", "SlotId", "placed")
                   .join(closed.withColumn("closed", F.lit(True)), "range", "left").withColumn("full", F.col("full") | F.col("closed").isNotNull())
                   .join(placed.withColumn("placed", F.lit(True)), "AppointmentId", "left").withColumn("placed", F.coalesce("placed", F.lit(False)))
                   .drop("closed"))
    settled = rounds[0]
    for later in rounds[1:]:
        settled = settled.unionByName(later)
    number = F.when(F.col("outcome") == "booked_new", F.col("rank") + max_id(slots)).otherwise(F.col("SlotId"))
    outcomes = materialize(settled.join(ranges.drop("full"), "range").withColumn("SlotId", number).select(*RESULT), "reservation-outcomes")
    booked_ids = outcomes.filter(F.col("outcome") == "booked_existing").select(
        F.col("SlotId").alias("_sid"), F.col("AppointmentId").alias("_aid"))
    upd = slots.join(booked_ids, slots["Id"] == booked_ids["_sid"], "left")
    upd = (upd.withColumn("Status", F.when(F.col("_sid").isNotNull(), F.lit("booked")).otherwise(F.col("Status")))
           .withColumn("AppointmentId", F.coalesce(F.col("_aid"), F.col("AppointmentId")))
           .select(*slots.columns))
    created = outcomes.filter(F.col("outcome") == "booked_new").select(
        F.col("SlotId").alias("Id"), "ProviderId", "ServiceTypeId", "StartTime", "EndTime",
        F.lit("booked").alias("Status"), "AppointmentId")
    for c in slots.columns:
        if c not in created.columns:
            created = created.withColumn(c, F.lit(None).cast(slots.schema[c].dataType))
    return outcomes, upd.unionByName(created.select(*slots.columns))
