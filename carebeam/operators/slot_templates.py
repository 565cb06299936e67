"""Bookable slots from providers' weekly working hours.

A template says on which weekday a provider works, from when to when, and how
long a visit takes.  It yields candidates back to back.  Those that meet a
blackout or a slot that the provider already has are left out by a join.  Of the
rest, one provider's candidates of one day are gone through by start: each is
opened unless it meets one opened before it.  Templates end on the day they
begin, so days don't touch each other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebeam.functions.timeutil import MICROS_PER_DAY, date_lit, utc_date
from carebeam.operators.ids import assign_ids, max_id
from carebeam.sources.snapshots import write_version

MICROS_PER_MINUTE = 60_000_000


def _minutes(clock: str) -> Column:
    """Minutes since midnight of a time such as '08:30'."""
    hours_minutes = F.split(clock, ":")
    return hours_minutes[0].cast("int") * 60 + hours_minutes[1].cast("int")


def candidate_slots(templates: DataFrame, from_date: str | date, to_date: str | date) -> DataFrame:
    """ProviderId, TemplateId, Day, StartTime and EndTime of every slot the templates have room for; both dates count.

    templates: Id, ProviderId, DayOfWeek (0 is Sunday), StartTime and EndTime
    (hours and minutes, UTC) and SlotDuration in minutes.
    """
    days = F.sequence(date_lit(from_date), date_lit(to_date))
    length = F.col("SlotDuration")
    first, last = _minutes("StartTime"), _minutes("EndTime") - length
    start = F.unix_date("Day") * F.lit(MICROS_PER_DAY) + F.col("minute").cast("long") * F.lit(MICROS_PER_MINUTE)
    return (templates.where((length > 0) & (first <= last))
            .select("ProviderId", F.col("Id").alias("TemplateId"), length.alias("length"), F.sequence(first, last, length).alias("minutes"),
                    F.explode(F.filter(days, lambda day: F.dayofweek(day) - 1 == F.col("DayOfWeek"))).alias("Day"))
            .withColumn("minute", F.explode("minutes"))
            .select("ProviderId", "TemplateId", "Day", F.timestamp_micros(start).alias("StartTime"),
                    F.timestamp_micros(start + F.col("length").cast("long") * F.lit(MICROS_PER_MINUTE)).alias("EndTime")))


def _opened(candidates: Column) -> Column:
    """Of candidates in order of start, those that begin when the ones opened before have ended."""
    def add(state: Column, slot: Column) -> Column:
        free = state["until"].isNull() | (slot["StartTime"] >= state["until"])
        return F.when(free, F.struct(slot["EndTime"].alias("until"), F.concat(state["slots"], F.array(slot)).alias("slots"))).otherwise(state)

    none = F.struct(F.lit(None).cast("timestamp").alias("until"), F.slice(candidates, 1, 0).alias("slots"))
    return F.aggregate(candidates, none, add, lambda state: state["slots"])


def _days_taken(ranges: DataFrame, from_date: str | date, to_date: str | date) -> DataFrame:
    """Ranges (ProviderId, StartTime, EndTime) listed under each day of the period that they touch; empty and reversed ones under none."""
    first = F.greatest(utc_date(F.col("StartTime")), date_lit(from_date))
    last = F.least(utc_date(F.timestamp_micros(F.unix_micros("EndTime") - 1)), date_lit(to_date))
    return (ranges.where((F.col("EndTime") > F.col("StartTime")) & (first <= last))
            .select("ProviderId", F.explode(F.sequence(first, last)).alias("Day"), "StartTime", "EndTime"))


def generate_slots(templates: DataFrame, blackouts: DataFrame, slots: DataFrame, from_date: str | date, to_date: str | date) -> DataFrame:
    """ProviderId, StartTime, EndTime, TemplateId and Status of the slots to open.

    blackouts: ProviderId, StartTime, EndTime.  Existing slots block their time
    whatever their status, unless they are deleted.  Ranges are half-open, and
    empty or reversed ones block nothing.
    """
    times = ["ProviderId", "StartTime", "EndTime"]
    taken = slots.where(F.col("DeletedAt").isNull()).select(*times).unionByName(blackouts.select(*times))
    c, t = candidate_slots(templates, from_date, to_date).alias("c"), _days_taken(taken, from_date, to_date).alias("t")
    meets = ((F.col("c.ProviderId") == F.col("t.ProviderId")) & (F.col("c.Day") == F.col("t.Day"))
             & (F.col("c.StartTime") < F.col("t.EndTime")) & (F.col("t.StartTime") < F.col("c.EndTime")))
    # Spark takes exploded rows for as few as those they come from, so without the hint it may broadcast them.
    free = c.join(t.hint("merge"), meets, "left_anti")
    # A day's templates bound how many candidates meet here.
    days = (free.groupBy("ProviderId", "Day")
            .agg(F.sort_array(F.collect_list(F.struct("StartTime", "TemplateId", "EndTime"))).alias("candidates")))
    return (days.select("ProviderId", F.explode(_opened(F.col("candidates"))).alias("slot"))
            .select("ProviderId", "slot.StartTime", "slot.EndTime", "slot.TemplateId", F.lit("available").alias("Status")))


def open_slots(templates: DataFrame, blackouts: DataFrame, slots: DataFrame, from_date: str | date, to_date: str | date,
               out_root: str) -> dict[str, str]:
    """Stores the new slots, numbered after all existing ones, and the slot table with them; returns both paths."""
    new = assign_ids(generate_slots(templates, blackouts, slots, from_date, to_date), max_id(slots), ["ProviderId", "StartTime"])
    path = write_version(new, f"{out_root}/opened_slots")
    stored = slots.sparkSession.read.parquet(path).drop("TemplateId")
    return {"opened_slots": path,
            "provider_time_slots": write_version(slots.unionByName(stored, allowMissingColumns=True), f"{out_root}/provider_time_slots")}
