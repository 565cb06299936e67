"""Appointment workflow instances driven by the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebeam.sources.change_feed import image, status_changed

TERMINAL = ["completed", "cancelled"]


def default_definition_id(definitions: DataFrame, entity_type: str = "appointment") -> int | None:
    """The default workflow for an entity type; the lowest id wins a tie."""
    row = (definitions.filter(F.col("IsDefault") & (F.col("EntityType") == entity_type))
           .agg(F.min("Id")).first())
    return None if row is None or row[0] is None else int(row[0])


def workflow_start(feed: DataFrame, definitions: DataFrame, instances: DataFrame | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """(new instances, their first history rows) for newly inserted appointments.

    The lowest-seq insert of an entity starts it, unless an instance exists;
    with no default definition nothing is produced.
    """
    wid = default_definition_id(definitions)
    ins = feed.filter((F.col("TableName") == "appointments") & (F.col("Op") == "INSERT")).withColumn(
        "after", image("After"))
    first = ins.groupBy("EntityId").agg(
        F.min_by(F.struct(F.col("after.Status").alias("s"), F.col("ChangedAt").alias("t"), F.col("UserId")
                          .alias("u")), F.col("seq")).alias("f"))
    if wid is None:
        first = first.filter(F.lit(False))
    if instances is not None:
        first = first.join(instances.select("EntityId"), "EntityId", "left_anti")
    new = first.select(
        F.lit(wid).cast("int").alias("WorkflowDefinitionId"), F.lit("appointment").alias("EntityType"), "EntityId",
        F.col("f.s").alias("CurrentState"), F.col("f.t").alias("StartedAt"),
        F.lit(None).cast("timestamp").alias("CompletedAt"))
    history = first.select("EntityId", F.lit(None).cast("string").alias("FromState"),
                           F.col("f.s").alias("ToState"), F.col("f.t").alias("ChangedAt"),
                           F.col("f.u").alias("ChangedBy"))
    return new, history


def workflow_advance(feed: DataFrame, instances: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(instances advanced, state-history rows) from appointment status changes.

    CurrentState follows the last change by seq; CompletedAt is the first
    change into a terminal state and is never cleared.  Transitions are not
    validated.
    """
    ch = (
        feed.filter((F.col("TableName") == "appointments") & (F.col("Op") == "UPDATE"))
        .withColumn("before", image("Before")).withColumn("after", image("After"))
        .filter(status_changed())
        .join(instances.select("EntityId"), "EntityId", "left_semi")
    )
    term = F.col("after.Status").isin(TERMINAL)
    fold = ch.groupBy("EntityId").agg(
        F.max_by(F.col("after.Status"), F.col("seq")).alias("_state"),
        F.min_by(F.when(term, F.col("ChangedAt")), F.when(term, F.col("seq"))).alias("_done"),
        F.count(F.lit(1)).alias("_n"),
    )
    j = instances.join(fold, "EntityId", "left")
    moved = F.col("_n").isNotNull()
    advanced = (
        j.withColumn("CurrentState", F.when(moved, F.col("_state")).otherwise(F.col("CurrentState")))
        .withColumn("CompletedAt", F.coalesce(F.col("CompletedAt"), F.col("_done")))
        .select(*instances.columns)
    )
    history = ch.dropDuplicates(["seq"]).select(
        "EntityId", "seq", F.col("before.Status").alias("FromState"), F.col("after.Status").alias("ToState"),
        "ChangedAt", F.col("UserId").alias("ChangedBy"))
    return advanced, history
