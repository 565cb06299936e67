"""Outbox dead-lettering.

Moving an event is an inner join (the letters) and an anti-join (the
remaining outbox), both on the event id, so the outbox is rewritten
without ever being collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEAD_LETTER_THRESHOLD = 10

LETTER_COLUMNS = ["OriginalEventId", "EventType", "AggregateType", "AggregateId", "Payload", "ErrorMessage",
                  "RetryCount", "LastStatus", "CorrelationId"]


def _letters(events: DataFrame, error) -> DataFrame:
    return events.select(
        F.col("Id").alias("OriginalEventId"), "EventType", "AggregateType", "AggregateId", "Payload",
        error.alias("ErrorMessage"), "RetryCount", F.col("Status").alias("LastStatus"), "CorrelationId")


def dead_letter_move(outbox: DataFrame, moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move listed events (Id, error) whatever their status.

    A supplied error overrides the stored one; unknown ids do nothing.
    Returns (dead letters, remaining outbox).
    """
    m = moves.groupBy(F.col("Id").alias("_mid")).agg(F.max("error").alias("_err"))
    hit = outbox.join(m, outbox["Id"] == m["_mid"], "inner")
    letters = _letters(hit, F.coalesce(F.col("_err"), F.col("ErrorMessage")))
    remaining = outbox.join(m, outbox["Id"] == m["_mid"], "left_anti")
    return letters, remaining


def should_dead_letter(threshold: int = DEAD_LETTER_THRESHOLD):
    """False, never null, for an event without a status or a count."""
    return F.coalesce((F.col("Status") == "failed") & (F.col("RetryCount") >= threshold), F.lit(False))


def dead_letter_route(updated: DataFrame, threshold: int = DEAD_LETTER_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Route updated events that failed at least `threshold` times.

    Only updates route; inserts never do.  Returns (dead letters, the
    updated events that stay in the outbox).
    """
    move = should_dead_letter(threshold)
    return _letters(updated.filter(move), F.col("ErrorMessage")), updated.filter(~move)
