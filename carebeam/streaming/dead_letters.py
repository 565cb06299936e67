"""Streaming dead-letter routing of outbox updates.

Each micro-batch of updated outbox rows is split in two: rows that failed
at least the threshold number of times go to the dead-letter table, the
rest to the outbox.  Both writes are keyed by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carebeam.operators.outbox import DEAD_LETTER_THRESHOLD, dead_letter_route
from carebeam.streaming.common import write_batch


def start(updates: DataFrame, out_root: str, checkpoint: str, threshold: int = DEAD_LETTER_THRESHOLD,
          trigger_available_now: bool = True):
    """updates is a streaming DataFrame of outbox rows that were updated."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        b = batch.cache()
        letters, remaining = dead_letter_route(b, threshold)
        write_batch(letters, f"{out_root}/dead_letters", batch_id)
        write_batch(remaining, f"{out_root}/outbox", batch_id)
        b.unpersist()

    w = updates.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger_available_now else w
    return w.start()
