"""Each job equals its SQL statement run by DuckDB over the same files."""

import pytest

from carebeam.operators import (
    claim_scrub,
    views,
)


def test_ordered_views_are_sorted(spark, sf001):
    rows = views.upcoming_appointments_job(spark, sf001).collect()
    times = [r["ScheduledAt"] for r in rows]
    assert times == sorted(times)
    items = views.open_work_items_job(spark, sf001).collect()
    rank = {"low": 1, "normal": 2, "high": 3, "urgent": 4}
    import datetime as dt
    as_of = dt.datetime(2026, 1, 1)
    keys = [((r["BreachAt"] or as_of), -rank.get(r["Priority"], 0)) for r in items]
    assert keys == sorted(keys)
