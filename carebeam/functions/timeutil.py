"""Zone-independent time helpers.

Day and month buckets are UTC by definition.  They are computed from the
instant itself (microseconds since the epoch), so the result does not
depend on the caller's session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def parse_instant(value: str | datetime | None) -> datetime | None:
    """Parse an ISO-8601 instant; a naive value is taken as UTC."""
    if value is None:
        return None
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal for an instant (ISO string or datetime)."""
    return F.lit(parse_instant(value))


def date_lit(value: str | date) -> Column:
    if isinstance(value, str):
        value = date.fromisoformat(value[:10])
    return F.lit(value)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    day = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def utc_month(ts: Column) -> Column:
    """Month label yyyyMM of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyyMM")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed seconds from earlier to later, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(ts) + secs.cast("long") * F.lit(1_000_000))
