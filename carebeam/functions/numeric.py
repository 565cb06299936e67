"""Exact decimal helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_2dp(part: Column, whole: Column) -> Column:
    """round(100 * part / whole, 2), halves away from zero, as decimal(10,2).

    Computed in integer hundredths, floor((20000 * part + whole) / (2 * whole)),
    so no binary fraction or intermediate rounding can move a tie.  Null
    when whole is 0 or null.  Both inputs are non-negative counts.
    """
    num = (F.lit(20000) * part.cast("long") + whole.cast("long")).cast("decimal(38,0)")
    den = (F.lit(2) * whole.cast("long")).cast("decimal(38,0)")
    hundredths = ((num - num % den) / den).cast("decimal(38,0)")
    return F.when(whole > 0, (hundredths / F.lit(100)).cast("decimal(10,2)"))


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))
