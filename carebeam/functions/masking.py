"""Masks for identifying columns.

Each mask keeps a null as null and counts characters, not bytes.  These
masks hide most of a value from casual reading; they reveal names of up
to two characters and record numbers of up to four, so they are not an
anonymisation method.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_name(s: Column) -> Column:
    """'' -> '.', 'A' -> 'A.', 'Alice' -> 'A***e': first and last character kept."""
    n = F.length(s)
    middle = F.repeat(F.lit("*"), F.greatest(n - 2, F.lit(0)))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(n <= 1, F.concat(s, F.lit(".")))
        .otherwise(F.concat(F.substring(s, 1, 1), middle, F.substring(s, -1, 1)))
    )


def mask_email(e: Column) -> Column:
    """Mask the part before the first '@'; the '@' and the domain are kept."""
    at = F.instr(e, "@")
    local = F.substring_index(e, "@", 1)
    domain = F.substr(e, at)
    short = F.concat(F.substring(local, 1, 1), F.lit("*"))
    masked_local = F.when(F.length(local) <= 2, short).otherwise(mask_name(local))
    return (
        F.when(e.isNull(), F.lit(None).cast("string"))
        .when(at == 0, mask_name(e))
        .otherwise(F.concat(masked_local, domain))
    )


def mask_phone(p: Column) -> Column:
    """'***-***-' and the last two digits once every non-digit is removed."""
    digits = F.regexp_replace(p, "[^0-9]", "")
    return F.when(p.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("***-***-"), F.right(digits, F.lit(2)))
    )


def mask_mrn(m: Column) -> Column:
    """First two characters, max(0, length - 4) stars, last two characters."""
    stars = F.repeat(F.lit("*"), F.greatest(F.length(m) - 4, F.lit(0)))
    return F.when(m.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.left(m, F.lit(2)), stars, F.right(m, F.lit(2)))
    )
