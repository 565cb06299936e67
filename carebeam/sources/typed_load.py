"""Conforming landed rows to a declared table layout.

A file's own columns are taken as given; the declared layout decides the
order and types.  Values are converted with `try_cast`, so a value that
cannot take its type sends the row to quarantine instead of failing the
job.  A column absent from the input takes its declared default; an
explicit null is kept.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carebeam.functions.timeutil import ts_lit
from carebeam.schemas import DEFAULTS, ENUM_COLUMNS, ENUMS, TABLES

AS_OF = "2026-01-01T00:00:00Z"

# Columns dropped from the final layout, per table.
LEGACY_COLUMNS = {
    "patients": ["EmergencyContact", "Address", "InsuranceInfo"],
    "providers": ["ServicesOffered", "AvailabilitySchedule"],
}


def _default(table: str, name: str, dtype, as_of) -> Column:
    d = DEFAULTS.get(table, {}).get(name)
    if d is None:
        return F.lit(None).cast(dtype)
    if d == "now":
        return ts_lit(as_of).cast(dtype)
    return F.lit(d).cast(dtype)


def typed_load(raw: DataFrame, table: str, schema: StructType | None = None,
               as_of: str | datetime = AS_OF) -> tuple[DataFrame, DataFrame]:
    """(conformed rows, quarantined rows with `reason`)."""
    schema = schema or TABLES[table]
    present = set(raw.columns)
    casts, failures = [], []
    for f in schema.fields:
        if f.name in present:
            v = F.col(f.name).try_cast(f.dataType) if raw.schema[f.name].dataType != f.dataType \
                else F.col(f.name)
            casts.append(v.alias(f.name))
            failures.append(F.when(F.col(f.name).isNotNull() & v.isNull(), F.lit(f.name)))
        else:
            casts.append(_default(table, f.name, f.dataType, as_of).alias(f.name))
    bad = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
    tagged = raw.withColumn("_bad", bad)
    ok = tagged.filter(F.size("_bad") == 0).select(*casts)
    quarantined = tagged.filter(F.size("_bad") > 0).withColumn(
        "reason", F.concat(F.lit("type: "), F.array_join("_bad", ","))).drop("_bad")
    return ok, quarantined


def migrate_snapshot(old: DataFrame, table: str, as_of: str | datetime = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Rewrite an old-layout snapshot to the final layout.

    Legacy columns are dropped, added columns take their defaults, and
    text columns that became enums keep only known labels.  Returns the new
    snapshot and the rejected rows in their old layout, each with its
    `reason`: an unknown label, or a value that cannot take its type.
    """
    keep = old.drop(*[c for c in LEGACY_COLUMNS.get(table, []) if c in old.columns])
    unknown = F.lit(False)
    for (t, c), enum in ENUM_COLUMNS.items():
        if t == table and c in keep.columns:
            unknown = unknown | (F.col(c).isNotNull() & ~F.col(c).cast("string").isin(ENUMS[enum]))
    conformed, bad_types = typed_load(keep.filter(~unknown), table, as_of=as_of)
    return conformed, bad_types.unionByName(keep.filter(unknown).withColumn("reason", F.lit("unknown enum label")))


def load_typed(spark, path: str, table: str, fmt: str = "parquet", options: dict[str, str] | None = None,
               as_of: str | datetime = AS_OF, declared: StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Read a landed file and conform it to the table's declared layout.

    Text formats are read as text, never with inferred types, so every value
    reaches `typed_load` and a bad value is quarantined rather than silently
    nulled: JSON with a declared all-text schema of the table's columns
    (matched by name), CSV by its header's names with type inference off.
    `declared` is the file's own layout where that is known, such as that of an
    older extract.  Without it, Parquet is read as its files describe it.
    """
    from pyspark.sql.types import StringType as _S, StructField as _F, StructType as _T
    reader = spark.read.options(**(options or {}))
    if declared is not None:
        raw = reader.schema(declared).format(fmt).load(path)
    elif fmt == "parquet":
        raw = reader.parquet(path)
    elif fmt == "csv":
        raw = reader.option("inferSchema", "false").csv(path)
    else:
        text = _T([_F(f.name, _S()) for f in TABLES[table].fields])
        raw = reader.schema(text).format(fmt).load(path)
    return typed_load(raw, table, as_of=as_of)
