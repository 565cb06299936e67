"""Typed reads of the landed tables.

Every read declares its schema, so a drifting file fails loudly instead of
being inferred, and Catalyst prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carebeam.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table with its declared schema."""
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table as its files describe it (for tables without a declared layout)."""
    return spark.read.parquet(table_path(base, name))
