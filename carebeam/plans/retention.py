"""Retention over the landed tables: report (dry run) and purge."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carebeam.operators.lifecycle import (
    POLICY_DATASETS,
    RETENTION_AS_OF,
    enforce_retention,
    retention_purge,
    retention_report,
)
from carebeam.session import scratch_path
from carebeam.sources.tables import read_table, table_path


def policy_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Policy table name -> landed dataset, for the datasets present under base."""
    jvm = spark.sparkContext._jvm
    out = {}
    for policy, dataset in POLICY_DATASETS.items():
        p = jvm.org.apache.hadoop.fs.Path(table_path(base, dataset))
        if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            out[policy] = read_table(spark, base, dataset)
    return out


def retention_report_job(spark: SparkSession, base: str, as_of: str | datetime = RETENTION_AS_OF) -> DataFrame:
    return retention_report(policy_tables(spark, base), as_of)


def retention_purge_job(spark: SparkSession, base: str, as_of: str | datetime = RETENTION_AS_OF) -> DataFrame:
    return retention_purge(read_table(spark, base, "inbound_events"), as_of).select("Id", "CreatedAt")


def retention_enforcement_job(spark: SparkSession, base: str, as_of: str | datetime = RETENTION_AS_OF,
                              dry_run: bool = False) -> DataFrame:
    """Count, then (unless dry_run) store the kept rows of each table as a new
    snapshot under the shared folder; returns the per-table report."""
    out_root = None if dry_run else scratch_path(spark, "retention")
    return enforce_retention(policy_tables(spark, base), as_of, dry_run=dry_run, out_root=out_root)


# The enforcement report stated in SQL (DuckDB dialect), used to test the job.
RETENTION_ENFORCEMENT_SQL = """
SELECT 'InboundEvents' AS table_name,
       count(*) FILTER (WHERE CreatedAt < TIMESTAMPTZ '2025-11-17 00:00:00+00') AS deleted_count,
       TIMESTAMPTZ '2025-11-17 00:00:00+00' AS cutoff
FROM inbound_events
"""
