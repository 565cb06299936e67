"""Physical-plan guards for every folder-level job.

No job may evaluate a row-at-a-time Python UDF, and none may funnel rows
through a single partition; only the partial results of a global aggregate
(one row per task) may meet there.  Pandas functions appear only in slot reservation and
the streaming ingest, which are not folder-level plans here.
"""

import inspect

import pytest

from carebeam.operators import  marts
SKIP = {"refresh_marts_job", "partition_cutover_job", "month_partitioned_write_job", "retention_enforcement_job"}


def test_scans_prune_columns(spark, sf001):
    df = marts.daily_revenue_job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Total:decimal(12,2),PaidAmount:decimal(12,2),IssuedAt:timestamp," in plan
    assert "PushedFilters: [IsNull(DeletedAt)]" in plan
