"""Plan shape of the batch jobs: JVM-only expressions, no cartesian products, pushed-down scans."""

import os

import pytest

from furrow.plans import  ingest


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = ingest.run_validate_readings(spark, os.path.join(data_dir, "sf0.001")).select("post_id", "accepted")
    plan = plan_text(df)
    assert "ReadSchema: struct<post_id:bigint,body:string>" in plan
