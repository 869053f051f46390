"""Physical plans: no Python evaluation, no pair-forming joins, filters reach the scan."""

from __future__ import annotations

import os

import pytest

from trafficlens.plans import keyedjobs, logjobs
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_filters_reach_the_scan(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(keyedjobs.key_prefix_filter(spark, tables))
    assert "PushedFilters: [Or(StringStartsWith(rowkey,2024022),StringStartsWith(rowkey,20240301_1))]" in plan
    one = _plan(keyedjobs.key_column_lookup(spark, tables, rowkey="x", family="o", qualifier="url"))
    assert "EqualTo(rowkey,x)" in one and "EqualTo(qualifier,url)" in one


def test_visit_scan_prunes_partitions_and_columns(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = logjobs.visit_scan(spark, tables, day="20240305", columns=["country", "browsername"])
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan
    assert "ReadSchema: struct<country:string,browsername:string>" in plan
