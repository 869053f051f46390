"""Log text files, failed reruns, and the Parquet export target."""

from __future__ import annotations

import os

import pytest
from fixtures import LINES_SCHEMA, RANGES, RANGES_SCHEMA, RULES, RULES_SCHEMA, sample_lines

from trafficlens.operators.agents import load_rules
from trafficlens.plans.etl import VisitTables, read_visits, run_etl
from trafficlens.plans.reportjobs import top_regions
from trafficlens.sources import export


def test_failed_run_keeps_previous_day(spark, scratch):
    tables = VisitTables.beside(scratch)
    ranges = spark.createDataFrame(RANGES, RANGES_SCHEMA)
    rules = spark.createDataFrame(RULES, RULES_SCHEMA)
    run_etl(spark, spark.createDataFrame(sample_lines(), LINES_SCHEMA), ranges, rules, tables)
    before = sorted(read_visits(spark, tables.visits).collect())
    overlapping = spark.createDataFrame(RANGES + [(RANGES[0][0] + 5, RANGES[0][1] + 5, "x", "y")], RANGES_SCHEMA)
    with pytest.raises(ValueError):
        run_etl(spark, spark.createDataFrame(sample_lines()[:2], LINES_SCHEMA), overlapping, rules, tables)
    assert sorted(read_visits(spark, tables.visits).collect()) == before


def test_replace_day_keeps_other_days(spark, scratch):
    # Made-up export rows for the test, including a repeated row, a null count and an odd name.
    current = spark.createDataFrame(
        [("20240301", "Chrome", 5), ("20240301", "Chrome", 5), ("20240302", "curl ", None), ("20240302", "IE", 1)],
        "day string, browser string, cnt int",
    )
    fresh = spark.createDataFrame([("20240302", "Edge", 7), ("20240302", "x" * 150, 2)], "day string, browser string, cnt long")
    out = export.replace_day_folder(spark, current, fresh, "20240302", os.path.join(scratch, "v1"))
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted([("20240301", "Chrome", 5), ("20240301", "Chrome", 5), ("20240302", "Edge", 7),
                          ("20240302", "x" * 100, 2)])
    again = export.replace_day_folder(spark, out, fresh, "20240302", os.path.join(scratch, "v2"))
    assert sorted(tuple(r) for r in again.collect()) == got
