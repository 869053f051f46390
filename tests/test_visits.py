"""Visit keys, deduplication, the daily ETL table and the reports built on it."""

from __future__ import annotations

import zlib

from conftest import log_line
from fixtures import AGENTS, LINES_SCHEMA, RANGES, RANGES_SCHEMA, RULES, RULES_SCHEMA, sample_lines
from pyspark.sql import functions as F

from trafficlens.operators import logs
from trafficlens.operators.agents import load_rules
from trafficlens.operators.visits import build_visits, dedup_visits, rowkey, rowkey_collisions
from trafficlens.plans.etl import VisitTables, read_quarantine, read_visits, run_etl
from trafficlens.plans.reportjobs import browser_rows, day_reports


def test_crc_keys(spark):
    texts = ["", "123456789", "中国"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.k for r in df.select(rowkey(F.lit("d"), F.col("t"), F.lit(""), F.lit(""), F.lit("")).alias("k")).collect()]
    assert got == ["d_0", "d_3421780262", "d_737014929"]
    assert got[1] == f"d_{zlib.crc32(b'123456789')}"


def _inputs(spark, rows):
    return (
        spark.createDataFrame(rows, LINES_SCHEMA),
        spark.createDataFrame(RANGES, RANGES_SCHEMA),
        spark.createDataFrame(RULES, RULES_SCHEMA),
    )


def test_sample_day_distributions(spark):
    lines, ranges, rules = _inputs(spark, sample_lines())
    visits = build_visits(spark, logs.kept_lines(lines), ranges, load_rules(rules))
    assert visits.count() == 8
    reports = {(r.report, r.name1, r.name2): r.ct for r in day_reports(visits).collect()}
    assert {k[1:]: v for k, v in reports.items() if k[0] == "region"} == {
        ("中国", "北京市"): 3, ("中国", "浙江省"): 2, ("中国", "福建省"): 1, ("中国", "广东省"): 1, ("乌克兰", "unknown"): 1}
    assert {k[1]: v for k, v in reports.items() if k[0] == "browser"} == {
        "Chrome": 4, "Firefox": 2, "Safari": 1, "sogou spider": 1}
    ranks = [(r.rank, r.name1) for r in day_reports(visits).where("report = 'browser'").orderBy("rank").collect()]
    assert ranks[:2] == [(1, "Chrome"), (2, "Firefox")] and [r for r, _ in ranks] == [1, 2, 3, 4]
    keyed = {r.url: r.rowkey for r in visits.collect()}
    want = zlib.crc32(("-" + "/courses/12%20beta" + "192.0.2.131" + AGENTS[1][0]).encode())
    assert keyed["/courses/12%20beta"] == f"20240506_{want}"


def test_repeats_and_survivor(spark):
    rows = sample_lines()
    ua = AGENTS[5][0]
    later = log_line("198.51.100.200", "06/May/2024:09:00:11 +0800", "/courses/7", ua, status="304")
    rows += [("20240506", "access.log", 11, later), ("20240506", "access.log", 12, later),
             ("20240507", "access.log", 1, rows[0][3]),
             ("20240506", "access.log", 13, ""), ("20240506", "access.log", 14, '1.2.3.4 - - [x] "-"'),
             ("20240506", "access.log", 15, log_line("192.0.2.10", "30/Feb/2024:00:00:21 +0800", "/x", ua)),
             ("20240506", "access.log", 16, log_line("192.0.2.11", "06/May/2024:00:00:21 +0800", "/e", ""))]
    lines, ranges, rules = _inputs(spark, rows)
    visits = build_visits(spark, logs.kept_lines(lines), ranges, load_rules(rules))
    by_day = {r.day: r["count"] for r in visits.groupBy("day").count().collect()}
    assert by_day == {"20240506": 9, "20240507": 1}
    survivor = visits.where("day = '20240506' and url = '/courses/7' and browsername = 'Firefox'").first()
    assert survivor.status == "304" and survivor.formattime == "202405060900"
    empty_agent = visits.where("url = '/e'").first()
    assert (empty_agent.browsername, empty_agent.osname) == ("unknown", "unknown")
    once = dedup_visits(logs.kept_lines(lines))
    twice = dedup_visits(once.withColumn("file", F.lit("x")))
    assert sorted(once.drop("ts").collect()) == sorted(twice.drop("ts", "file").collect())
    assert rowkey_collisions(logs.kept_lines(lines)).count() == 0


def test_etl_replaces_only_its_days(spark, scratch):
    tables = VisitTables.beside(scratch)
    ranges = spark.createDataFrame(RANGES, RANGES_SCHEMA)
    rules = spark.createDataFrame(RULES, RULES_SCHEMA)
    day1 = sample_lines("20240506") + [("20240506", "access.log", 99, "")]
    day2 = sample_lines("20240507")
    run_etl(spark, spark.createDataFrame(day1 + day2, LINES_SCHEMA), ranges, rules, tables)
    assert read_visits(spark, tables.visits).count() == 16
    assert read_quarantine(spark, tables.quarantine).select("reason").collect()[0].reason == "blank"
    # Rerun one day with fewer lines: that day shrinks, the other stays.
    run_etl(spark, spark.createDataFrame(day1[:3], LINES_SCHEMA), ranges, rules, tables)
    counts = {r.day: r["count"] for r in read_visits(spark, tables.visits).groupBy("day").count().collect()}
    assert counts == {"20240506": 3, "20240507": 8}
    # Same input again gives the same table.
    before = sorted(read_visits(spark, tables.visits).collect())
    run_etl(spark, spark.createDataFrame(day1[:3], LINES_SCHEMA), ranges, rules, tables)
    assert sorted(read_visits(spark, tables.visits).collect()) == before
    only = read_visits(spark, tables.visits, day="20240507", columns=["country", "province", "browsername"])
    assert only.columns == ["country", "province", "browsername"] and only.count() == 8
    rows = {(r.browser, r.cnt) for r in browser_rows(read_visits(spark, tables.visits, day="20240507")).collect()}
    assert ("Chrome", 4) in rows


def test_rerun_replaces_days_that_come_out_empty(spark, scratch):
    tables = VisitTables.beside(scratch)
    ranges, rules = spark.createDataFrame(RANGES, RANGES_SCHEMA), spark.createDataFrame(RULES, RULES_SCHEMA)
    run = lambda rows: run_etl(spark, spark.createDataFrame(rows, LINES_SCHEMA), ranges, rules, tables)
    days = lambda df: {r.day: r["count"] for r in df.groupBy("day").count().collect()}
    blank = [("20240506", "access.log", 99, "")]
    run(sample_lines() + blank + sample_lines("20240507"))
    run(sample_lines())  # corrected input: nothing to reject any more
    assert days(read_quarantine(spark, tables.quarantine)) == {}
    run(blank)  # nothing to keep
    assert days(read_visits(spark, tables.visits)) == {"20240507": 8}
    assert days(read_quarantine(spark, tables.quarantine)) == {"20240506": 1}
