"""Jobs over many orders and requests read and move each row a bounded number of times."""

from __future__ import annotations

import os

import pyarrow as pa
from conftest import log_line
from fixtures import LINES_SCHEMA, RANGES, RANGES_SCHEMA, RULES, RULES_SCHEMA, SAMPLE, sample_lines

from trafficlens.operators.logs import kept_lines
from trafficlens.operators.recommend import best_courses
from trafficlens.operators.sessions import session_steps
from trafficlens.plans import etl


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_the_best_scores_of_a_buyer_leave_the_task():
    others = [f"c{i:02d}" for i in range(40)]
    bought = pa.table({"userid": ["a", "a", "b"], "courseid": ["x", "y", "x"]})
    similar = pa.table({
        "courseid": ["x"] * 40 + ["y", "y"], "other": [*others, "c00", "x"],
        "billionths": [*range(1000, 1400, 10), 5000, 9000], "rest": [0] * 40 + [999_999_999, 0],
    }).cast(pa.schema([("courseid", pa.string()), ("other", pa.string()), ("billionths", pa.int64()), ("rest", pa.int64())]))
    found = best_courses(2)(bought, similar).to_pylist()
    assert [tuple(r.values()) for r in found] == [
        ("a", "c00", 6000, 999_999_999), ("a", "c39", 1390, 0), ("b", "c39", 1390, 0), ("b", "c38", 1380, 0),
    ]


def test_session_steps_need_no_join(spark):
    rows = [
        ("20240506", "access.log", i, log_line("192.0.2.1", f"06/May/2024:{time} +0800", url, "agent"))
        for i, (time, url) in enumerate([("08:00:00", "/b"), ("08:01:00", "/a"), ("08:01:00", "/b"), ("10:00:00", "/b"), ("10:01:00", "/a")])
    ]
    steps = session_steps(kept_lines(spark.createDataFrame(rows, LINES_SCHEMA)), ["/a", "/b"])
    assert [r.reached for r in steps.orderBy("session_start").collect()] == [2, 1]
    assert "Join" not in _plan(steps)


def test_finished_visits_are_not_shuffled_by_day(spark, scratch, monkeypatch):
    spark.createDataFrame(RANGES, RANGES_SCHEMA).write.parquet(f"{scratch}/ranges")
    written = []
    monkeypatch.setattr(etl, "overwrite_days", lambda df, path, empty=(): written.append((path, _plan(df), df.count())))
    ranges, rules = spark.read.parquet(f"{scratch}/ranges"), spark.createDataFrame(RULES, RULES_SCHEMA)
    tables = etl.VisitTables.beside(scratch)
    etl.run_etl(spark, spark.createDataFrame(sample_lines(), LINES_SCHEMA), ranges, rules, tables)
    (plan, count), = [(plan, count) for path, plan, count in written if path == tables.visits]
    assert count == len(SAMPLE) and "Rebalance" not in plan and "Repartition" not in plan
