"""Tables that streams keep current: any order of arrival, restarts, late and repeated rows, and compaction."""

from __future__ import annotations

import json
import os
import time

import pytest
from conftest import log_line
from fixtures import AGENTS, RANGES, RANGES_SCHEMA, RULES, RULES_SCHEMA
from pyspark.sql import functions as F

from trafficlens.operators.agents import load_rules
from trafficlens.plans import logjobs
from trafficlens.plans.etl import VisitTables, read_quarantine, read_visits
from trafficlens.sources.tables import ORDER_MESSAGES
from trafficlens.streaming import orders


def _line(minute: int, url: str, status: str = "200") -> str:
    return log_line("192.0.2.7", f"06/May/2024:08:{minute:02d}:00 +0800", url, AGENTS[1][0], status=status)


# Made-up log files: the same visits recur in several files, with older and newer lines, and some lines are bad.
FILES = {
    "20240506/a.log": [_line(5, "/x"), _line(1, "/y"), "", "broken\r"],
    "20240506/b.log": [_line(9, "/x", "304"), _line(1, "/y", "500"), ""],
    "20240506/c.log": [_line(2, "/x", "404"), _line(3, "/z") + "\r"],
    "20240101/old.log": [_line(7, "/x")],
    "20240507/bad.log": ["not a line", "not a line"],
    "20240508/empty.log": [],
}


def _put(root: str, name: str) -> None:
    os.makedirs(os.path.join(root, os.path.dirname(name)), exist_ok=True)
    with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
        fh.writelines(f"{line}\n" for line in FILES[name])


@pytest.fixture()
def lookups(spark, scratch):
    """A folder with the range and rule tables."""
    spark.createDataFrame(RANGES, RANGES_SCHEMA).write.parquet(f"{scratch}/tables/ip_ranges.parquet")
    spark.createDataFrame(RULES, RULES_SCHEMA).withColumn("priority", F.col("priority").cast("int")).write.parquet(f"{scratch}/tables/ua_rules.parquet")
    return f"{scratch}/tables"


def _rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_log_files_replace_every_day_found(spark, scratch, lookups):
    root, tables = os.path.join(scratch, "logs"), VisitTables.beside(os.path.join(scratch, "out"))
    for name in FILES:
        _put(root, name)
    visits = logjobs.log_files_etl(spark, lookups, root, tables=tables)
    assert sorted((r.day, r.url, r.status) for r in visits.collect()) == [
        ("20240101", "/x", "200"), ("20240506", "/x", "304"), ("20240506", "/y", "500"), ("20240506", "/z", "200"),
    ]
    bad = sorted((r.day, r.file, r.value) for r in read_quarantine(spark, tables.quarantine).collect())
    assert bad == [("20240506", "a.log", ""), ("20240506", "a.log", "broken"), ("20240506", "b.log", ""), *[("20240507", "bad.log", "not a line")] * 2]
    # The day's files now hold no visit; a day that has no directory any more keeps its rows.
    again = os.path.join(scratch, "again")
    FILES["20240101/none.log"] = [""]
    _put(again, "20240101/none.log")
    del FILES["20240101/none.log"]
    logjobs.log_files_etl(spark, lookups, again, tables=tables)
    assert {r.day for r in read_visits(spark, tables.visits).collect()} == {"20240506"}
    with pytest.raises(Exception, match="(?i)does not exist|not found"):
        logjobs.log_files_etl(spark, lookups, os.path.join(scratch, "nowhere"))


def _order(orderid: str | None, time_: str, fee: str = "1") -> str:
    return json.dumps({"time": time_, "userid": "7", "courseid": "1", "fee": fee, "flag": "1"} | ({"orderid": orderid} if orderid else {}))


def test_archive_keeps_the_earliest_copy(spark, scratch):
    # Made-up messages (second of arrival at the broker, value); a copy of "a" has another day.
    messages = [(30, _order("a", "202405060001")), (20, _order("b", "202405060001", "5")), (40, _order(None, "202405060001")), (41, _order(None, "202405060001")),
                (10, _order("a", "202401010001", "9")), (50, _order("b", "202405070001")), (60, "{bad")]
    rows = [("course_orders", 0, at, None, "k", value) for at, value in messages]
    want = [("20240101", "a", 9), ("20240506", "b", 5), ("20240506", "", 1), ("20240506", "", 1)]
    for run, batches in enumerate(([rows], [rows[:3], rows[3:6], rows[6:]], [[r] for r in reversed(rows)])):
        folder = f"{scratch}/{run}"
        for batch in batches:
            frame = spark.createDataFrame(batch, ORDER_MESSAGES).withColumn("ts", F.timestamp_seconds(F.col("offset")))
            frame.coalesce(1).write.mode("append").parquet(f"{folder}/in")
            time.sleep(0.1)
            source = spark.readStream.schema(ORDER_MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
            orders.start_order_archive(source, f"{folder}/orders", f"{folder}/bad", f"{folder}/ckpt", available_now=True).awaitTermination()
        found = orders.read_order_archive(spark, f"{folder}/orders")
        assert sorted((r.day, r.orderid or "", r.paid_fee) for r in found.collect()) == sorted(want)
        assert [r.reason for r in spark.read.parquet(f"{folder}/bad").collect()] == ["bad_json"]
