"""Order streams: per-batch metrics, running totals, restart from checkpoint, dedup."""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import functions as F

from trafficlens.sources.tables import ORDER_MESSAGES
from trafficlens.streaming import orders as streams


def _msg(time_, flag, fee, orderid):
    return json.dumps({"time": time_, "userid": "7", "courseid": "1", "fee": fee, "flag": flag, "orderid": orderid})


# Two made-up micro-batches of order messages.
BATCH0 = [("201901300001", "1", "100", "o1"), ("201901300002", "0", "50", "o2"), ("201901310001", "0", "70", "o3")]
BATCH1 = [("201901300003", "1", "25", "o4"), ("201901290001", "1", "5", "o5"), ("201901300001", "1", "100", "o1")]
REJECTS = ["{bad", json.dumps({"time": "201901300009", "fee": "1"})]


def _drop(spark, folder, rows, first_offset):
    data = [("course_orders", 0, first_offset + i, None, "k", v) for i, v in enumerate(rows)]
    df = spark.createDataFrame(data, ORDER_MESSAGES).withColumn("ts", F.timestamp_seconds(F.col("offset")))
    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)  # file streams take files in modification-time order


def _source(spark, folder):
    return spark.readStream.schema(ORDER_MESSAGES).option("maxFilesPerTrigger", 1).parquet(folder)


def test_batches_totals_and_restart(spark, scratch):
    src = os.path.join(scratch, "in")
    _drop(spark, src, [_msg(*r) for r in BATCH0] + REJECTS, 0)
    _drop(spark, src, [_msg(*r) for r in BATCH1], 100)

    q = streams.start_batch_metrics(_source(spark, src), f"{scratch}/batches", f"{scratch}/ck1", available_now=True)
    q.awaitTermination()
    got = {(r.batch_id, r.day): (r.paid_orders, r.revenue) for r in streams.read_batch_metrics(spark, f"{scratch}/batches").collect()}
    assert got == {(0, "20190130"): (1, 100), (0, "20190131"): (0, 0), (1, "20190130"): (2, 125), (1, "20190129"): (1, 5)}

    q = streams.start_quarantine(_source(spark, src), f"{scratch}/rejects", f"{scratch}/ck2", available_now=True)
    q.awaitTermination()
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect())
    assert reasons == ["bad_json", "no_flag"]

    # Running totals over the first file only, then a restart that picks up the second.
    src2 = os.path.join(scratch, "in2")
    _drop(spark, src2, [_msg(*r) for r in BATCH0], 0)
    out, ck = f"{scratch}/totals", f"{scratch}/ck3"
    streams.start_running_totals(_source(spark, src2), out, ck, available_now=True).awaitTermination()
    first = {r.day: (r.paid_orders, r.revenue) for r in streams.read_totals(spark, out).collect()}
    assert first == {"20190130": (1, 100), "20190131": (0, 0)}
    _drop(spark, src2, [_msg(*r) for r in BATCH1], 100)
    streams.start_running_totals(_source(spark, src2), out, ck, available_now=True).awaitTermination()
    final = {r.day: (r.paid_orders, r.revenue) for r in streams.read_totals(spark, out).collect()}
    assert final == {"20190130": (3, 225), "20190131": (0, 0), "20190129": (1, 5)}

    # Each order id counts once however often it is delivered.
    out2 = f"{scratch}/dedup"
    streams.start_running_totals(_source(spark, src2), out2, f"{scratch}/ck4", dedup=True, available_now=True).awaitTermination()
    once = {r.day: (r.paid_orders, r.revenue) for r in streams.read_totals(spark, out2).collect()}
    assert once == {"20190130": (2, 125), "20190131": (0, 0), "20190129": (1, 5)}


def test_windowed_totals_set_late_orders_apart(spark, scratch):
    src, broker = os.path.join(scratch, "in"), 1_700_000_000  # received on 15 November 2023, local time
    _drop(spark, src, [_msg("202311150001", "1", "10", "a"), _msg("202311130001", "1", "5", "b")], broker)
    _drop(spark, src, [_msg("202311010001", "1", "7", "late"), _msg("203001010001", "1", "1", "ahead")], broker + 10)
    _drop(spark, src, [_msg("202311150002", "1", "2", "c")], broker + 20)
    for run in ("one", "two"):
        out = f"{scratch}/{run}"
        for q in streams.start_windowed_totals(spark, _source(spark, src), out, f"{out}-ck", available_now=True):
            q.awaitTermination()
        got = {r.day: (r.paid_orders, r.revenue) for r in streams.read_windowed_totals(spark, out).collect()}
        # The order dated ahead closes no other day.
        assert got == {"20231115": (2, 12), "20231113": (1, 5), "20300101": (1, 1)}
        assert [r.orderid for r in spark.read.parquet(f"{out}/late").collect()] == ["late"]
