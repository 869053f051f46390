"""Order decoding, rejects and paid measures."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from trafficlens.functions.orders import decode
from trafficlens.operators import orders

SCHEMA = "topic string, partition int, offset bigint, ts timestamp, key string, value string"


def msg(time=None, flag=None, fee=None, orderid=None, userid="7", courseid="42", **extra):
    body = {"time": time, "userid": userid, "courseid": courseid, "fee": fee, "flag": flag, "orderid": orderid, **extra}
    return json.dumps({k: v for k, v in body.items() if v is not None})


# Made-up order messages for the test.
MESSAGES = [
    msg("201901300001", "1", "100", "a"),
    msg("201901300002", "0", "50", "b"),
    msg("201901310001", "0", "70", "c"),
    msg("201901300003", "1", "25", "d"),
    msg("201901290001", "1", "5", "e"),
    "{bad",
    msg("201901300004", None, "5", "f"),
    msg("2019013", "1", "5", "g"),
    msg("201901300005", "1", "1.5", "h"),
    msg("201901300006", "0", "abc", "i"),
    msg("201901300007", "2", "9", "j"),
    msg("201901300008", " 1", "9", "k"),
    None,
    "",
    "[]",
    "null",
    '{"time": 201901300009, "flag": 1, "fee": 12, "orderid": "m", "extra": [1]}',
    msg("201901300001", "1", "100", "a"),
    msg("201901300010", "1", "-3", "n"),
    msg("201901300011", "1", "99999999999999999999", "o"),
]


def frame(spark):
    rows = [("course_orders", 0, i, None, "1", v) for i, v in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("ts", F.timestamp_seconds(F.col("offset") + 1_700_000_000))


def test_reject_reasons(spark):
    got = {r.offset: r.reason for r in orders.rejected_orders(frame(spark)).collect()}
    assert got == {5: "bad_json", 6: "no_flag", 7: "bad_time", 8: "bad_fee", 12: "bad_json", 13: "bad_json",
                   14: "bad_json", 15: "bad_json", 19: "bad_fee"}
    assert orders.kept_orders(frame(spark)).count() + len(got) == len(MESSAGES)


def test_paid_totals_keep_zero_days(spark):
    measured = orders.with_measures(orders.kept_orders(frame(spark)))
    got = {r.day: (r.paid_orders, r.revenue) for r in orders.paid_totals(measured, "day").collect()}
    assert got == {"20190130": (5, 100 + 25 + 12 - 3 + 100), "20190131": (0, 0), "20190129": (1, 5)}
    once = {r.day: (r.paid_orders, r.revenue) for r in orders.paid_totals(orders.first_delivery(measured), "day").collect()}
    assert once["20190130"] == (4, 100 + 25 + 12 - 3)


def test_number_fields_and_publish_round_trip(spark):
    kept = orders.kept_orders(frame(spark))
    m = kept.where("orderid = 'm'").first()
    assert (m.time, m.flag, m.fee) == ("201901300009", "1", "12")
    published = orders.publish_frame(kept).collect()
    for row in published:
        decoded = json.loads(row.value)
        assert all(isinstance(v, str) for v in decoded.values())
        assert row.key == decoded.get("orderid")


def test_only_one_json_object_is_a_message(spark):
    good = msg("202405060001", "1", "10", "a")
    # Made-up values around one valid message, each with whether it is one.
    values = [(good + "\n", True), ("\t " + good + "\r\n", True), (good + good, False), (good + "," + good, False),
              (good + " x", False), (good.replace('"', "'"), False), ("[" + good + "]", False), ("{}", True), (None, False)]
    frame = spark.createDataFrame([("t", 0, i, None, None, v) for i, (v, _) in enumerate(values)], SCHEMA)
    got = {r.offset: r.reason != "bad_json" for r in orders.decode(frame).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(values)}


def test_every_message_is_judged_as_the_json_module_does(spark, data_dir):
    messages = spark.read.parquet(f"{data_dir}/sf0.01/order_messages.parquet")

    def is_object(value):
        try:
            return isinstance(json.loads(value or ""), dict)
        except ValueError:
            return False

    rows = orders.decode(messages).select("value", "reason").collect()
    assert [r.value for r in rows if (r.reason != "bad_json") != is_object(r.value)] == []


def test_a_fee_ends_with_its_digits(spark):
    frame = spark.createDataFrame([("t", 0, 0, None, None, msg("202405060001", "1", "10\n", "a"))], SCHEMA)
    assert orders.decode(frame).first().reason == "bad_fee"


def test_numbers_keep_their_text(spark):
    # Made-up values: numbers in several spellings, beside strings that hold the same characters, quotes and lists.
    value = r'{"time": 20240506.1230, "userid": 1.50, "courseid" :-1e3, "fee": "1.50", "flag":"a\":2", "orderid": [1.0, {"a": 2}]}'
    plain = r'{"time": "20240506", "flag": "x", "fee": 1}'
    rows = spark.createDataFrame([(value,), (plain,)], "value string").select(decode(F.col("value")).alias("o")).select("o.*").collect()
    assert tuple(rows[0]) == ("20240506.1230", "1.50", "-1e3", "1.50", 'a":2', '[1.0,{"a":2}]')
    assert tuple(rows[1]) == ("20240506", None, None, "1", "x", None)


def test_first_delivery_reads_its_input_once(spark, scratch):
    # Made-up orders: two copies of "a", and two orders without an id.
    rows = [("t", 0, 1, 20, "a"), ("t", 0, 2, 10, "a"), ("t", 0, 3, 5, None), ("t", 0, 4, 5, None)]
    spark.createDataFrame(rows, "topic string, partition int, offset long, ts long, orderid string").write.parquet(f"{scratch}/orders")
    once = orders.first_delivery(spark.read.parquet(f"{scratch}/orders"))
    assert sorted(r.offset for r in once.collect()) == [2, 3, 4]
    assert once._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
