"""Log line parsing: fields, reject reasons and the minute, against a plain-Python splitter."""

from __future__ import annotations

import datetime as dt

from conftest import log_line
from fixtures import LINES_SCHEMA

from trafficlens.operators import logs

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def brute_parse(value: str):
    """Plain-Python split of one line: (reason, fields) with str.split."""
    if value.strip() == "" and all(c in " \t\r\n\x0b\x0c" for c in value):
        return "blank", None
    q = value.split('"')
    q0 = q[0].split(" ")
    if len(q) < 8 or len(q0) < 5:
        return "short", None
    q1 = q[1].split(" ")
    if len(q1) < 3 or "" in q1[:3]:
        return "bad_request", None
    time = q0[3] + " " + q0[4]
    inner = time[time.find("[") + 1: time.rfind("]")] if "[" in time and "]" in time else ""
    try:
        day, mon, rest = inner.split("/", 2)
        if mon not in MONTHS or len(day) != 2:
            raise ValueError
        instant = dt.datetime.strptime(f"{day}/{MONTHS.index(mon) + 1:02d}/{rest}", "%d/%m/%Y:%H:%M:%S %z")
    except ValueError:
        return "bad_time", None
    q2 = q[2].strip(" ").split(" ")
    return None, {
        "ip": q0[0], "time": time, "method": q1[0], "url": q1[1], "protocal": q1[2],
        "status": q2[0], "bytessent": q2[1] if len(q2) > 1 else None,
        "referer": q[5], "ua": q[7], "ts": instant,
    }


# Made-up lines for the test, including odd ones.
ODD = [
    log_line("192.0.2.1", "06/Mar/2024:14:03:57 +0800", "/a?x=%20", "Mozilla/5.0 Chrome/1.0"),
    log_line("2001:db8::1", "06/Mar/2024:14:03:57 +0000", "/ipv6", "curl/7.1"),
    log_line("unknown", "06/Mar/2024:23:59:59 +0800", "/x", ""),
    log_line("192.0.2.1", "30/Feb/2024:00:00:21 +0800", "/bad-date", "ua"),
    log_line("192.0.2.1", "06/mar/2024:14:03:57 +0800", "/lower-month", "ua"),
    log_line("192.0.2.1", "06/Mär/2024:14:03:57 +0800", "/other-month", "ua"),
    log_line("192.0.2.1", "06/Mar/2024:14:03:57 +0800", "/u", "ua", method="get"),
    '192.0.2.1 - - [06/Mar/2024:14:03:57 +0800] "-" 400 0 "example.com" "-" - "ua" "-" x 200 0.1 0.1',
    '192.0.2.1 - - [06/Mar/2024:14:03:57 +0800] "GET /cut HTTP/1.1" 200 1 "example.com" "-" -',
    "",
    "   \t",
    log_line("192.0.2.1", "06/Mar/2024:14:03:57 +0800", "/cr", "ua") + "\r",
    '192.0.2.1 - - [06/Mar/2024:14:03:57 +0800] "GET  HTTP/1.1" 200 1 "h" "-" - "ua" "-" x 200 0.1 0.1',
    '192.0.2.1 - - [06/Mar/2024:14:03:57 +0800] "GET /a HTTP/1.1 extra" 200 "h" "-" - "ua" "-" x 200 0.1 0.1',
    log_line("192.0.2.1", "00/Mar/2024:14:03:57 +0800", "/zero-day", "ua"),
    log_line("192.0.2.1", "31/Apr/2024:14:03:57 +0800", "/april", "ua"),
]


def test_parse_matches_brute_force(spark):
    rows = [("20240306", "f", i, v) for i, v in enumerate(ODD)]
    df = logs.parse(spark.createDataFrame(rows, LINES_SCHEMA)).orderBy("line_no").collect()
    assert len(df) == len(ODD)
    for r in df:
        reason, fields = brute_parse(r.value)
        assert r.reason == reason, (r.value, r.reason, reason)
        if fields:
            for k, v in fields.items():
                got = getattr(r, k)
                if k == "ts":
                    assert got.replace(tzinfo=dt.timezone.utc) == v, r.value
                else:
                    assert got == v, (k, r.value)


def test_kept_plus_rejected_is_everything(spark):
    rows = [("20240306", "f", i, v) for i, v in enumerate(ODD * 3)]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    assert logs.kept_lines(lines).count() + logs.rejected_lines(lines).count() == len(rows)


def test_filter_stays_above_parse(spark):
    rows = [("20240306", "f", i, v) for i, v in enumerate(ODD)]
    plan = logs.kept_lines(spark.createDataFrame(rows, LINES_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Filter") < plan.index("CollectMetrics")


def test_minute_in_zone_honours_offsets(spark):
    rows = [
        ("20240306", "f", 1, log_line("192.0.2.1", "06/Mar/2024:14:03:57 +0800", "/a", "ua")),
        ("20240306", "f", 2, log_line("192.0.2.1", "06/Mar/2024:06:03:57 +0000", "/a", "ua")),
        ("20240306", "f", 3, log_line("192.0.2.1", "06/Mar/2024:23:59:59 +0800", "/a", "ua")),
    ]
    kept = logs.with_minute(spark, logs.kept_lines(spark.createDataFrame(rows, LINES_SCHEMA)))
    got = {r.line_no: r.formattime for r in kept.collect()}
    assert got == {1: "202403061403", 2: "202403061403", 3: "202403062359"}
    utc = logs.with_minute(spark, logs.kept_lines(spark.createDataFrame(rows, LINES_SCHEMA)), "UTC")
    assert {r.line_no: r.formattime for r in utc.collect()}[3] == "202403061559"


def test_request_time_from_tail(spark):
    rows = [("20240306", "f", 1, log_line("192.0.2.1", "06/Mar/2024:14:03:57 +0800", "/a", "ua"))]
    got = logs.parsed_with_tail(spark.createDataFrame(rows, LINES_SCHEMA)).select("request_time").first()[0]
    assert got == 0.010
