"""Region rules, IP range lookup and agent rules."""

from __future__ import annotations

import random

import pytest
from fixtures import AGENTS, RANGES, RANGES_SCHEMA, RULES, RULES_SCHEMA, dotted
from pyspark.sql import functions as F

from trafficlens.functions import region
from trafficlens.operators import agents, geo

REGION_CASES = [
    ("福建省福州市", "中国", "福建省", "福州市"),
    ("广东省", "中国", "广东省", "unknown"),
    ("内蒙古包头市", "中国", "内蒙古自治区", "包头市"),
    ("广西南宁市", "中国", "广西", "南宁市"),
    ("新疆", "中国", "新疆", "unknown"),
    ("北京市海淀区", "中国", "北京市", "海淀区"),
    ("重庆市奉节县", "中国", "重庆市", "奉节县"),
    ("天津市阳光小区", "中国", "天津市", "阳光小区"),
    ("北京", "中国", "北京市", "unknown"),
    ("香港", "中国", "香港特别行政区", "unknown"),
    ("局域网", "中国", "上海市", "unknown"),
    (" CZ88.NET", "中国", "上海市", "unknown"),
    ("乌克兰", "乌克兰", "unknown", "unknown"),
    ("美", "unknown", "unknown", "unknown"),
    ("上海市区", "中国", "上海市", "unknown"),
    ("浙江省杭州市西湖区", "中国", "浙江省", "杭州市"),
    ("湖南省市区", "中国", "湖南省", "市"),
    ("", "中国", "上海市", "unknown"),
    ("内蒙", "中国", "内蒙古自治区", "unknown"),
    ("乌克兰 ", "乌克兰 ", "unknown", "unknown"),
]


def test_region_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in REGION_CASES], "location string")
    got = df.select("location", region.normalize(F.col("location")).alias("r")).collect()
    for row, case in zip(got, REGION_CASES):
        assert (row.r.country, row.r.province, row.r.city) == case[1:], case[0]


def test_lookup_edges_and_misses(spark):
    ranges = spark.createDataFrame(RANGES, RANGES_SCHEMA)
    ips = ["192.0.2.0", "192.0.2.127", "203.0.113.63", "192.0.1.255", "192.0.3.0", "203.0.113.64",
           "448.0.2.1", "2001:db8::1", "-", "", "300.1.2.3", "192.0.2.10", "203.0.113.7"]
    got = {r.ip: r for r in geo.address_geo(spark.createDataFrame([(i,) for i in ips], "ip string"), ranges).collect()}
    assert got["192.0.2.0"].location == "福建省福州市" and got["192.0.2.0"].province == "福建省"
    assert got["192.0.2.127"].location == "福建省福州市"
    assert got["203.0.113.63"].country == "乌克兰"
    for miss in ("192.0.1.255", "192.0.3.0", "203.0.113.64", "448.0.2.1", "2001:db8::1", "-", "300.1.2.3"):
        assert (got[miss].location, got[miss].area, got[miss].country, got[miss].province) == (
            "未知国家", "未知地区", "未知国家", "unknown"), miss
    assert got[""].location is None and got[""].country is None


def test_lookup_matches_brute_force_on_random_ranges(spark):
    rng = random.Random(7)
    starts = sorted(rng.sample(range(0, 2**32 - 1, 97), 300))
    ranges = []
    for a, b in zip(starts, starts[1:] + [2**32]):
        end = min(b - 1, a + rng.choice([0, 1, 50, 70_000, 3_000_000]))
        ranges.append((a, end, f"place{a % 7}", f"isp{a % 3}"))
    points = [rng.randrange(0, 2**32) for _ in range(500)] + [r[0] for r in ranges[:50]] + [r[1] for r in ranges[:50]]
    ips = [f"{p >> 24}.{(p >> 16) & 255}.{(p >> 8) & 255}.{p & 255}" for p in points]
    df = spark.createDataFrame(ranges, RANGES_SCHEMA)
    got = {r.ip: r.location for r in geo.address_geo(spark.createDataFrame([(i,) for i in set(ips)], "ip string"), df).collect()}
    for ip, p in zip(ips, points):
        want = next((loc for a, e, loc, _ in ranges if a <= p <= e), "未知国家")
        assert got[ip] == want, ip


def test_lookup_plan_has_no_nested_loop(spark):
    ranges = spark.createDataFrame(RANGES, RANGES_SCHEMA)
    df = geo.address_geo(spark.createDataFrame([("192.0.2.1",)], "ip string"), ranges)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_range_validation(spark):
    bad = RANGES + [
        (dotted("192.0.2.100"), dotted("192.0.2.130"), "x", "y"),
        (10, 5, "inverted", ""),
        (-1, 3, "negative", ""),
        (dotted("203.0.113.60"), 2**32 + 5, "too big", ""),
    ]
    got = {(r.ip_start, r.problem, r.other_start) for r in geo.range_problems(spark.createDataFrame(bad, RANGES_SCHEMA)).collect()}
    assert (dotted("192.0.2.100"), "overlap", dotted("192.0.2.0")) in got
    assert (dotted("192.0.2.128"), "overlap", dotted("192.0.2.100")) in got
    assert (10, "inverted", None) in got
    assert (-1, "out_of_range", None) in got
    assert (dotted("203.0.113.60"), "overlap", dotted("203.0.113.0")) in got
    assert (-1, "overlap", None) not in got
    assert geo.range_problems(spark.createDataFrame(RANGES, RANGES_SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        geo.require_valid_ranges(spark.createDataFrame(bad, RANGES_SCHEMA))


def test_labels(spark):
    ranges = spark.createDataFrame(RANGES, RANGES_SCHEMA)
    ips = spark.createDataFrame([("192.0.2.10",), ("203.0.113.7",), ("8.8.8.8",), ("",)], "ip string")
    got = {r.ip: r.address for r in geo.address_labels(ips, ranges).collect()}
    assert got == {"192.0.2.10": "福建省福州市 电信", "203.0.113.7": "乌克兰", "8.8.8.8": "未知国家 未知地区"}


def test_agent_rules(spark):
    rules = agents.load_rules(spark.createDataFrame(RULES, RULES_SCHEMA))
    uas = [a for a, _ in AGENTS] + ["", "-"]
    got = {r.ua: (r.browsername, r.browserversion, r.osname, r.osversion)
           for r in agents.classify_agents(spark.createDataFrame([(u,) for u in uas], "ua string"), rules).collect()}
    for ua, want in AGENTS:
        assert got[ua] == want, ua
    assert got[""] == ("unknown",) * 4 and got["-"] == ("unknown",) * 4


def test_agent_rule_validation(spark):
    bad = RULES + [
        ("browser", 9, "Broken(", "b", None),
        ("browser", 10, "NoGroup/", "n", None),
        ("device", 1, "x", "d", "1"),
        ("os", 5, "Dup", "Dup", "Dup"),
    ]
    got = {(r.kind, r.priority, r.problem) for r in agents.rule_problems(spark.createDataFrame(bad, RULES_SCHEMA)).collect()}
    assert got == {("browser", 9, "bad_pattern"), ("browser", 10, "no_group"), ("device", 1, "bad_kind"),
                   ("os", 5, "dup_priority")}
    with pytest.raises(ValueError):
        agents.load_rules(spark.createDataFrame(bad, RULES_SCHEMA))


def test_coalesce_matches_brute_force(spark):
    rng = random.Random(11)
    ranges, pos = [], 0
    for _ in range(400):
        pos += rng.choice([0, 0, 0, 5])  # gaps sometimes
        size = rng.choice([1, 10, 100])
        ranges.append((pos, pos + size - 1, rng.choice(["a", "b", "a "]), rng.choice(["x", "x", "y"])))
        pos += size
    got = sorted(tuple(r) for r in geo.coalesce_ranges(spark.createDataFrame(ranges, RANGES_SCHEMA)).collect())
    want, run = [], None
    for a, e, loc, area in ranges:
        if run and run[1] + 1 == a and (run[2], run[3]) == (loc, area):
            run = (run[0], e, loc, area, run[4] + 1)
        else:
            if run:
                want.append(run)
            run = (a, e, loc, area, 1)
    want.append(run)
    assert got == sorted(want)
