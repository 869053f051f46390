"""Whole-table checks (sf0.01 and the odd tables) against plain-Python parsing, lookups and dedup."""

from __future__ import annotations

import bisect
import os
import re

import pyarrow.parquet as pq
import pytest
from test_logs import brute_parse

from trafficlens.plans import logjobs

MISS = ("未知国家", "未知地区")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def lines(tables):
    return pq.read_table(f"{tables}/access_lines.parquet").to_pylist()


@pytest.fixture(scope="module")
def parsed(lines):
    out = {}
    for r in lines:
        reason, fields = brute_parse(r["value"])
        out[(r["day"], r["file"], r["line_no"])] = (reason, fields)
    return out


def test_parse_and_rejects(spark, tables, parsed):
    kept = {(r.day, r.file, r.line_no): r for r in logjobs.log_parse(spark, tables).collect()}
    rejected = {(r.day, r.file, r.line_no): r.reason for r in logjobs.log_reject_quarantine(spark, tables).collect()}
    want_kept = {k for k, (reason, _) in parsed.items() if reason is None}
    assert set(kept) == want_kept
    assert rejected == {k: reason for k, (reason, _) in parsed.items() if reason is not None}
    for k in want_kept:
        fields = parsed[k][1]
        row = kept[k]
        for name in ("ip", "time", "method", "url", "protocal", "status", "bytessent", "referer", "ua"):
            assert getattr(row, name) == fields[name], (k, name)


def _ip_number(ip):
    parts = ip.split(".")
    if len(parts) != 4 or not all(p.isdigit() and p.isascii() and 1 <= len(p) <= 3 for p in parts):
        return None
    nums = [int(p) for p in parts]
    if max(nums) > 255:
        return None
    return (nums[0] << 24) + (nums[1] << 16) + (nums[2] << 8) + nums[3]


def test_address_lookup(spark, tables, parsed):
    ranges = sorted((r["ip_start"], r["ip_end"], r["location"], r["area"])
                    for r in pq.read_table(f"{tables}/ip_ranges.parquet").to_pylist())
    starts = [r[0] for r in ranges]

    def lookup(ip):
        if ip is None or ip.strip() == "":
            return (None, None)
        n = _ip_number(ip)
        if n is None:
            return MISS
        i = bisect.bisect_right(starts, n) - 1
        if i >= 0 and ranges[i][1] >= n:
            return ranges[i][2], ranges[i][3]
        return MISS

    got = {(r.day, r.file, r.line_no): (r.location, r.area) for r in logjobs.ip_geo_join(spark, tables).collect()}
    for k, (reason, fields) in parsed.items():
        if reason is None:
            assert got[k] == lookup(fields["ip"]), (k, fields["ip"])


def test_agent_rules(spark, tables, parsed):
    rules = sorted(pq.read_table(f"{tables}/ua_rules.parquet").to_pylist(), key=lambda r: (r["kind"], r["priority"]))

    def classify(ua, kind):
        if ua in ("", "-"):
            return ("unknown", "unknown")
        for r in rules:
            if r["kind"] != kind:
                continue
            m = re.search(r["pattern"], ua)
            if m:
                return (r["name"], r["version"] if r["version"] is not None else (m.group(1) or ""))
        return ("unknown", "unknown")

    got = {r.ua: (r.browsername, r.browserversion, r.osname, r.osversion) for r in logjobs.ua_enrich(spark, tables).collect()}
    agents = {f["ua"] for reason, f in parsed.values() if reason is None}
    assert set(got) == agents
    for ua in agents:
        assert got[ua] == classify(ua, "browser") + classify(ua, "os"), ua


def test_visit_dedup(spark, tables, parsed):
    best = {}
    for k, (reason, f) in parsed.items():
        if reason is not None:
            continue
        ident = (k[0], f["referer"], f["url"], f["ip"], f["ua"])
        rank = (f["ts"], f["status"] or "", f["bytessent"] or "", f["method"], f["protocal"], f["time"])
        if ident not in best or rank > best[ident]:
            best[ident] = rank
    got = {(r.day, r.referer, r.url, r.ip, r.ua): (r.status, r.method, r.time) for r in logjobs.visit_dedup(spark, tables).collect()}
    assert set(got) == set(best)
    for ident, rank in best.items():
        assert got[ident] == (rank[1], rank[3], rank[5]), ident
