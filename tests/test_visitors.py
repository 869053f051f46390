"""Visitor jobs against plain Python walks over whole tables, and exports that catch up."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from conftest import log_line
from fixtures import AGENTS, LINES_SCHEMA, RANGES, RANGES_SCHEMA, RULES, RULES_SCHEMA
from pyspark.sql import functions as F

from trafficlens.operators import logs
from trafficlens.operators.geo import address_geo
from trafficlens.operators.orders import bought_together, recommended
from trafficlens.plans import exportjobs, keyedjobs, logjobs, visitorjobs
from trafficlens.plans.etl import VisitTables, read_visits
from trafficlens.sources.tables import CELLS, read_table

LOCAL = timezone(timedelta(hours=8))


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def lines(spark, tables):
    """(ip, ua, ts, url) of every kept line."""
    kept = logs.kept_lines(read_table(spark, tables, "access_lines"))
    return [(r.ip, r.ua, r.us, r.url) for r in kept.select("ip", "ua", F.unix_micros("ts").alias("us"), "url").collect()]


def _sessions(lines: list[tuple]) -> list[list[tuple]]:
    """Each session's (instant, url) in order."""
    clients, found = defaultdict(list), []
    for ip, ua, us, url in lines:
        clients[ip, ua].append((us, url))
    for own in clients.values():
        last = None
        for us, url in sorted(own):
            if last is None or us - last > 1800 * 10**6:
                found.append([])
            found[-1].append((us, url))
            last = us
    return found


def _local(us: int) -> datetime:
    return datetime.fromtimestamp(us / 1e6, LOCAL)


def _reached(session: list[tuple], steps: tuple[str, ...]) -> int:
    at, n = 0, 0
    for prefix in steps:
        later = [us for us, url in session if us >= at and url.startswith(prefix)]
        if not later:
            break
        at, n = min(later), n + 1
    return n


@pytest.mark.parametrize("steps", [visitorjobs.FUNNEL, ("/", "/learn/", "/learn/", "/course")])
def test_funnel_equals_a_walk(spark, tables, lines, steps):
    days = defaultdict(list)
    for session in _sessions(lines):
        days[_local(session[0][0]).strftime("%Y%m%d")].append(_reached(session, steps))
    want = {(day, i + 1): (p, sum(r > i for r in own), sum(r > i for r in own) / len(own)) for day, own in days.items() for i, p in enumerate(steps)}
    got = {(r.session_day, r.step): (r.prefix, r.sessions, r.share) for r in visitorjobs.session_page_funnel(spark, tables, steps).collect()}
    assert got == want and any(n for _, n, _ in got.values())


def test_funnel_takes_steps_in_order(spark, scratch):
    at = lambda s: f"06/May/2024:08:00:{s:02d} +0800"
    # Made-up sessions: in order, at one instant, backwards, and the first step again after the second.
    visits = {"192.0.2.1": [(1, "/a"), (2, "/b")], "192.0.2.2": [(1, "/b"), (1, "/a")], "192.0.2.3": [(1, "/b"), (2, "/a")], "192.0.2.4": [(1, "/b"), (2, "/a"), (3, "/b")]}
    rows = [("20240506", "x", i, log_line(ip, at(s), url, "-")) for ip, own in visits.items() for i, (s, url) in enumerate(own * 2)]
    spark.createDataFrame(rows, LINES_SCHEMA).write.parquet(f"{scratch}/access_lines.parquet")
    got = {r.step: r.sessions for r in visitorjobs.session_page_funnel(spark, scratch, ("/a", "/b")).collect()}
    assert got == {1: 4, 2: 3}


def test_peaks_equal_a_count_at_every_instant(spark, tables, lines):
    spans = [(s[0][0], s[-1][0]) for s in _sessions(lines)]
    hour = 3600 * 10**6
    want = {}
    for begin in {t for a, b in spans for t in range(a - a % hour, b + 1, hour)}:
        inside = [(max(a, begin), b) for a, b in spans if a < begin + hour and b >= begin]
        best = max((sum(a <= t <= b for a, b in inside), -t) for t in {a for a, _ in inside})
        want[_local(begin).strftime("%Y%m%d%H")] = (best[0], -best[1])
    found = visitorjobs.concurrent_visitor_peaks(spark, tables).select("hour", "peak", F.unix_micros("peak_at").alias("at"))
    assert {r.hour: (r.peak, r.at) for r in found.collect()} == want


def test_forecast_beats_the_mean_of_each_hour(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    kept = logs.kept_lines(read_table(spark, tables, "access_lines"))
    counts = defaultdict(lambda: [0] * 24)
    for r in kept.select(F.unix_micros("ts").alias("us")).collect():
        counts[_local(r.us).date()][_local(r.us).hour] += 1
    last = max(counts)
    rows = {r.hour: r for r in visitorjobs.hourly_traffic_forecast(spark, tables).collect()}
    hours = [f"{d:%Y%m%d}{h:02d}" for d in (last, last + timedelta(days=1)) for h in range(24)]
    assert sorted(rows) == hours and all(r.forecast >= 0 for r in rows.values())
    assert [rows[h].actual for h in hours] == counts[last] + [None] * 24
    before = [n for d, n in counts.items() if d < last]
    plain = sum(abs(sum(n[h] for n in before) / len(before) - counts[last][h]) for h in range(24))
    assert sum(abs(rows[h].forecast - counts[last][i]) for i, h in enumerate(hours[:24])) <= 0.8 * plain


def test_forecast_of_a_single_date(spark, scratch):
    spark.createDataFrame([("20240506", "x", 1, log_line("192.0.2.1", "06/May/2024:08:00:00 +0800", "/", "-"))], LINES_SCHEMA).write.parquet(f"{scratch}/access_lines.parquet")
    rows = {r.hour: (r.actual, r.forecast) for r in visitorjobs.hourly_traffic_forecast(spark, scratch).collect()}
    assert len(rows) == 48 and rows["2024050608"] == (1, 0.0) and rows["2024050708"] == (None, 1.0) and rows["2024050609"] == (0, 0.0)


def test_buyers_of_many_courses(spark):
    # Made-up buyers: "all" has 300 courses, more than one task pairs at a time; the rest have a few.
    bought = [("all", str(c)) for c in range(300)] + [("b", "7"), ("b", "07"), ("c", "7"), ("c", "8"), ("c", "8"), (None, "1"), ("d", None)]
    paid = spark.createDataFrame([(u, c, 1) for u, c in bought] + [("b", "8", 0)], "userid string, courseid string, paid int")
    rows = {(r.course_a, r.course_b): (r.common_buyers, r.buyers_a, r.buyers_b, r.similarity) for r in bought_together(paid).collect()}
    assert len(rows) == 300 * 299 // 2 + 1
    assert rows["7", "8"] == (2, 3, 2, 2 / 3) and rows["07", "7"] == (1, 1, 3, 1 / 3) and rows["10", "9"] == (1, 1, 1, 1.0)
    offers = [(r["rank"], r.courseid, r.score) for r in recommended(paid, 2).where("userid = 'b'").orderBy("rank").collect()]
    assert offers == [(1, "8", round(2 / 3, 9)), (2, "0", round(1 / 3, 9))]


def test_exports_catch_up(spark, scratch, monkeypatch):
    folder, target = f"{scratch}/tables", f"{scratch}/export"
    line = lambda day, i: (day, "x", i, log_line("192.0.2.1", "06/May/2024:08:00:00 +0800", f"/{i}", AGENTS[1][0]))
    rows = [line(day, i) for day in ("20240501", "20240502", "20240503") for i in range(2)] + [("20240504", "x", 1, "broken")]
    spark.createDataFrame(rows, LINES_SCHEMA).write.parquet(f"{folder}/access_lines.parquet")
    spark.createDataFrame(RANGES, RANGES_SCHEMA).write.parquet(f"{folder}/ip_ranges.parquet")
    spark.createDataFrame(RULES, RULES_SCHEMA).withColumn("priority", F.col("priority").cast("int")).write.parquet(f"{folder}/ua_rules.parquet")
    old = [("20240502", "odd ", None), ("20240502", "odd ", None), ("20240401", "Chrome", 3)]
    spark.createDataFrame(old, "day string, browser string, cnt int").write.parquet(target)
    tables, deliver = VisitTables.beside(f"{scratch}/visits"), exportjobs.export.add_day

    def fail_later(rows, target):
        if rows.first().day == "20240503":
            raise OSError("no connection")
        deliver(rows, target)

    monkeypatch.setattr(exportjobs.export, "add_day", fail_later)
    with pytest.raises(OSError):
        exportjobs.export_catch_up_run(spark, folder, target, tables)
    monkeypatch.setattr(exportjobs.export, "add_day", deliver)
    assert {r.day for r in exportjobs.export.read_target(spark, target).collect()} == {"20240401", "20240501", "20240502"}
    for _ in range(2):
        found = exportjobs.export_catch_up_run(spark, folder, target, tables).collect()
        assert sorted(map(str, found)) == sorted(map(str, spark.createDataFrame([*old, ("20240501", "Chrome", 2), ("20240503", "Chrome", 2)], "day string, browser string, cnt int").collect()))
    assert {r.day for r in read_visits(spark, tables.visits).collect()} == {"20240501", "20240503"}


def test_changed_ranges_correct_the_store(spark, scratch):
    folder, store = f"{scratch}/tables", f"{scratch}/store"
    cell = lambda key, qualifier, value, version=5: (key, "o", qualifier, value, version)
    cells = [cell("k1", "ip", "192.0.2.1"), cell("k1", "country", "中国"), cell("k1", "province", "福建省", 4), cell("k1", "province", "浙江省", 9), cell("k1", "city", "福州市"),
             cell("k2", "ip", "8.8.8.8"), cell("k2", "country", "x"), cell("k3", "city", "y"), cell("k4", "ip", " "), ("k1", "m", "city", "z", 99)]
    spark.createDataFrame(cells, CELLS).write.parquet(store)
    spark.createDataFrame(RANGES, RANGES_SCHEMA).write.parquet(f"{folder}/ip_ranges.parquet")
    found = sorted((tuple(r) for r in keyedjobs.visit_geo_refresh(spark, folder, store).collect()), key=str)
    assert found == [("k1", "province", "浙江省", "福建省"), ("k2", "city", None, "unknown"), ("k2", "country", "x", "未知国家"), ("k2", "province", None, "unknown")]
    assert keyedjobs.visit_geo_refresh(spark, folder, store).count() == 0
    assert spark.read.parquet(store).count() == len(cells) + 4


def test_repeated_ranges_are_harmless(spark):
    twice = spark.createDataFrame([*RANGES, RANGES[0]], RANGES_SCHEMA)
    from trafficlens.operators.geo import range_problems, require_valid_ranges

    require_valid_ranges(twice)
    assert range_problems(twice).count() == 0
    same_start = spark.createDataFrame([(10, 20, "a", ""), (10, 30, "b", ""), (10, 30, "c", "")], RANGES_SCHEMA)
    assert sorted(tuple(r) for r in range_problems(same_start).collect()) == [(10, 30, "overlap", 10)] * 3
    with pytest.raises(ValueError, match="overlap"):
        require_valid_ranges(same_start)
    place = spark.createDataFrame([(0, 255, "未知国家", "")], RANGES_SCHEMA)
    hits = {r.ip: r.in_range for r in address_geo(spark.createDataFrame([("0.0.0.1",), ("0.0.1.1",)], "ip string"), place).collect()}
    assert hits == {"0.0.0.1": True, "0.0.1.1": False}


def test_search_terms_are_decoded(spark):
    terms = {
        "/search?words=Big+Data": "big data", "/search?a=1&words=%E5%A4%A7%20&words=x": "大", "/search?words=%E5%A4": "%e5%a4", "/search?words=%zz+a": "%zz+a",
        "/search?words=%EF%BF%BD": "\ufffd", "/search?words=": "", "/search?word=a": None, "/searches?words=a": None, "/search": None, "/search?q=/search?words=a": None,
        "/search?words=a%3Db%26c%2B%2b": "a=b&c++", "/search?x&words=大?": "大?",
    }
    urls = spark.createDataFrame([(url,) for url in terms], "url string")
    assert {r.url: r.term for r in urls.select("url", visitorjobs.search_term(F.col("url")).alias("term")).collect()} == terms


def test_bulk_load_is_read_like_any_visit_table(spark, tables, scratch):
    out = VisitTables.beside(scratch)
    day = logjobs.first_day(read_table(spark, tables, "access_lines"))
    cells = keyedjobs.bulk_sorted_visit_load(spark, tables, tables=out)
    stored = read_visits(spark, out.visits, day=day)
    assert sorted(stored.collect()) == sorted(logjobs.visit_dedup_by_rowkey(spark, tables, day=day).select(*stored.columns).collect())
    assert cells.select("rowkey").distinct().count() == stored.count()
    for (own,) in stored.groupBy(F.input_file_name()).agg(F.collect_list("rowkey").alias("keys")).select("keys").collect():
        assert own == sorted(own)
