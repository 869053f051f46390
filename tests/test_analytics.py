"""PageRank against a dense solver, and sessions against a plain-Python walk."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from trafficlens.operators.pagerank import pagerank
from trafficlens.operators.sessions import sessions


def dense_pagerank(edges, damping=0.85, tol=1e-12):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    while True:
        new = (1 - damping) / n + damping * (m @ r + r[dangling].sum() / n)
        if np.abs(new - r).sum() < tol:
            return dict(zip(nodes, new))
        r = new


def test_pagerank_matches_dense_solver(spark):
    rng = random.Random(5)
    pages = [f"/p{i}" for i in range(30)]
    edges = [(rng.choice(pages), rng.choice(pages), rng.randint(1, 5)) for _ in range(80)]
    edges.append(("/p0", "/only-in", 2))  # a page without out-edges
    got = {r.page: r.rank for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    want = dense_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for page, rank in want.items():
        assert abs(got[page] - rank) < 1e-9, page


def test_sessions_match_plain_walk(spark):
    rng = random.Random(9)
    base = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)
    rows = []
    for client in range(6):
        t = base
        for _ in range(600 if client == 5 else rng.randint(1, 40)):  # one client sends most lines
            t += dt.timedelta(minutes=rng.choice([0, 1, 10, 29, 30, 31, 90, 600]))
            rows.append((f"10.0.0.{client}", "ua", t, f"/u{rng.randint(0, 4)}"))
    got = sorted((r.ip, r.session_start, r.session_end, r.lines, r.urls)
                 for r in sessions(spark.createDataFrame(rows, "ip string, ua string, ts timestamp, url string")).collect())
    want = []
    for ip in sorted({r[0] for r in rows}):
        lines = sorted((r for r in rows if r[0] == ip), key=lambda r: r[2])
        cur = [lines[0]]
        for r in lines[1:]:
            if r[2] - cur[-1][2] > dt.timedelta(minutes=30):
                want.append(cur)
                cur = [r]
            else:
                cur.append(r)
        want.append(cur)
    want = sorted((s[0][0], s[0][2].replace(tzinfo=None), s[-1][2].replace(tzinfo=None), len(s), len({x[3] for x in s}))
                  for s in want)
    got = [(a, b.replace(tzinfo=None), c.replace(tzinfo=None), d, e) for a, b, c, d, e in got]
    assert got == want
