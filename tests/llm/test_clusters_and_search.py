"""Centroid clusters, ranked search and linked vectors against brute force, on small rows with odd ones."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from trafficlens.llm import centroids, lexicalsearch, vectorlinks

VECTORS = "vec_id long, embedding array<double>, label int, cluster string, n_links string"
TERMS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def odd_vectors(size: int) -> list[tuple]:
    """Made-up rows that no operator can compare: null, empty, short, with a null, not a number, infinite."""
    good = [0.5] * (size - 1)
    return [(901, None, 1), (902, [], 1), (903, good, 1), (904, [None, *good], 1), (905, [math.nan, *good], 1), (906, [math.inf, *good], 1)]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, v, label, "other", None) for i, v, label in rows], VECTORS).repartition(3)


def _clusters(rows: list[tuple[int, list[float]]], k: int, rounds: int) -> dict:
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centres = [whole[i] for i in first]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    for left in reversed(range(rounds + 1)):
        near = {i: min(range(len(centres)), key=lambda c: (away(v, centres[c]), c)) for i, v in whole.items()}
        if left:
            for c in set(near.values()):
                own = [whole[i] for i in near if near[i] == c]
                centres[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    distance = {i: away(whole[i], centres[c]) for i, c in near.items()}
    digest = lambda c: hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
    inertia = Counter()
    for i, c in near.items():
        inertia[c] += distance[i]
    return {i: (c, distance[i], inertia[c], inertia.total(), digest(c)) for i, c in near.items()}


@pytest.mark.parametrize("k", [7, 500])
def test_clusters_equal_brute_force(spark, k):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.3, (200, 6)).round(2)
    vectors[50:120] = vectors[50]  # copies, so distances tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = centroids.centroid_clusters(frame(spark, [(*r, 1) for r in rows] + odd_vectors(6)), k=k, size=6).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == _clusters(rows, k, 5)


def test_clusters_of_few_and_large_vectors(spark):
    assert centroids.centroid_clusters(frame(spark, odd_vectors(6)), size=6).count() == 0
    found = centroids.centroid_clusters(frame(spark, [(1, [1.0, 2.0], 1)] * 3 + [(None, [9.0, 9.0], 1)]), k=1, size=2).collect()
    assert sorted(r.vec_id or 0 for r in found) == [0, 1, 1, 1]
    assert centroids.centroid_clusters(frame(spark, [(None, [1.0, 2.0], 1)]), size=2).count() == 0
    with pytest.raises(Exception, match="scaled component"):
        centroids.centroid_clusters(frame(spark, [(1, [1e30, 0.0], 1)]), size=2)


def _ranked(texts: dict[int, str | None], query: str | None, k: int) -> list[tuple[int, int, int]]:
    terms = lambda text: [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]
    docs = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    total, df = sum(c.total() for c in docs.values()), Counter(t for c in docs.values() for t in c)
    scores = []
    for i, c in docs.items():
        m = 10 + 90 * c.total() * len(docs) // total
        score = sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(query)) if t in c
        )
        scores += [(-score, i)] * (score > 0)
    return [(rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]


@pytest.mark.parametrize("rows_in_stratum", [4096, 3])
def test_search_equals_brute_force(spark, monkeypatch, rows_in_stratum):
    monkeypatch.setattr(lexicalsearch, "DOCUMENTS", rows_in_stratum)
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcé"), rng.integers(1, 4)))
    texts = {i: " ".join(word() for _ in range(rng.integers(1, 60))) for i in range(300)}
    texts |= {300: None, 301: "", 302: " -,.\n", 303: "Ab,AB_ab ÉÉ x1", 304: texts[7], 305: texts[7], 306: "abc " * 20_000, 307: "漢字 ab-c\x00d"}
    queries = {1: "ab abc ab", 2: None, 3: "", 4: "nowhere", 5: texts[7], 6: "ÉÉ éé X1 漢字", 7: "a b c é aa"}
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in [*texts.items(), (None, "ab abc")]], "doc_id long, text string, m int, item_id int").repartition(3)
    asked = spark.createDataFrame([(i, t, "") for i, t in [*queries.items(), (None, "ab")]], "item_id long, text string, doc_id string")
    found = {}
    for r in lexicalsearch.ranked_documents(docs, asked, k=10).collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    want = {i: _ranked(texts, q, 10) for i, q in queries.items()}
    assert {i: sorted(rows) for i, rows in found.items()} == {i: rows for i, rows in want.items() if rows}
    assert lexicalsearch.ranked_documents(docs.limit(0), asked).count() == lexicalsearch.ranked_documents(docs, asked.limit(0)).count() == 0


def test_many_queries_go_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexicalsearch, "QUERIES", 4)
    docs = spark.createDataFrame([(i, f"w{i} common") for i in range(20)], "doc_id long, text string")
    asked = spark.createDataFrame([(i, f"w{i}") for i in range(20)], "item_id long, text string")
    found = lexicalsearch.ranked_documents(docs, asked).collect()
    assert sorted((r.item_id, r.doc_id) for r in found) == [(i, i) for i in range(20)]


def _links(rows: list[tuple], least: float) -> dict[int, tuple[int, int]]:
    unit = {i: np.array(v) / max(map(abs, v)) for i, v, _ in rows}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    label = {i: kind for i, _, kind in rows}
    near = {i: {j for j in unit if j != i and label[i] == label[j] is not None and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least} for i in unit}
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]), min(seen))
    return out


@pytest.mark.parametrize("tile", [2048, 16])
def test_linked_vectors_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vectorlinks, "TILE", tile)
    rng = np.random.default_rng(6)
    vectors = rng.normal(0, 0.3, (260, 8))
    for base in range(0, 120, 12):  # groups whose members drift apart, so some are linked only through others
        for step in range(1, 12):
            vectors[base + step] = vectors[base + step - 1] + rng.normal(0, 0.04, 8)
    vectors[130:160] = vectors[130]
    rows = [(i, v.tolist(), None if i % 50 == 3 else i // 200) for i, v in enumerate(vectors)]
    rows += [(700, [1e200] * 8, 1), (701, [1e-200] * 8, 1), (702, [1.0] * 7, 1), (703, [2.0] * 7, 1)]
    want = _links(rows, 0.98)
    assert max(n for n, _ in want.values()) >= 28 and any(0 < n < 11 for n, _ in want.values())
    odd = [r for r in odd_vectors(8) if r[0] != 903] + [(907, [0.0] * 8, 1)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectorlinks.linked_vectors(frame(spark, rows + odd)).collect()}
    assert found == want | {i: (0, i) for i, _, _ in odd}


def test_no_link_is_lost_to_quantisation():
    rng = np.random.default_rng(7)
    for size in (2, 64, 1200):
        base = rng.normal(0, 1, (40, size))
        units = np.concatenate([base, base + rng.normal(0, 0.2, (40, size)), np.eye(size)[:1]])
        units /= np.linalg.norm(units, axis=1)[:, None]
        codes = vectorlinks.quantised(units)
        exact = units @ units.T
        maybe = vectorlinks.possible(codes, codes, 0.98)
        assert maybe[exact >= 0.98].all() and not maybe[exact < 0.9].any()


def test_links_of_repeated_and_missing_rows(spark):
    assert vectorlinks.linked_vectors(frame(spark, [])).count() == 0
    found = vectorlinks.linked_vectors(frame(spark, [(4, [1.0, 0.0], 1)] * 3 + [(None, [1.0, 0.0], 1), (2, [3.0, 0.1], 1)])).collect()
    assert sorted(tuple(r) for r in found if r.vec_id) == [(2, 3, 2), (4, 3, 2), (4, 3, 2), (4, 3, 2)]
    assert [tuple(r) for r in found if not r.vec_id] == [(None, 0, None)]
