"""Corpus jobs as a whole: targets, verdicts, archives and the pipeline against plain Python, and empty tables."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trafficlens.llm import jobs, languagemodel, mixing, neardup, packing, quality, rules, tokencount, toxicity, vectorsearch, warc
from trafficlens.llm.labelled import sample

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Weights 1, 2, 3 in the order of the names; no source gets more than three times its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + k % 3 for k, s in enumerate(names)}
    capped, left = set(), dict(weight)
    while left:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        share = {s: rest * w / sum(left.values()) for s, w in left.items()}
        over = {s for s in left if share[s] > 3 * sizes[s]}
        if not over:
            return share | {s: 3.0 * sizes[s] for s in capped}
        capped |= over
        left = {s: w for s, w in left.items() if s not in over}
    return {s: 3.0 * sizes[s] for s in capped}


def test_targets_follow_the_weights(spark):
    many = {"B": 900, "a": 40, "b": 5, "é": 300, "": 60, None: 500, "empty": 0}
    rows = [(i, "w " * 5, s) for s, n in many.items() for i in range(n // 5)] + [(1, None, "empty")]
    got = {r.source: (r.source_size, r.target) for r in mixing.mixed_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    want = _targets(many)
    assert {s: n for s, (n, _) in got.items()} == many
    assert {s: t for s, (_, t) in got.items()} == pytest.approx(want)
    assert any(want[s] == 3 * many[s] for s in many if many[s])  # some source is at its cap


def test_base_rules_and_verdicts(spark):
    texts = {1: "word " * 49, 2: " ".join(f"w{i}" for i in range(50)), 3: "a b c " * 30, 4: None, 5: " ".join(f"w{i}" for i in range(60)) + " x y z" * 2}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in rules.judged(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()}
    for i, text in texts.items():
        words = WORDS.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {k + j for k, run in enumerate(zip(words, words[1:], words[2:], strict=False)) if runs[run] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert (rows[i].base_failed, rows[i].kept) == (failed, not failed)  # without labels no rule rejects
    assert [i for i in texts if rows[i].kept] == [2, 5]


def test_archived_pages_equal_their_payloads(spark):
    html = {7: "é" * 60, 4: "é" * 60, 9: "é" * 60, 3: "short", 5: "short", 8: "", 6: None, 10: "x" * 100, 11: "x" * 100, 12: "x" * 99, 13: "x" * 99}
    pages = spark.createDataFrame([(i, f"u{i}", h) for i, h in html.items()], "page_id long, url string, html string").repartition(3)
    want = {}
    for i, text in html.items():
        payload = (text or "").encode()
        first = min(j for j, other in html.items() if (other or "").encode() == payload)
        revisit = len(payload) >= 100 and i != first
        want[i] = (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(pages).collect()}
    assert got == want


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    learnable = docs.select(F.col("doc_id").alias("doc"), "text"), labels.select(F.col("doc_id").alias("doc"), F.col("toxic").alias("label"))
    assert sample(*learnable, 10).num_rows == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (
        neardup.near_duplicates(docs), vectorsearch.top_products(vectors, F.col("vec_id") % 20 == 0), languagemodel.model_scores(docs), warc.archived_pages(pages),
        packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json")), tokencount.count_tokens(docs, jobs.tokenizer_file("piece_bpe_32k.model")),
        quality.scored(docs, quality.learn(*learnable)), toxicity.scored(docs, toxicity.learn(*learnable)), rules.judged(docs, labels),
    ):
        assert found.count() == 0


def test_pipeline_keeps_good_documents_once(spark, data_dir):
    from tokenizers import Tokenizer

    tables = os.path.join(data_dir, "sf0.01")
    texts = {r.doc_id: r.text or "" for r in jobs.read(spark, tables, "documents").collect()}
    toxic = {r.doc_id for r in jobs.read(spark, tables, "labels").where("toxic = 1").collect()}
    pieces = {}
    for r in corpus_pipeline.run(spark, tables).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    assert 0.3 * len(texts) < len(pieces) < len(texts)
    assert len(toxic & set(pieces)) <= 0.1 * len(toxic)
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    shingles = {}
    for i, own in pieces.items():
        ids = tokenizer.encode(texts[i], add_special_tokens=False).ids + [2]
        times = sum(r.start == 0 for r in own)  # as often as the mix takes the document
        assert sum(r.length for r in own) == times * len(ids) and all(r.doc_tokens == len(ids) for r in own)
        assert all(r.ids == b"".join(t.to_bytes(4, "little") for t in ids[r.start : r.start + r.length]) for r in own)
        words = [w.lower() for w in WORDS.findall(texts[i])]
        assert len(words) >= 50
        shingles[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
    assert not [(i, j) for i in shingles for j in shingles if i < j and 5 * len(shingles[i] & shingles[j]) >= 4 * len(shingles[i] | shingles[j])]
