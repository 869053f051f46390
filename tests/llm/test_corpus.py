"""Corpus operators against brute force, exact round trips and held-out labels, on small rows with odd ones."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trafficlens.llm import jobs, labelled, languagemodel, mixing, neardup, packing, quality, rules, tokencount, tokenid, toxicity, vectorsearch, warc
from trafficlens.llm.words import word_hashes

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, tag string, score double"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("aeioustrln"), rng.integers(2, 8))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, white space, one word, repeats, signs, special strings, and a long one."""
    return [None, "", " \t\n", "word", "word", "a b", "A  b\n", "in in in in in in in", "x<|endoftext|>y it's <s>", "ünïcode ﬁ ▁ 漢字   é",
            prose(1, 9000), prose(2, 80), prose(2, 79), "one.\none.\n\none.", "a\x0bb\x85c"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", f"s{i % 3}" if i % 5 else None, "kept", 1.0) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[11], (None, "no id", None, None, None, None)], DOCS).repartition(3)


def test_word_hashes_tell_words_apart():
    texts = [t or "" for t in odd_texts()] + ["z" * 200_000 + " end"]
    hashes, offsets = word_hashes(pa.array(texts))
    words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for t in texts for w in WORDS.findall(t)]
    assert len(words) == len(hashes) == offsets[-1]
    assert len(set(zip(words, hashes.tolist(), strict=True))) == len(set(words)) == len(set(hashes.tolist()))


def test_mix_reaches_targets(spark, docs):
    many = spark.createDataFrame([(i, prose(i, 20 + i % 50), "en", "abc"[min(i % 7, 2)], "", 0.0) for i in range(1500)], DOCS)
    rows = mixing.mixed_sizes(many).collect()
    assert len(rows) == 1500
    total = sum(r["size"] for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
        assert r.taken <= 3 * r["size"]
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(total)
    for own in by_source.values():
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=70)
    assert sorted(rows) == sorted(mixing.mixed_sizes(many).collect())
    assert mixing.mixed_sizes(docs).count() == docs.count()
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_sizes(docs.limit(0)).count() == 0


def _components(texts: list[str | None]) -> list[int]:
    sets = []
    for text in texts:
        words = [w.lower() for w in WORDS.findall(text or "")]
        sets.append({tuple(words[i : i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    return [group.index(g) for g in group]


def test_near_duplicates_equal_brute_force(spark, docs):
    texts = odd_texts()
    for base in range(12):  # chains of texts that drift apart, so some are linked only through others
        words = prose(100 + base, 60).split()
        for step in range(9):
            words[step * 3] = f"new{base}{step}"
            texts.append(" ".join(words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in neardup.near_duplicates(frame, size=2).collect()}
    want = _components(texts)
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(want))
    assert sum(r.first for r in found.values()) == len(set(want))
    left = neardup.deduplicated(docs, size=2)
    assert left.columns == docs.columns
    # "word" and "a b" are there twice, a longer text three times in all.
    assert left.count() == docs.count() - 4
    assert neardup.deduplicated(docs.limit(0)).count() == 0


def test_blocks_find_links_between_groups(spark):
    sets = spark.createDataFrame([(1, list(range(100))), (2, list(range(10, 110))), (3, list(range(500, 600)))], "node long, shingles array<long>")
    grouped = spark.createDataFrame([(7, n, n, 3) for n in (1, 2, 3)], "bucket long, node long, group long, n long")
    assert {(min(r), max(r)) for r in neardup.links_between(grouped, sets, 80).collect()} == {(1, 2)}


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.3, (900, 8)).astype(np.float32)
    vectors[100:400] = vectors[100]  # one vector many times over: ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [float("nan")] * 8), (1040, [None] + [0.1] * 7), (1060, []), (1080, [9.0] * 7), (None, [0.1] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in vectorsearch.top_products(frame, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = np.floor(64 * vectors.astype(float))
    assert sorted(got) == list(range(0, 900, 20))
    for query, found in got.items():
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:20]
        assert sorted(found) == [(k + 1, i, scores[i]) for k, i in enumerate(order)]


def test_all_vectors_of_an_id_take_part(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (1, [0.0, 3.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vectorsearch.top_products(frame, F.col("vec_id") == 0, k=3, scale=1).collect()
    assert sorted((r["rank"], r.query_id, r.vec_id, r.score) for r in found) == [(1, 0, 1, 3), (2, 0, 1, 2), (3, 0, 1, 0)]


def test_packing_is_exact(spark, docs):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, capacity=256, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(odd_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(r.ids for r in sorted(by_doc[i], key=lambda r: r.start)) == ids
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256 and at & (at - 1) == 0  # full, or a smaller power of two


def test_a_column_meets_the_model_once_per_distinct_run(monkeypatch):
    monkeypatch.setattr(tokenid, "MAX_RUNS", 5)  # far fewer than the texts hold
    with open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        words = tokenid.WordIds(file.read())
    texts = [prose(3, 200), None, prose(3, 200) + ", the end", prose(4, 200).upper(), "it's <|endoftext|>"]
    whole = [np.array(words._tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    seen, find = [], words._runs._find
    words._runs._find = lambda run: seen.append(run) or find(run)
    assert words.encode(pa.array(texts)) == whole
    assert len(seen) == len(set(seen)) > 5


def test_long_texts_are_encoded_in_parts(monkeypatch):
    with open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        words = tokenid.WordIds(file.read())
    text = prose(5, 3000) + "\n\n it's\tdone  "
    whole = words.encode(pa.array([text, ""]))[0]
    monkeypatch.setattr(tokenid, "PART", 100)
    assert words.encode(pa.array([text])) == [whole]


def test_pipeline_ends_in_readable_sequences(spark, docs):
    rows = corpus_pipeline.packed(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == {None, *range(len(odd_texts()))}
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)


def test_packer_stays_bounded_without_a_fit():
    packer = packing.Packer(64, max_open=5)
    windows = []
    for k in range(200):
        windows += packer.add((k, 33), bytes(4 * 33))
        assert packer.counts.sum() <= 5
    assert packer.counts[1:].sum() >= 4  # only as many are closed as must be
    windows += packer.finish()
    assert sum(len(p) for w in windows for p in w) == 200 * 33


def test_token_counts_equal_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    path = jobs.tokenizer_file("piece_bpe_32k.model")
    count = SentencePieceProcessor(model_file=path)
    got = tokencount.count_tokens(docs, path, limit=100).collect()
    assert len(got) == docs.count()
    texts = odd_texts()
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert (r.n_tokens, r.n_bytes) == (len(count.encode(text)), len(text.encode()))
        assert r.over_limit == (r.n_tokens > 100)


def test_token_counts_include_a_last_newline(spark):
    from sentencepiece import SentencePieceProcessor

    path = jobs.tokenizer_file("piece_bpe_32k.model")
    count = SentencePieceProcessor(model_file=path)
    texts = ["word \n", "two words  \n", " \n", "word\n", "word \n\n", "word \n "]
    assert all("".join(tokencount.pre_tokens(text)) == " " + text for text in texts)
    got = tokencount.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(count.encode(text)) for i, text in enumerate(texts)}


def test_rules_measure_and_bound(spark, docs):
    rows = {r.doc.doc_id: r for r in rules.measured(docs.select(F.struct("doc_id").alias("doc"), "text")).collect()}
    for i, text in enumerate(odd_texts()):
        words = WORDS.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i, run in enumerate(zip(words, words[1:], words[2:], strict=False)) if runs[run] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        want = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in rules.SYMBOLS), len(lines) - len(set(lines)), len(again))
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == want
    exact = lambda k, n, p: sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    for n in (10, 90, 400):
        k = rules.most_rejections(n, 0.05, 0.01)
        assert k < 0 or exact(k, n, 0.05) <= 0.01
        assert exact(k + 1, n, 0.05) > 0.01
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert rules.kept_documents(docs, none).columns == docs.columns


def test_rules_together_keep_to_the_risk(spark):
    # Each rule finds 3% of the good documents suspicious, and no document twice.
    good = [(i, 0, False, *(25 if i % 100 // 3 == r else 0 for r in range(4))) for i in range(4000)]
    bad = [(4000 + i, 0, False, *((40 if i % 2 else 25) if i % 4 == r else 0 for r in range(4))) for i in range(4000)]
    measured = spark.createDataFrame([*good, *bad], ["doc", "stratum", "base_failed", *rules.RULES])
    cutoffs = rules.safe_cutoffs(measured, measured.select("doc", (F.col("doc") < 4000).alias("good")), risk=0.05)
    kept = {r.doc for r in measured.where(rules.verdict(cutoffs)).collect()}
    assert sum(i not in kept for i in range(4000)) <= 0.05 * 4000
    assert not any(4000 + i in kept for i in range(1, 4000, 2))


def test_classifiers_on_held_out_labels(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    labels = jobs.read(spark, tables, "labels")
    for scores, label, folds, fold, least in ((jobs.quality_scores, "quality", 5, 0, 0.97), (jobs.toxicity_scores, "toxic", 3, 1, 0.97)):
        rows = scores(spark, tables).join(labels, "doc_id").where(labelled.in_fold(F.col("doc_id"), folds, fold)).collect()
        assert all(r.held_out and 0 <= r.score <= 1 for r in rows)
        assert np.mean([r.predicted == r[label] for r in rows]) >= least


def test_sample_has_one_row_per_document(spark):
    docs = spark.createDataFrame([*((1, f"text {i}") for i in range(50)), (2, "b"), (3, None)], "doc long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (3, 1)], "doc long, label int")
    rows = labelled.sample(docs, labels, 10).to_pylist()
    assert [(r["doc"], r["text"], r["label"]) for r in rows] == [(1, "text 0", 0.0), (2, "b", 1.0)]


def test_classifiers_take_odd_texts(spark, docs):
    texts, labels = pa.array([prose(k, 30) + (" awful." if k % 2 else ".") for k in range(80)]), np.arange(80) % 2.0
    toxic = toxicity.fit(texts, labels)
    rows = toxicity.scored(docs, toxic).collect()
    assert len(rows) == docs.count() and all(0 <= r.score < 0.5 for r in rows)
    found = toxicity.scored(spark.createDataFrame([("Fine so far. An awful thing! Fine.",)], "text string"), toxic).first()
    assert found.score > 0.5 and found.sentences == ["An awful thing!"]
    assert quality.scored(docs, quality.fit(texts, labels)).count() == docs.count()


def test_long_clean_texts_stay_clean():
    rng, words = np.random.default_rng(8), np.array(prose(1, 100).split())  # every word is in texts of both kinds
    texts = pa.array([" ".join(rng.choice(words, 60)) + (" awful." if k % 2 else ".") for k in range(200)])
    model = toxicity.fit(texts, np.arange(200) % 2.0)
    long = "".join(" ".join(rng.choice(words, 12)) + ". " for _ in range(30_000))  # some MB
    assert model.score(pa.array([long]))[0][0] < 0.01
    assert model.score(pa.array([f"{long} An awful thing! {long}"]))[0][0] > 0.7


@pytest.mark.parametrize("vocabulary", [1 << 20, 300, 0])
def test_language_model_equals_brute_force(spark, docs, monkeypatch, vocabulary):
    monkeypatch.setattr(languagemodel, "FREQUENT", 30)
    monkeypatch.setattr(languagemodel, "VOCABULARY", vocabulary)
    frame = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = [[w.lower() for w in WORDS.findall(t or "")] for t in odd_texts()]
    one, two = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(t, t[1:], strict=False))
    total = one.total()
    for r in languagemodel.model_scores(frame).collect():
        words = texts[r.doc_id]
        want = math.log(one[words[0]] / total) if words else 0.0
        for a, b in zip(words, words[1:], strict=False):
            elsewhere = two[a, b] - sum(p == (a, b) for p in zip(words, words[1:], strict=False))
            want += math.log(elsewhere / one[a] if elsewhere else 0.4 * one[b] / total)
        assert r.n_words == len(words) and r.log_prob == pytest.approx(want)


def test_archives_round_trip(spark, scratch):
    # Made-up pages: equal long ones, equal short ones, an empty and a null one, and an address with a line break.
    long = "<p>é " * 50
    pages = [(5, "u5", long), (3, "u\r\n3", long), (9, "u9", "short"), (8, "u8", "short"), (1, "u1", ""), (2, None, None), (None, "x", long)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    rows = warc.read_archives(warc.write_archives(frame, f"{scratch}/warc"), f"{scratch}/warc").collect()
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in rows}
    whole = long.encode()
    assert got == {
        "5": ("revisit", "3", len(whole), None), "3": ("response", None, len(whole), whole), "": ("revisit", "3", len(whole), None),
        "9": ("response", None, 5, b"short"), "8": ("response", None, 5, b"short"), "1": ("response", None, 0, b""), "2": ("response", None, 0, b""),
    }
    member = warc.record("7", "u", b"payload", None)
    content = next(warc.members(pa.BufferReader(member)))
    with pytest.raises(ValueError, match="digest"):
        warc.read_record(content.replace(b"\r\n\r\npayload", b"\r\n\r\npayl0ad"))
    with pytest.raises(ValueError, match="within a record"):
        list(warc.members(pa.BufferReader(member[:-20])))
