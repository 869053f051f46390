"""Ranked search for texts that share rare words with a query.

The index puts documents of one length class, which share the normaliser of
the score, into a stratum.  A stratum lists, for each term and each number of
occurrences, the documents that hold the term so often, so a score's part is
worked out once per list.  The sum of a query's best parts bounds every score
in a stratum: the strata with the highest bounds are searched first, and the
search ends where no bound reaches the results at hand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import LARGE_ROWS, written
from trafficlens.llm.words import LETTERS, slices, word_hashes
from trafficlens.llm.workers import frugal

QUERIES = 2_000  # queries that a pass over the index answers
DOCUMENTS = 4096  # of a stratum in one row of the index
POSTINGS = 1 << 20  # the same, unless one document has more
TASK = 2 << 20  # postings that a task puts in order, on average
PART = 2 << 20  # bytes of text whose terms are in memory at once
STRATA = "m long, ids binary, terms binary, tfs binary, lengths binary, places binary"


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term and its occurrences for every different term of every text, and the texts' numbers of terms."""
    terms, offsets = word_hashes(texts, LETTERS)
    n = np.diff(offsets)
    text, terms = np.repeat(np.arange(len(n)), n), terms.astype(np.int64)
    order = np.lexsort((terms, text))
    text, terms = text[order], terms[order]
    first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (text[1:] != text[:-1]))[: len(terms)])
    return text[first], terms[first], np.diff(np.append(first, len(terms))), n


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, int]:
    """The index (``STRATA``) of all documents that have a term, and their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PART):
            text, terms, tfs, n = _term_counts(batch.column("text"))
            ends = np.searchsorted(text, np.arange(len(n) + 1))
            tfs = tfs.astype(np.int32)
            lists = [pa.array([c[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()) for c in (terms, tfs)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n), pa.array(np.diff(ends)), *lists], ["id", "n", "size", "terms", "tfs"]).filter(pa.array(n > 0))

    def stratum(rows: list[dict]) -> dict:
        """Rows of one length class as lists of documents by term and occurrences."""
        terms = np.concatenate([np.frombuffer(r["terms"], np.int64) for r in rows])
        tfs = np.concatenate([np.frombuffer(r["tfs"], np.int32) for r in rows])
        places = np.repeat(np.arange(len(rows), dtype=np.uint16), [len(r["tfs"]) // 4 for r in rows])
        order = np.lexsort((tfs, terms))
        terms, tfs = terms[order], tfs[order]
        first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (tfs[1:] != tfs[:-1])))
        lengths = np.diff(np.append(first, len(terms))).astype(np.int32)
        ids = np.array([r["id"] for r in rows], np.int64)
        names = ("ids", "terms", "tfs", "lengths", "places")
        return {"m": rows[0]["m"]} | {k: v.tobytes() for k, v in zip(names, (ids, terms[first], tfs[first], lengths, places[order]), strict=True)}

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("m", pa.int64()), *((name, pa.binary()) for name in ("ids", "terms", "tfs", "lengths", "places"))])
        rows, size = [], 0
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                if rows and (row["m"] != rows[0]["m"] or len(rows) == DOCUMENTS or size + len(row["tfs"]) > 4 * POSTINGS):
                    yield pa.RecordBatch.from_pylist([stratum(rows)], schema)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["tfs"])
        if rows:
            yield pa.RecordBatch.from_pylist([stratum(rows)], schema)

    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    counted = written(texts.mapInArrow(frugal(count), "id long, n long, size long, terms binary, tfs binary"), "document-terms", LARGE_ROWS)
    documents, total = counted.agg(F.count("*"), F.sum("n")).first()
    m = F.expr(f"100 - 90 + (90 * n * {documents}L) div {total or 1}L")
    ordered = _dealt(counted.withColumn("m", m)).sortWithinPartitions("m", "id").select("m", "id", "terms", "tfs")
    return written(ordered.mapInArrow(frugal(group), STRATA), "search-index", LARGE_ROWS), documents


def _dealt(counted: DataFrame) -> DataFrame:
    """Documents (m, id, size) in tasks of like numbers of postings, each with neighbours by ``m``.

    Documents are long or short by ``m``, so equal numbers of them would not be
    equal work.  The postings are added up by steps of ``m``, 64 for each
    doubling and so never more than 4096, and laid end to end; a document's
    place in its step is drawn from its id, which splits a step of any size.
    """
    step = F.floor(64 * F.log2("m")).cast("int")
    steps, before = [], 0
    for row in counted.groupBy(step.alias("step")).agg(F.sum("size").alias("size")).orderBy("step").collect():
        steps.append((row.step, before, row.size))
        before += row.size
    known = counted.sparkSession.createDataFrame(steps, "step int, before long, in_step long")
    place = F.col("before") + F.col("in_step") * (F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20))
    return counted.withColumn("step", step).join(F.broadcast(known), "step").repartition(before // TASK + 1, F.floor(place / TASK))


class Queries:
    """Terms of a bounded number of queries, numbered in the order of their hashes."""

    def __init__(self, ids: list, texts: pa.Array) -> None:
        text, terms, _, _ = _term_counts(texts)
        self.ids = sorted({i for i in ids if i is not None})
        number = {i: k for k, i in enumerate(self.ids)}
        of = np.array([number.get(i, -1) for i in ids], np.int64)[text]
        self.terms, which = np.unique(terms[of >= 0], return_inverse=True)
        pairs = np.unique(np.column_stack([of[of >= 0], which]).reshape(-1, 2), axis=0)
        self.query, self.term = pairs[:, 0], pairs[:, 1]
        self.ends = np.searchsorted(self.query, np.arange(len(self.ids) + 1))

    def numbers(self, terms: np.ndarray) -> np.ndarray:
        """The number of each term, or -1 if no query has it."""
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[place] == terms, place, -1)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all runs that start somewhere and have a length, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.append(0, np.cumsum(lengths))[:-1], lengths)


class Stratum:
    """A row of the index as the queries see it; the lists of documents stay in the batch until they are needed."""

    def __init__(self, batch: pa.RecordBatch, row: int, queries: Queries, weights: np.ndarray) -> None:
        read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
        of, lengths = queries.numbers(read("terms", np.int64)), read("lengths", np.int32).astype(np.int64)
        asked = np.flatnonzero(of >= 0)
        of, tfs = of[asked], read("tfs", np.int32)[asked].astype(np.int64)
        self.ids, self.places = read("ids", np.int64), read("places", np.uint16)
        self.starts, self.lengths = (np.cumsum(lengths) - lengths)[asked], lengths[asked]
        self.impacts = weights[of] * (1_000_000_000 * tfs // (1000 * tfs + 8 * batch.column("m")[row].as_py()))
        self.lists = np.searchsorted(of, np.arange(len(weights) + 1))  # where each term's lists begin
        best = np.zeros(len(weights), np.int64)
        np.maximum.at(best, of, self.impacts)
        self.bounds = np.bincount(queries.query, best[queries.term], len(queries.ids))

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """The score of each document for a query of these terms; doubles hold these whole numbers exactly."""
        lists = _runs(self.lists[terms], self.lists[terms + 1] - self.lists[terms])
        lengths = self.lengths[lists]
        return np.bincount(self.places[_runs(self.starts[lists], lengths)], np.repeat(self.impacts[lists], lengths), len(self.ids))


def _answer(index: DataFrame, documents: int, queries: Queries, k: int) -> DataFrame:
    """Up to ``k`` results of each query from every task, as (item, doc, score)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            for terms, lengths in zip(batch.column("terms"), batch.column("lengths"), strict=True):
                of = queries.numbers(np.frombuffer(terms.as_py(), np.int64))
                np.add.at(held, of[of >= 0], np.frombuffer(lengths.as_py(), np.int32)[of >= 0])
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(held)), pa.array(held[held > 0])], ["term", "df"])

    weights = np.zeros(len(queries.terms), np.int64)
    for row in index.select("terms", "lengths").mapInArrow(frugal(count), "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        weights[row.term] = np.floor(1000 * np.log((2 * documents + 2) / (2 * row.df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [np.zeros(0, np.int64) for _ in queries.ids]
        scores = [np.zeros(0) for _ in queries.ids]
        for batch in batches:
            strata = [Stratum(batch, row, queries, weights) for row in range(len(batch))]
            if not strata:
                continue
            bounds = np.array([s.bounds for s in strata])
            for q, terms in enumerate(np.split(queries.term, queries.ends[1:-1])):
                for at in np.argsort(-bounds[:, q]):
                    least = scores[q][-1] if len(scores[q]) == k else 1
                    if bounds[at, q] < least:
                        break
                    found = strata[at].scores(terms)
                    good = np.flatnonzero(found >= least)
                    if len(good):
                        all_ids, all_scores = np.append(ids[q], strata[at].ids[good]), np.append(scores[q], found[good])
                        order = np.lexsort((all_ids, -all_scores))[:k]
                        ids[q], scores[q] = all_ids[order], all_scores[order]
        item = np.repeat(np.array(queries.ids, np.int64), [len(i) for i in ids])
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores).astype(np.int64))], ["item", "doc", "score"])

    return index.mapInArrow(frugal(search), "item long, doc long, score long")


def ranked_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, query_id: str = "item_id", query_text: str = "text", id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: query id, ``rank`` (from 1), document id, ``score``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII;
    ``A``-``Z`` count as ``a``-``z``.  With N documents that have terms, L terms
    in them and n in one document, its normaliser m is 10 + 90 n N / L, and a
    term that it holds tf times, and df documents hold, adds
    floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf / (1000 tf + 8m)), divisions
    rounding down.  Equal scores are ranked by document id.

    Null and empty texts have no terms: such documents are not counted, such
    queries have no results.  Rows without an id take no part.  Repeated
    documents are ranked as often as they occur; queries of one id are one
    query with the terms of all.
    """
    index, documents = build_index(docs, id_column, text_column)
    asked = queries.select(F.col(query_id).cast("long").alias("item"), F.col(query_text).cast("string").alias("text")).where("item is not null")
    parts = max(1, -(-asked.count() // QUERIES))
    found = docs.sparkSession.createDataFrame([], "item long, doc long, score long")
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toArrow().combine_chunks()
        some = Queries(rows.column("item").to_pylist(), pa.array(rows.column("text").to_pylist(), pa.string()))
        if len(some.terms) and documents:
            found = found.union(_answer(index, documents, some, k))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select(F.col("item").alias(query_id), "rank", F.col("doc").alias(id_column), "score")
    )
