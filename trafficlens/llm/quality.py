"""A quality classifier on random-indexing word vectors.

Every word has a fixed random vector; its word vector adds those of its
neighbours in a sample of texts, so words used alike are alike.  A document is
the mean of its word vectors and of the products of neighbouring ones (high
where words repeat).  A two-layer network turns that into a probability, whose
temperature is set on documents that the network has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.llm.labelled import SAMPLE_BYTES, sample
from trafficlens.llm.words import LETTERS_AND_SIGNS, slices, word_hashes
from trafficlens.llm.workers import frugal

SAMPLE = 8_000  # labelled documents that a model learns from
BUCKETS = 1 << 15  # words share vectors by hash
SIZE = 32
HIDDEN = 24
EPOCHS = 300
PART = 1 << 16  # words whose vectors are in memory at once


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = word_hashes(texts, LETTERS_AND_SIGNS)
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64), offsets


def word_vectors(words: np.ndarray, offsets: np.ndarray, reach: int = 2) -> np.ndarray:
    """Unit vectors by bucket: the word's own sparse random vector plus the mean of its neighbours'."""
    random = np.random.default_rng(11)
    own = random.choice(np.array([-1, 0, 1], np.float32), (BUCKETS, SIZE), p=[0.15, 0.7, 0.15])
    own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1)
    around = np.zeros((BUCKETS, SIZE))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for step in range(1, reach + 1):
        same = text[step:] == text[:-step]
        left, right = words[:-step][same], words[step:][same]
        for k in range(SIZE):
            around[:, k] += np.bincount(left, own[right, k], BUCKETS) + np.bincount(right, own[left, k], BUCKETS)
    seen = np.bincount(words, minlength=BUCKETS)
    around /= np.maximum(2 * reach * seen, 1)[:, None]
    vectors = own + around - around[seen > 0].mean(axis=0) if seen.any() else own
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(words: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A row per text: means of its word vectors and of neighbours' products, and the log of its length."""
    counts = np.diff(offsets)
    out = np.zeros((len(counts), 2 * SIZE + 1))
    at = 0
    while at < len(words):  # parts of the words, so a long text needs no more memory than a short one
        end = min(at + PART, len(words))
        first = np.searchsorted(offsets, at, "right") - 1
        last = np.searchsorted(offsets, end, "left")
        part = vectors[words[at : min(end + 1, len(words))]]
        both = np.zeros((end - at, 2 * SIZE), np.float32)
        both[:, :SIZE] = part[: end - at]
        both[: len(part) - 1, SIZE:] = part[:-1] * part[1:]
        ends = offsets[first + 1 : last + 1] - 1  # a text's last word has no neighbour after it
        both[ends[(ends >= at) & (ends < end)] - at, SIZE:] = 0
        texts = first + np.flatnonzero(counts[first:last])
        out[texts, : 2 * SIZE] += np.add.reduceat(both, np.maximum(offsets[texts], at) - at)
        at = end
    out[:, : 2 * SIZE] /= np.maximum(counts, 1)[:, None]
    out[:, -1] = np.log1p(counts)
    return out


@dataclass
class QualityModel:
    """Word vectors, the scale of pooled rows, two layers and the temperature of the odds."""

    vectors: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def odds(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((rows - self.middle) / self.spread @ w1 + b1) @ w2 + b2

    def score(self, texts: pa.Array) -> np.ndarray:
        odds = self.odds(pooled(*_words(texts), self.vectors)) / self.temperature
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Train on four fifths of the texts and set the temperature on the rest."""
    words, offsets = _words(texts)
    vectors = word_vectors(words, offsets)
    rows = pooled(words, offsets, vectors)
    random = np.random.default_rng(5)
    rest = np.arange(len(rows)) % 5 == 4
    model = QualityModel(vectors, rows.mean(axis=0), rows.std(axis=0) + 1e-3, [
        random.normal(0, rows.shape[1] ** -0.5, (rows.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1),
    ]) if len(rows) else QualityModel(vectors, np.zeros(2 * SIZE + 1), np.ones(2 * SIZE + 1), [np.zeros((2 * SIZE + 1, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    x, y = (rows[~rest] - model.middle) / model.spread, labels[~rest]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.layers]
    for epoch in range(1, EPOCHS + 1 if len(x) else 1):
        w1, b1, w2, b2 = model.layers
        hidden = np.tanh(x @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -50, 50))) - y) / len(x)
        back = np.outer(error, w2) * (1 - hidden**2)
        slopes = [x.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            mean, square = moments[k] = (0.9 * moments[k][0] + 0.1 * slope, 0.99 * moments[k][1] + 0.01 * slope**2)
            model.layers[k] = model.layers[k] - 0.02 * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.99**epoch)) + 1e-8)
    if rest.any():
        odds, signs = model.odds(rows[rest]), 2 * labels[rest] - 1
        grid = np.geomspace(0.5, 5, 40)
        model.temperature = float(grid[np.argmin([np.logaddexp(0, -signs * odds / t).mean() for t in grid])])
    return model


def learn(docs: DataFrame, labels: DataFrame, size: int = SAMPLE, most_bytes: int = SAMPLE_BYTES) -> QualityModel:
    """Fit on at most ``size`` documents of ``docs`` (doc, text) that ``labels`` (doc, label) marks, of ``most_bytes`` together."""
    rows = sample(docs, labels, size, most_bytes)
    return fit(rows.column("text").combine_chunks(), rows.column("label").to_numpy())


def scored(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and ``score`` (near 1: good) of every whole text; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "scored_text"):
            scores = pa.array(shared.value.score(batch.column("scored_text")))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], schema.names)

    return docs.select(id_column, F.col(text_column).cast("string").alias("scored_text")).mapInArrow(frugal(score), schema)
