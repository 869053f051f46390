"""Toxic documents and the sentences that make them so, learnt from labels of whole documents.

Multiple-instance learning: each sentence gets a probability from the words it
holds, a document is toxic if any of its sentences is (noisy-or), and the word
weights are fitted so that this agrees with the documents' labels.  Sentences
without any telling word, or with faint evidence, count as clean for certain;
otherwise thousands of them would make a long clean text toxic.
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
from trafficlens.llm.words import LETTERS, find_words, mix, slices, text_buffer
from trafficlens.llm.workers import frugal

SAMPLE = 8_000  # labelled documents that a model learns from
BUCKETS = 1 << 18  # words share weights by hash
EPOCHS = 120
FAINT = 0.25  # probability up to which a sentence counts as clean
PART = 256  # texts whose words are in memory at once while fitting
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its first four and six bytes, which its inflected forms share; its first byte."""
    data, offsets = text_buffer(texts)
    hashes, starts = find_words(texts, LETTERS)
    ends = offsets[np.searchsorted(offsets, starts, "right")]
    stem, inside, out = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool), [hashes]
    for k in range(6):
        letter = data[np.minimum(starts + k, len(data) - 1)] if len(starts) else data
        inside &= (starts + k < ends) & (LETTERS[letter] > 0)
        stem = np.where(inside, stem << np.uint64(8) | (letter | (letter < 128) * np.uint8(32)), stem)
        if k in (3, 5):
            out.append(mix(stem + np.uint64(k)))
    return (np.stack(out, axis=1) & np.uint64(BUCKETS - 1)).astype(np.int32), starts


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's buckets; then each sentence's first word, its text, and its first byte.

    A sentence ends at a full stop, an exclamation or question mark or a line end.
    """
    data, offsets = text_buffer(texts)
    words, starts = features(texts)
    borders = np.union1d(np.flatnonzero(_ENDS[data]) + 1, offsets)
    piece = np.searchsorted(borders, starts, "right") - 1
    first = np.flatnonzero(np.diff(piece, prepend=-1))
    begin = borders[piece[first]] if len(first) else np.zeros(0, np.int64)
    return words, first, np.searchsorted(offsets, begin, "right") - 1, begin


@dataclass
class ToxicityModel:
    """Non-negative weights by word bucket, and the log-odds that they are added to."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' probabilities; then of each sentence its probability, text and first byte."""
        words, first, text, begin = sentences(texts)
        odds = self.bias + (np.add.reduceat(self.weights[words].sum(axis=1), first) if len(first) else np.zeros(0))
        chances = 1 / (1 + np.exp(-odds))
        clean = np.bincount(text, np.where(chances > FAINT, -np.logaddexp(0, odds), 0), len(texts))
        return 0.0 - np.expm1(clean), chances, text, begin


def _parts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``sentences`` of some texts at a time, after the number of texts before them."""
    for at in range(0, len(texts), PART):
        yield at, *sentences(texts.slice(at, PART))[:3]


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Weights that maximise the likelihood of the documents' labels under noisy-or, by Adam."""
    toxic_in, all_in = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for at, words, first, text in _parts(texts):
        owner = text[np.searchsorted(first, np.arange(len(words)), "right") - 1]
        pairs = np.unique(words.T * np.int64(PART) + owner)  # a text counts once for each of its words
        toxic_in += np.bincount(pairs // PART, labels[at + pairs % PART] > 0, BUCKETS)
        all_in += np.bincount(pairs // PART, minlength=BUCKETS)
    # Weights are never negative, so only words more common in toxic documents can get one.
    common = np.flatnonzero((toxic_in > 1) & (toxic_in > 1.5 * all_in * (labels > 0).mean()))
    place = np.full(BUCKETS, -1)
    place[common] = np.arange(len(common))
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
    before = 0
    for at, words, first, own in _parts(texts):
        word, form = np.nonzero(place[words] >= 0)
        found.append((place[words[word, form]], before + np.searchsorted(first, word, "right") - 1, at + own))
        before += len(first)
    feature, sentence, text = (np.concatenate(column) for column in zip(*found, strict=True))
    telling, sentence = np.unique(sentence, return_inverse=True)
    text = text[telling]  # only sentences with a telling word take part
    params = np.zeros(len(common) + 1)
    params[-1] = -5.0
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for epoch in range(1, EPOCHS + 1):
        odds = params[-1] + np.bincount(sentence, params[feature], len(text))
        p = 1 / (1 + np.exp(-odds))
        toxic = np.maximum(-np.expm1(np.bincount(text, -np.logaddexp(0, odds), len(texts))), 1e-9)
        pull = np.where(labels > 0, -(1 - toxic) / toxic, 1.0)[text] * p
        slope = np.append(np.bincount(feature, pull[sentence], len(common)) + 0.3, pull.sum()) / max(len(texts), 1)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params -= 0.2 * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.99**epoch)) + 1e-8)
        params[:-1] = np.maximum(params[:-1], 0)  # words are evidence for toxicity, never against it
    weights = np.zeros(BUCKETS, np.float32)
    weights[common] = np.where(params[:-1] > 0.5, params[:-1], 0)
    return ToxicityModel(weights, float(params[-1]))


def learn(docs: DataFrame, labels: DataFrame, size: int = SAMPLE, most_bytes: int = SAMPLE_BYTES) -> ToxicityModel:
    """Fit on at most ``size`` documents of ``docs`` (doc, text) that ``labels`` (doc, label) marks, of ``most_bytes`` together."""
    rows = sample(docs, labels, size, most_bytes)
    return fit(rows.column("text").combine_chunks(), rows.column("label").to_numpy())


def scored(docs: DataFrame, model: ToxicityModel, keep: str = "*", offending: float = 0.5, text_column: str = "text") -> DataFrame:
    """The columns ``keep`` as struct ``doc``, ``score``, and ``sentences`` with a probability from ``offending``.

    Whole texts are scored; null and empty ones score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(keep).alias("doc"), F.col(text_column).cast("string").alias("scored_text"))
    schema = T.StructType([rows.schema["doc"], T.StructField("score", T.DoubleType()), T.StructField("sentences", T.ArrayType(T.StringType()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "scored_text"):
            texts = batch.column("scored_text")
            scores, chances, text, begin = shared.value.score(texts)
            found: list[list[str]] = [[] for _ in range(len(texts))]
            data, offsets = text_buffer(texts)
            for k in np.flatnonzero(chances >= offending):
                end = begin[k + 1] if k + 1 < len(begin) and text[k + 1] == text[k] else offsets[text[k] + 1]
                found[text[k]].append(data[begin[k] : end].tobytes().decode(errors="replace").strip())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(scores), pa.array(found, pa.list_(pa.string()))], ["doc", "score", "sentences"]
            )

    return rows.mapInArrow(frugal(score), schema)
