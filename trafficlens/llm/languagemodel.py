"""Scoring documents with a bigram language model of their own corpus.

Stupid backoff: a word after another scores its share among the words that
follow there, or, for a pair that no other text holds, a fixed fraction of its
overall share.  A text's own pairs are taken off first, so none vouches for
itself, and a pair seen once need not be stored.  The sum splits into a part by word and a correction by
pair.  The most frequent words and pairs, tables of fixed size, are looked up
inside the tasks that read the text; all others are exploded from the
documents, joined to the corpus's counts and summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.llm.tables import most_frequent, written
from trafficlens.llm.words import ODD, slices, word_hashes
from trafficlens.llm.workers import frugal

VOCABULARY = 1 << 20  # words whose counts are sent to every task; all others are joined
FREQUENT = 1 << 20  # pairs whose correction is sent to every task; all others are joined
BACKOFF = 0.4
PART = 4 << 20  # bytes of text that a task takes apart at a time
NUMBER = 21  # bits of a word's number
WORD = 1  # the follower in the key of a single word


def _distinct(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The different rows of columns of one length, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    first = np.flatnonzero(new)
    return [c[first] for c in columns], np.diff(np.append(first, len(order)))


class Places:
    """Where values stand in an array of different ones; a value's hash leads to the few that it can equal."""

    def __init__(self, values: np.ndarray) -> None:
        bits = max(1, len(values).bit_length())
        self.shift = np.uint64(64 - bits)
        slots = self._slots(values)
        self.order = np.argsort(slots)
        self.values = values[self.order]
        self.ends = np.searchsorted(slots[self.order], np.arange((1 << bits) + 1)).astype(np.int32)

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) * ODD >> self.shift).astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        slots = self._slots(values)
        at, end = self.ends[slots], self.ends[slots + 1]
        found, left = np.full(len(values), -1), np.flatnonzero(at < end)
        while len(left):
            hit = self.values[at[left]] == values[left]
            found[left[hit]] = self.order[at[left[hit]]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < end[left]]
        return found


class Vocabulary:
    """The most frequent words by their hashes, and for each number its count and the log of its share.

    Words that are not in it have number 0, which counts as seen once; the log
    of their real count is added by a join.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, total: int) -> None:
        self.places = Places(hashes)
        self.counts = np.concatenate([[1], counts])
        self.shares = np.log(self.counts / max(total, 1))

    def numbers(self, words: np.ndarray) -> np.ndarray:
        return self.places.find(words) + 1

    def pairs(self, words: np.ndarray, numbers: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Key and follower of every pair of neighbours, and its text.

        Two numbers make one key with follower 0; if a word has none, the key
        is the first word's hash and the follower the second's.
        """
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        inside = text[1:] == text[:-1]
        a, b = numbers[:-1][inside], numbers[1:][inside]
        keys, followers = a << NUMBER | b, np.zeros(len(a), np.int64)
        other = np.flatnonzero((a == 0) | (b == 0))
        if len(other):
            keys[other], followers[other] = words[:-1][inside][other], words[1:][inside][other]
        return keys, followers, text[1:][inside]

    def corrections(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """What a pair of word numbers adds to the backed-off score of its second word, but for the log of the pair's count."""
        return -np.log(self.counts[a]) - np.log(BACKOFF) - self.shares[b]


def model_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, ``n_words``, ``log_prob`` (natural, of the whole text) and ``perplexity`` of every document.

    Words and pairs are counted over all documents.  A null or empty text has
    no words, log_prob 0 and a null perplexity.  Repeated rows are scored, and
    counted, as often as they occur, each as a text of its own.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PART):
            words, n = np.unique(word_hashes(batch.column("text"))[0].astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PART):
            words, offsets = word_hashes(batch.column("text"))
            words = words.astype(np.int64)
            keys, followers, _ = vocabulary.value.pairs(words, vocabulary.value.numbers(words), offsets)
            numbered = followers == 0
            found, n = np.unique(keys[numbered], return_counts=True)
            rest = ~numbered
            columns = np.append(found, keys[rest]), np.append(np.zeros_like(found), followers[rest]), np.append(n, np.ones(rest.sum(), np.int64))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "follower", "n"])

    words = written(texts.select("text").mapInArrow(frugal(count_words), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    top = most_frequent(words, VOCABULARY).toArrow()
    total = words.agg(F.sum("n")).first()[0] or 0
    vocabulary = context.broadcast(Vocabulary(top.column("word").to_numpy(), top.column("n").to_numpy(), total))
    pairs = written(
        texts.select("text").mapInArrow(frugal(count_pairs), "key long, follower long, n long")
        .groupBy("key", "follower").agg(F.sum("n").alias("n")).where("n > 1"),
        "pair-counts",
    )
    numbered = pairs.where("follower = 0").select("key", "n")

    def corrections(keys: np.ndarray) -> np.ndarray:
        return vocabulary.value.corrections(keys >> NUMBER, keys & (1 << NUMBER) - 1)

    often = most_frequent(numbered, FREQUENT).toArrow()
    keys = often.column("key").to_numpy()
    frequent = context.broadcast((Places(keys), often.column("n").to_numpy(), corrections(keys)))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with the score of all that is known here, and one per other word and pair of it."""
        row, (places, counts, corrections), model = TaskContext.get().partitionId() << 40, frequent.value, vocabulary.value
        for batch in slices(batches, "text", PART):
            words, offsets = word_hashes(batch.column("text"))
            words = words.astype(np.int64)
            numbers = model.numbers(words)
            pairs, followers, text = model.pairs(words, numbers, offsets)
            n_words = np.diff(offsets)
            before = np.concatenate([[0], np.cumsum(model.shares[numbers])])
            scores = before[offsets[1:]] - before[offsets[:-1]] + np.log(BACKOFF) * np.maximum(n_words - 1, 0)
            # A text's number and its pair's fit into one, as a part has fewer than 2^21 texts.
            numbered = followers == 0
            codes, times = np.unique(text[numbered] << 2 * NUMBER | pairs[numbered], return_counts=True)
            of, pair = codes >> 2 * NUMBER, codes & (1 << 2 * NUMBER) - 1
            place = places.find(pair)
            here = place >= 0
            others = counts[place[here]] - times[here]  # in other texts
            more = np.where(others > 0, times[here] * (np.log(np.maximum(others, 1)) + corrections[place[here]]), 0)
            scores += np.bincount(of[here], more, len(n_words))
            rare = np.flatnonzero(numbers == 0)
            of_rare = np.searchsorted(offsets, rare, "right") - 1
            rest, n_rest = _distinct(
                np.concatenate([text[~numbered], of_rare]), np.concatenate([pairs[~numbered], words[rare]]),
                np.concatenate([followers[~numbered], np.full(len(rare), WORD)]),
            )
            rest = [np.append(a, b) for a, b in zip((of[~here], pair[~here], np.zeros((~here).sum(), np.int64)), rest, strict=True)]
            times = np.append(times[~here], n_rest)
            rows = row + np.arange(len(n_words))
            row += len(n_words)
            # A document's own row has a key that no word or pair equals.
            own = [pa.array(rows), batch.column("id"), pa.array(n_words), pa.array(scores), pa.array(-1 - rows), pa.array(np.zeros_like(rows))]
            yield pa.RecordBatch.from_arrays([*own, pa.nulls(len(rows), pa.int64())], schema.names)
            none = [pa.nulls(len(times), t) for t in (batch.schema.field("id").type, pa.int64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(rows[rest[0]]), *none, pa.array(rest[1]), pa.array(rest[2]), pa.array(times)], schema.names)

    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("id", docs.schema[id_column].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("score", T.DoubleType()), T.StructField("key", T.LongType()), T.StructField("follower", T.LongType()),
                           T.StructField("times", T.LongType())])

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.zeros_like(keys)), batch.column("n"), pa.array(corrections(keys))], ["key", "follower", "n", "more"])

    def without_number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(vocabulary.value.numbers(batch.column("word").to_numpy()) == 0))

    def correct_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per pair and word of it without a number; the first has the correction but for those words' counts."""
        for batch in batches:
            keys, followers, n = (c.to_numpy() for c in batch.columns)
            a, b = vocabulary.value.numbers(keys), vocabulary.value.numbers(followers)
            more = vocabulary.value.corrections(a, b)
            for words, rare, part in ((keys, a == 0, more), (followers, b == 0, np.where(a == 0, 0.0, more))):
                yield pa.RecordBatch.from_arrays([pa.array(c[rare]) for c in (keys, followers, n, words, part)], ["key", "follower", "n", "word", "part"])

    # A word seen once adds the log of 1, and is in no pair seen more often.
    others = words.where("n > 1").mapInArrow(without_number, "word long, n long")
    rare = (
        pairs.where("follower <> 0").mapInArrow(correct_rare, "key long, follower long, n long, word long, part double")
        .join(others.withColumnRenamed("n", "of_word"), "word")
        .groupBy("key", "follower").agg(F.max("n").alias("n"), F.sum(F.col("part") - F.log("of_word")).alias("more"))
    )
    known = (
        numbered.mapInArrow(correct, "key long, follower long, n long, more double").unionByName(rare)
        .unionByName(others.select(F.col("word").alias("key"), F.lit(WORD).cast("long").alias("follower"), F.lit(None).cast("long").alias("n"), F.log("n").alias("more")))
    )
    in_others = F.col("n") - F.col("times")
    more = F.when(F.col("n").isNull(), F.col("more")).when(in_others > 0, F.log(in_others) + F.col("more"))
    total_score = F.sum(F.coalesce("score", F.lit(0.0)) + F.coalesce(F.col("times") * more, F.lit(0.0)))
    return (
        texts.mapInArrow(frugal(explode), schema).join(known, ["key", "follower"], "left")
        .groupBy("row").agg(F.max("id").alias(id_column), F.max("n_words").alias("n_words"), total_score.alias("log_prob"))
        .select(id_column, "n_words", "log_prob", F.exp(-F.try_divide("log_prob", "n_words")).alias("perplexity"))
    )
