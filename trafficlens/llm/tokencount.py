"""Token counts of documents without tokenising every document.

The vocabulary never joins pieces across the space before a word, so a text's
count is the sum over its pre-tokens (a word with the spaces before it).
Pieces are counted once per distinct pre-token and joined to each document's
pre-token frequencies; ids are never kept.  The most frequent pre-tokens, a
table of fixed size, are joined inside the tasks that read the text; all
others go through an ordinary shuffle join.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.llm.tables import most_frequent, written
from trafficlens.llm.words import slices
from trafficlens.llm.workers import frugal

FREQUENT = 1 << 17  # pre-tokens sent to every task
LONGEST_FREQUENT = 64  # characters of a frequent pre-token, which bounds that table's bytes
HELD = 400_000  # distinct pre-tokens that a task counts before it hands them on
_PRE_TOKEN = re.compile(r"[ ▁]+[^ ▁]+(?:[ ▁]+\Z)?|[ ▁]+\Z")


def pre_tokens(text: str) -> list[str]:
    """The words of a text, each with the white space before it; trailing spaces stay with the last word."""
    return _PRE_TOKEN.findall(" " + text) if text else []


def piece_counter(model: bytes):
    """A function from pre-tokens to their numbers of pieces."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    # The library puts a space before every text; a pre-token already has it.
    return lambda words: [len(ids) for ids in processor.encode([w[1:] for w in words], num_threads=1)]


def count_tokens(
    docs: DataFrame, model_file: str, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Bytes and tokens of every whole text with a ``sentencepiece`` model file.

    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` (no begin or end token)
    and ``over_limit`` (more than ``limit`` tokens), a row per input row, also
    for repeated rows and null ids.  A null or empty text has no tokens.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                counts.update(pre_tokens(text or ""))
            if len(counts) > HELD:
                yield out()
                counts.clear()
        if counts:
            yield out()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = piece_counter(model.value)
        for batch in slices(batches, "word"):
            found = pa.array(count(batch.column("word").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], ["word", "n", "pieces"])

    vocabulary = written(
        texts.select("text").mapInArrow(frugal(tally), "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n"))
        .mapInArrow(frugal(pieces), "word string, n long, pieces long"),
        "pre-tokens",
    )
    top = most_frequent(vocabulary.where(F.length("word") <= LONGEST_FREQUENT), FREQUENT)
    frequent = spark.sparkContext.broadcast({row.word: row.pieces for row in top.collect()})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = frequent.value, TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            columns: list[list] = [[], [], [], [], [], []]
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                text = text or ""
                counts = Counter(pre_tokens(text))
                tokens = sum(n * known[w] for w, n in counts.items() if w in known)
                rare = [(w, n) for w, n in counts.items() if w not in known]
                # The row with the sum so far has a key of its own, which no pre-token equals.
                keys = [str(row), *(w for w, _ in rare)]
                more = len(rare)
                for column, values in zip(columns, (
                    [row] * (more + 1), [doc_id] + [None] * more, [len(text.encode())] + [None] * more, keys,
                    [None, *(n for _, n in rare)], [tokens] + [None] * more,
                ), strict=True):
                    column.extend(values)
                row += 1
            types = [pa.int64(), batch.schema.field("id").type, pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=parts.names)

    parts = T.StructType([
        T.StructField("row", T.LongType()), T.StructField("id", docs.schema[id_column].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("word", T.StringType()), T.StructField("n", T.LongType()), T.StructField("tokens", T.LongType()),
    ])

    frequencies = texts.mapInArrow(frugal(split), parts)
    return (
        frequencies.join(vocabulary.select("word", "pieces"), "word", "left")
        .groupBy("row")
        .agg(
            F.max("id").alias(id_column), F.max("n_bytes").alias("n_bytes"),
            F.sum(F.coalesce("tokens", F.col("n") * F.col("pieces"))).alias("n_tokens"),
        )
        .select(id_column, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
