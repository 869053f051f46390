"""Packing token ids of documents into training windows of fixed size.

Sum-of-squares online packing: a task keeps, for each fill level, the number
of partly filled windows at that level, and puts the next piece where the sum
of the squared counts ends up smallest.  That keeps every level in small
supply and its complement in stock, so windows close full.  A task holds a
bounded number of open windows; one more makes it lay the two fullest end to
end and cut a full window off.  At its end it does so with all open ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from trafficlens.llm.tokenid import word_ids
from trafficlens.llm.words import slices
from trafficlens.llm.workers import frugal

MAX_OPEN = 1024
ENCODED_BYTES = 2 << 20  # of texts encoded at a time
FLUSH_ROWS = 20_000
FLUSH_TOKENS = 1_000_000


class Piece:
    """A run of one document's ids."""

    __slots__ = ("doc", "start", "ids")

    def __init__(self, doc: tuple, start: int, ids: bytes) -> None:
        self.doc, self.start, self.ids = doc, start, ids

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.doc, self.start, self.ids[: 4 * at]), Piece(self.doc, self.start + at, self.ids[4 * at :])


def refill(pieces: list[Piece], sizes: Iterator[int]) -> Iterator[list[Piece]]:
    """Lay pieces end to end and cut them into windows of the given sizes; the last may be shorter."""
    window: list[Piece] = []
    room = next(sizes)
    for piece in pieces:
        while len(piece) > room:
            head, piece = piece.cut(room)
            yield [*window, head]
            window, room = [], next(sizes)
        window.append(piece)
        room -= len(piece)
        if not room:
            yield window
            window, room = [], next(sizes, 0)
    if window:
        yield window


class Packer:
    """Windows of one task.  ``add`` yields those that a document fills, ``finish`` the rest."""

    def __init__(self, capacity: int, max_open: int = MAX_OPEN) -> None:
        self.capacity, self.max_open = capacity, max_open
        self.counts = np.zeros(capacity + 1, np.int64)  # open windows by fill level
        self.windows: dict[int, list[list[Piece]]] = {}

    def level_for(self, size: int) -> int:
        """The level to fill up with ``size`` ids; 0 opens a new window."""
        levels = np.flatnonzero(self.counts[: self.capacity - size + 1])
        if not len(levels):
            return 0
        after = self.counts[levels + size]
        growth = after - self.counts[levels]  # half the change of the sum of squares, less one
        best = len(levels) - 1 - int(np.argmin(growth[::-1]))  # of equal ones the fullest
        if levels[best] + size < self.capacity and self.counts[size] * 2 + 1 < growth[best] * 2 + 2:
            return 0
        return int(levels[best])

    def add(self, doc: tuple, ids: bytes) -> Iterator[list[Piece]]:
        piece = Piece(doc, 0, ids)
        while len(piece) >= self.capacity:
            head, piece = piece.cut(self.capacity)
            yield [head]
        if not len(piece):
            return
        level = self.level_for(len(piece))
        window = self._take(level) if level else []
        window.append(piece)
        yield from self._put(window, level + len(piece))
        if self.counts.sum() > self.max_open:
            fullest = [p for _ in range(2) for p in self._take(int(np.flatnonzero(self.counts)[-1]))]
            for window in refill(fullest, iter(lambda: self.capacity, None)):
                yield from self._put(window, sum(map(len, window)))

    def finish(self) -> Iterator[list[Piece]]:
        """Full windows, then what is left in windows of a power of two, which need no padding."""
        pieces = self._all()
        left = sum(map(len, pieces))
        sizes = [self.capacity] * (left // self.capacity)
        sizes += [1 << k for k in reversed(range(left.bit_length())) if left % self.capacity >> k & 1]
        if sizes:
            yield from refill(pieces, iter(sizes))

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        return self.windows[level].pop()

    def _put(self, window: list[Piece], level: int) -> Iterator[list[Piece]]:
        if level == self.capacity:
            yield window
        else:
            self.counts[level] += 1
            self.windows.setdefault(level, []).append(window)

    def _all(self) -> list[Piece]:
        pieces = [p for level in sorted(self.windows) for window in self.windows[level] for p in window]
        self.counts[:] = 0
        self.windows.clear()
        return pieces


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2, with_ids: bool = False,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Pieces of all documents, laid into windows (sequences) of at most ``capacity`` ids.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file that drops white
    space.  Each document is its ids and then ``end_id``; a null text has just
    that one.  Returns a row per piece: the document's id, ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence, and the ids themselves if ``with_ids``.
    Repeated rows are packed as often as they occur.  Other columns are not
    read.  A window of a power of two is complete as it is; others are full.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField(id_column, kind)])
    for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"):
        schema.add(name, T.LongType(), False)
    if with_ids:
        schema.add("ids", T.BinaryType(), False)
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer, sequence = word_ids(content.value), Packer(capacity), TaskContext.get().partitionId() << 32
        id_type = None
        rows: list[tuple] = []
        held = 0

        def windows() -> Iterator[list[Piece]]:
            nonlocal id_type
            for batch in slices(batches, text_column, ENCODED_BYTES):
                id_type = batch.schema.field(0).type
                for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1)), strict=True):
                    ids += end
                    yield from packer.add((doc_id, len(ids) // 4), ids)
            yield from packer.finish()

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            types = [id_type] + [pa.int64()] * 6 + [pa.binary()] * with_ids
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

        for window in windows():
            offset = 0
            for piece in window:
                row = (piece.doc[0], piece.start, len(piece), zlib.crc32(piece.ids), piece.doc[1], sequence, offset)
                rows.append((*row, piece.ids) if with_ids else row)
                offset += len(piece)
            sequence, held = sequence + 1, held + offset
            if len(rows) >= FLUSH_ROWS or with_ids and held >= FLUSH_TOKENS:
                yield flush()
                rows, held = [], 0
        if rows:
            yield flush()
        words.forget()

    return docs.select(id_column, text_column).mapInArrow(frugal(pack), schema)
