"""Hashing the words of whole text columns at once, for operators that run inside Arrow batches.

A word is a run of characters other than ASCII white space (space and tab to
carriage return); ``A``-``Z`` count as ``a``-``z``.  Every word becomes a
64-bit hash, so a task works on numpy arrays and never on lists of strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW = 1 << 16  # bytes hashed at a time, so scratch arrays stay in the cache however long a text is
ODD = np.uint64(0x9E3779B97F4A7C15)

_random = np.random.default_rng(20240305)
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CODES[65:91] = _CODES[97:123]


def _classes(signs: int) -> np.ndarray:
    out = np.ones(256, np.uint8)
    out[[c for c in range(128) if not chr(c).isalnum()]] = signs
    out[[9, 10, 11, 12, 13, 32]] = 0
    return out


# Classes of bytes: 0 separates words, and a word ends where the class changes.
WORDS = _classes(signs=1)  # signs belong to words
LETTERS = _classes(signs=0)  # letters and digits only
LETTERS_AND_SIGNS = _classes(signs=2)  # runs of signs are words of their own


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0xD6E8FEB86659FD93
_POWERS = _powers(WINDOW, _BASE)
_INVERSE = _powers(WINDOW, pow(_BASE, -1, 1 << 64))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the ``n + 1`` offsets of its texts; a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, classes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text in order, and where its bytes start in the texts laid end to end."""
    data, offsets = text_buffer(texts)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts, hashes, at, before = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0, 0
    while at < len(data):
        end = min(at + WINDOW, len(data))
        if end < len(data):  # stop between words; only a word longer than the window is cut
            gaps = np.flatnonzero((classes[data[at:end]] == 0) | cut[at:end])
            if len(gaps) and gaps[-1]:
                end = at + int(gaps[-1])
            elif not classes[data[at]]:
                end = at + 1
        part = data[at:end]
        kind = classes[part]
        first = kind > 0
        first[1:] &= (kind[1:] != kind[:-1]) | cut[at + 1 : end]
        begin = np.flatnonzero(first)
        if len(begin):
            codes = _CODES[part] * _POWERS[: len(part)]
            codes[kind == 0] = 0
            found = mix(np.add.reduceat(codes, begin) * _INVERSE[begin])
            if kind[0] and kind[0] == before and not cut[at]:  # the rest of a cut word
                hashes[-1][-1:] = mix(hashes[-1][-1:] * ODD + found[:1])
                begin, found = begin[1:], found[1:]
            if len(begin):
                starts.append(begin + at)
                hashes.append(found)
        at, before = end, kind[-1]
    return np.concatenate(hashes), np.concatenate(starts)


def word_hashes(texts: pa.Array, classes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text in order, and the ``n + 1`` offsets of each text's words."""
    hashes, starts = find_words(texts, classes)
    return hashes, np.searchsorted(starts, text_buffer(texts)[1])


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and their offsets by text.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], made)
    length = np.repeat(np.minimum(counts, size), made)
    out = length.astype(np.uint64) * ODD
    for k in range(size):
        have = length > k
        out[have] = mix(out[have] * ODD + words[at[have] + k])
    return out, ends


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        column = batch.column(text)
        _, offsets = text_buffer(column)
        at = 0
        while at < len(column):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
