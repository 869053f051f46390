"""Token ids of whole texts with a word-level vocabulary file of the ``tokenizers`` library.

Most words of a text are common, but most distinct words are rare.  So a
column of texts is taken apart twice, into its distinct words and these into
their distinct runs of letters or signs; only runs go through the model, and
their ids are put together again column by column.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_RUNS = 400_000  # distinct runs that a process remembers before it starts anew
PART = 1 << 20  # characters encoded at a time, so a very long text needs no long list of words
_GAP = re.compile("[ \n]")
# What a plain word may not hold: an apostrophe can start an ending, "<|" a special token.
_SPECIAL = r"<\||[^\t-\r -&(-~À-ÖØ-öø-ÿ]"
_SIGNS = "([^a-zß-öø-ÿ]+)"
_LETTERS_ONLY = re.compile("[a-zß-öø-ÿ]+")
_NOTHING = pa.scalar(b"", pa.large_binary())


def _byte_letters() -> dict[int, str]:
    """Lower-case letters as byte-level vocabularies spell them: a printable character for each UTF-8 byte."""
    spelt = [b for b in range(256) if chr(b).isprintable() and b != 32]
    others = {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in spelt)}
    return {c: "".join(others.get(b, chr(b)) for b in chr(c).encode()) for c in range(0xDF, 0x100)}


_LETTERS = _byte_letters()


def _joined(lists: pa.ListArray, find: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``find`` gives a binary value for each distinct item; those of a list's items come out end to end."""
    items = lists.flatten().dictionary_encode()
    values = find(items.dictionary).take(items.indices)
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, values), _NOTHING)


class _Cache(dict):
    """A dictionary that finds a missing value itself and starts anew when it is full."""

    def __init__(self, find) -> None:
        super().__init__()
        self._find = find

    def __missing__(self, key: str) -> bytes:
        if len(self) >= MAX_RUNS:
            self.clear()
        self[key] = value = self._find(key)
        return value


def _parts(text: str) -> Iterator[str]:
    """A text cut at white space into parts of about ``PART`` characters."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + PART)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


class WordIds:
    """Ids of texts as little-endian 32-bit bytes; the model runs once per distinct run of letters or signs in a column.

    The vocabulary drops white space and never joins across it, nor across
    the border between letters and signs, so a text's ids are those of its
    runs, one after the other.
    """

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary``: the content of the tokenizer's JSON file."""
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._runs = _Cache(self._run)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each whole text; a null is empty."""
        if len(texts) == 1:
            return [b"".join(self._texts(pa.array([part]))[0].as_py() for part in _parts(texts[0].as_py() or ""))]
        return self._texts(texts).to_pylist()

    def forget(self) -> None:
        """Drop the runs that were remembered."""
        self._runs.clear()

    def _texts(self, texts: pa.Array) -> pa.Array:
        return _joined(pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null("")), self._words)

    def _words(self, words: pa.Array) -> pa.Array:
        apart = pc.replace_substring_regex(pc.utf8_lower(words), _SIGNS, r" \1 ")
        return _joined(pc.split_pattern(pc.if_else(pc.match_substring_regex(words, _SPECIAL), words, apart), " "), self._found)

    def _found(self, runs: pa.Array) -> pa.Array:
        return pa.array(map(self._runs.__getitem__, runs.to_numpy(False).tolist()), pa.large_binary())

    def _run(self, run: str) -> bytes:
        if _LETTERS_ONLY.fullmatch(run):
            spelt = run if run.isascii() else run.translate(_LETTERS)
            return np.array([t.id for t in self._model.tokenize(spelt)], "<u4").tobytes()
        return self._whole(run)

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@functools.lru_cache(1)
def word_ids(vocabulary: str) -> WordIds:
    """The encoder of a vocabulary; a worker process keeps it from task to task."""
    return WordIds(vocabulary)
