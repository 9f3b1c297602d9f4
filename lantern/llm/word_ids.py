"""Token ids of whole columns of text, encoding each distinct word once.

A tokenizer that lower-cases, drops white space and never merges across it
gives a text the ids of its words, one after another. So a column is split
into words, and only distinct words go through the `tokenizers` library.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Appended to each document.
END_ID = 2
#: Words kept between batches; past half of this only those stay that come again meanwhile.
CACHED_WORDS = 400_000
#: Text is taken in slices of at most this many bytes, or one row.
SLICE_BYTES = 1_000_000

_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9\s\x1c-\x1f]+")
_PRINTABLE = re.compile("[!-~]+")
_PROBE = "It's  a TEST: don't\nstop 42 times!! Über-große café\tñandú '' x'RE (c)"


def text_column(column: pa.Array) -> pa.Array:
    """The column as large strings without nulls."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES):
    """Yield the batch in row slices of bounded text size."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else []
    for start, end in zip(starts, [*starts[1:], len(groups)]):
        yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[list[str], pa.Array, np.ndarray]:
    """Distinct words between spaces and line feeds, each word's place among them, and where texts begin and end."""
    split = pc.split_pattern(pc.replace_substring(text_column(texts), "\n", " "), " ")
    coded = split.flatten().dictionary_encode()
    bounds = np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]
    return coded.dictionary.to_pylist(), coded.indices, bounds


class WordEncoder:
    """Encodes columns with a tokenizer file; keeps the ids of words it has seen."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._ids: dict[str, bytes] = {}  # as 32-bit integers
        self._older: dict[str, bytes] = {}
        own = self.encode(pa.array([_PROBE]))[0].tolist()
        if own != self._tokenizer.encode(_PROBE, add_special_tokens=False).ids:
            raise ValueError(f"{path} does not encode texts word by word in lower case")

    def _piece(self, piece: str) -> bytes:
        """Ids of one lower-case piece that the tokenizer would not split."""
        ids = self._ids.get(piece) or self._older.get(piece)
        if ids is None:
            mapped = piece if piece.isascii() else self._bytes.pre_tokenize_str(piece)[0][0]
            ids = array("I", [t.id for t in self._tokenizer.model.tokenize(mapped)]).tobytes()
        self._ids[piece] = ids
        return ids

    def _word(self, word: str) -> bytes | None:
        """Ids of a word whose split is plain; None if the whole tokenizer must see it."""
        if _LETTERS.fullmatch(word):
            return self._piece(word.lower())
        if _LETTERS.fullmatch(word, 0, len(word) - 1) and word[-1] in ".,":
            return self._piece(word[:-1].lower()) + self._piece(word[-1])
        if _PRINTABLE.fullmatch(word):
            return b"".join(map(self._piece, _ASCII_PIECES.findall(word.lower())))
        return None

    def _words(self, words: list[str]) -> list[bytes]:
        if len(self._ids) > CACHED_WORDS // 2:
            self._ids, self._older = {}, self._ids
        known, older = self._ids, self._older
        found = list(map(known.get, words))
        rest = []
        for i, ids in enumerate(found):
            if ids is None:
                word = words[i]
                ids = older.get(word) or self._word(word)
                if ids is None:
                    rest.append(i)
                else:
                    found[i] = known[word] = ids
        for i, e in zip(rest, self._tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            found[i] = known[words[i]] = array("I", e.ids).tobytes()
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids as unsigned 32-bit integers, and where each text's ids begin (and the last end)."""
        words, coded, bounds = split_words(texts)
        ids_of = pa.array(self._words(words), pa.large_binary())
        ids = ids_of.take(coded)
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1) // 4
        flat = np.frombuffer(ids.buffers()[2], np.uint32, ends[-1]) if ends[-1] else np.empty(0, np.uint32)
        return flat, ends[bounds]

    def encode_ended(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As encode, with END_ID after each text's ids."""
        ids, starts = self.encode(texts)
        return np.insert(ids, starts[1:], END_ID), starts + np.arange(len(starts))
