"""Token ids of whole text columns, exactly as a public tokenizer gives them.

A tokenizer of this kind never joins a word with the white space behind it, so
the ids of a text are those of its *pieces*: a piece is a run of white space
with the word that follows.  Corpora repeat their words, so each task encodes a
piece once and looks it up from then on, by a 64-bit hash of its bytes.

Texts are cut only where the tokenizer itself must cut: before ASCII white
space that follows a character which is certainly not white space, and between
an ASCII letter or digit and a following comma, full stop or similar mark.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from farebox.llm.words import SPACED, span_hashes, text_slices

#: Pieces a task keeps before it starts afresh; only speed depends on it.
KEPT_PIECES = 1 << 21

_SLOT_BITS = 22
_MARKS = np.zeros(256, bool)
_MARKS[list(b",.;:!?")] = True
_PLAIN = np.zeros(256, bool)
_PLAIN[0x30:0x3A] = _PLAIN[0x41:0x5B] = _PLAIN[0x61:0x7B] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer's file once and hand its text (a few MB) to all tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def piece_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each document's start, before white space after a word, before marks."""
    space = ~SPACED[data]
    begins = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        before = data[:-1]
        plain = ~space[:-1] & (before < 0x80)
        # A two-byte character led by C3 to DF is no white space either.
        plain[1:] |= (before[1:] >= 0x80) & (before[1:] < 0xC0) & (before[:-1] >= 0xC3) & (before[:-1] < 0xE0)
        begins[1:-1] = (space[1:] & plain) | (_MARKS[data[1:]] & _PLAIN[before])
    begins[rows] = True
    return np.flatnonzero(begins[: len(data)])


class PieceTable:
    """A list of whole numbers for each piece of text, kept by the piece's hash for the life of a task."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        if any(_MARKS[x] or not SPACED[x] for x in "".join(self.special).encode()):
            raise ValueError("special tokens with white space or punctuation marks would be cut")
        self._clear()

    def _clear(self):
        self.slot_hash = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.slot_piece = np.full(1 << _SLOT_BITS, -1, np.int32)
        self.others: dict[int, int] = {}
        self.values = np.zeros(1 << 20, np.int32)
        self.ends = np.zeros(1 << 16, np.int64)  # the piece numbered 0 is empty
        self.pieces = 1

    def compute(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def add(self, texts: list[str]) -> int:
        """Compute new pieces; returns the number of the first."""
        found = self.compute(texts)
        start = int(self.ends[self.pieces - 1])
        ends = start + np.cumsum([len(x) for x in found])
        if self.pieces + len(found) > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(max(len(self.ends), len(found)), np.int64)])
        if ends[-1] > len(self.values):
            self.values = np.concatenate([self.values, np.zeros(max(len(self.values), int(ends[-1])), np.int32)])
        self.values[start : ends[-1]] = [i for x in found for i in x]
        self.ends[self.pieces : self.pieces + len(found)] = ends
        self.pieces += len(found)
        return self.pieces - len(found)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each piece ``data[start:end]``, new ones encoded on the way."""
        if self.pieces > KEPT_PIECES:
            self._clear()
        hashes = span_hashes(data, starts, ends)
        slots = hashes >> np.uint64(64 - _SLOT_BITS)
        pieces = self.slot_piece[slots]
        missing = np.flatnonzero((pieces < 0) | (self.slot_hash[slots] != hashes))
        if missing.size:
            values, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            known = np.array([self.others.get(h, -1) for h in values.tolist()], np.int32)
            new = np.flatnonzero(known < 0)
            if new.size:
                spans = missing[first[new]]
                raw = data.tobytes()
                at = self.add([raw[a:b].decode() for a, b in zip(starts[spans].tolist(), ends[spans].tolist())])
                known[new] = np.arange(at, at + new.size)
                slots = values[new] >> np.uint64(64 - _SLOT_BITS)
                free = self.slot_piece[slots] < 0
                self.slot_piece[slots[free]] = known[new][free]
                self.slot_hash[slots[free]] = values[new][free]
                lost = self.slot_hash[slots] != values[new]
                # Two new pieces of one slot: the later one stands there with its own hash.
                self.slot_piece[slots[~lost]] = known[new][~lost]
                self.others.update(zip(values[new][lost].tolist(), known[new][lost].tolist()))
            pieces[missing] = known[inverse]
        return pieces


class PieceEncoder(PieceTable):
    """Token ids."""

    def compute(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids of all documents, their offsets)``."""
        starts = piece_starts(data, rows)
        pieces = self.lookup(data, starts, np.append(starts[1:], len(data)))
        counts = self.ends[pieces] - self.ends[pieces - 1]
        total = np.concatenate([[0], np.cumsum(counts)])
        source = np.repeat(self.ends[pieces - 1] - total[:-1], counts)
        source += np.arange(total[-1])
        return self.values[source], total[np.searchsorted(starts, rows)]


_tables: dict[tuple[type, str], PieceTable] = {}


def piece_table(kind: type[PieceTable], tokenizer: str) -> PieceTable:
    """One table of a kind per Python worker, so that later tasks find its pieces."""
    if (kind, tokenizer) not in _tables:
        _tables[kind, tokenizer] = kind(tokenizer)
    return _tables[kind, tokenizer]


def encoded_slices(texts: pa.Array, tokenizer: str):
    """``(first row, end row, ids, id offsets)`` over a string column; NULL reads as empty."""
    encoder = piece_table(PieceEncoder, tokenizer)
    for at, to, data, rows in text_slices(texts):
        yield at, to, *encoder.encode(data, rows)
