"""Words of whole text columns as hashes, computed for many documents at once.

Arrow hands a task its texts as one byte buffer.  Words are found on those
bytes with array operations, so no Python code runs per word.  Every separator
in use is an ASCII character, which makes byte positions safe in UTF-8.

A word's hash is a polynomial over its bytes modulo 2**64, mixed afterwards;
texts are cut out of one running sum, so a word of any length costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this many bytes; a longer text forms
# a slice of its own.  The arrays beside it take about twenty times its size.
SLICE_BYTES = 512 << 10

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_SPACES = [0x20, *range(0x09, 0x0E)]
#: Bytes of words that end at white space only (punctuation belongs to the word).
SPACED = np.ones(256, bool)
SPACED[_SPACES] = False
#: Bytes of words made of letters and digits; every non-ASCII character is a letter here.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_BYTE_VALUES = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _STEP), ("down", _STEP_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        return cls.up, cls.down


@dataclass
class Words:
    """Words of consecutive documents: byte spans in ``data`` and one hash each."""

    data: np.ndarray  # lower-cased bytes of the documents
    rows: np.ndarray  # documents' byte offsets in data, one more than documents
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # documents' word offsets, one more than documents

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text(self, word: int, n: int) -> bytes:
        """``n`` consecutive words, joined by single spaces."""
        return b" ".join(self.data[self.start[i] : self.end[i]].tobytes() for i in range(word, word + n))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, end row, bytes, byte offsets)``; NULL reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        to = min(to, n)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span ``[start, end)``; equal bytes have equal hashes."""
    up, down = _Powers.get(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=running[1:])
    return mix((running[end] - running[start]) * down[start] + (end - start).astype(np.uint64))


def find_words(data: np.ndarray, rows: np.ndarray, kind: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of ``kind`` bytes inside each document, A-Z lower-cased."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edge = rows[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    opens[edge] = inside[1:-1][edge]
    closes[edge - 1] = inside[1:-1][edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, rows, start, end, span_hashes(data, start, end), np.searchsorted(start, rows))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive word hashes (also across documents: the caller leaves those out)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    last = len(words) - n + 1
    out = np.full(last, n, np.uint64)
    for i in range(n):
        out *= np.uint64(_STEP)
        out += words[i : i + last]
    return mix(out)


def grams(words: Words, n: int, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, first word, document offsets)`` of all ``n``-word windows inside each document.

    With ``short``, a document of fewer words, but not none, has its whole
    sequence as one window.
    """
    counts = words.counts
    whole = np.maximum(counts - n + 1, 0)
    hashes = gram_hashes(words.hash, n)
    document = np.repeat(np.arange(len(counts)), whole)
    offsets = np.concatenate([[0], np.cumsum(whole)])
    at = words.first[:-1][document] + np.arange(len(document)) - offsets[document]
    out = hashes[at]
    if short and (few := np.flatnonzero((counts > 0) & (counts < n))).size:
        extra = np.array([gram_hashes(words.hash[words.first[i] : words.first[i + 1]], counts[i])[0] for i in few], np.uint64)
        out, at = np.insert(out, offsets[few], extra), np.insert(at, offsets[few], words.first[few])
        whole[few] = 1
        offsets = np.concatenate([[0], np.cumsum(whole)])
    return out, at, offsets
