"""Exact token counts of every prefix of a text, for length limits and budgets.

A byte-pair encoding has a useful property: the tokens of a text without its
last token are the tokens of that shorter text.  So one pass over a word finds,
for each prefix, its last token and with it the count: the last token is the
one that the tokenizer keeps apart from the token before it.  Counts of all
prefixes then answer "how many tokens are the first n characters?" and "how
much of this text fits into a budget?" without encoding anything again.

Counts follow the tokenizer for whole texts cut at that place, including its
treatment of white space at the end and of special tokens written in a text.
A NULL text is empty and has no tokens; repeated documents get a row each.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.tokens import PieceTable, piece_starts, piece_table, share_tokenizer, tokenizer_path
from farebox.llm.words import text_slices
from farebox.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 1024

# A run of white space, or what the byte-level split keeps together as one word.
_WORD = regex.compile(r"\s+|(?<! )'(?:s|t|re|ve|m|ll|d)|\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+")
_SPACE = regex.compile(r"\s")
_KEPT = 1 << 20
_KEPT_PREFIX = 24


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class PrefixCounts(PieceTable):
    """Per piece: the token count of each of its prefixes, one for every character."""

    def __init__(self, tokenizer: str):
        super().__init__(tokenizer)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocabulary))
        self.cut_special = re.compile("|".join(map(re.escape, self.special))) if self.special else None

    def _clear(self):
        super()._clear()
        self.known: dict[str, int] = {}
        self.apart: dict[str, bool] = {}

    def _stay_apart(self, a: str, b: str) -> bool:
        """Whether the encoding of ``a + b`` is just these two tokens."""
        if len(self.apart) > _KEPT:
            self.apart.clear()
        apart = a + b not in self.vocabulary and [x.value for x in self.model.tokenize(a + b)] == [a, b]
        self.apart[f"{a} {b}"] = apart
        return apart

    def word(self, word: str) -> list[int]:
        """Counts for each byte prefix of one word, given in byte letters."""
        known, vocabulary, apart = self.known, self.vocabulary, self.apart
        counts, starts = [0], [0]  # per prefix: its tokens and where the last one starts
        for i in range(1, len(word) + 1):
            state = known.get(word[:i]) if i <= _KEPT_PREFIX else None
            if state is None:
                for j in range(max(0, i - self.longest), i):
                    token = word[j:i]
                    if token in vocabulary:
                        if not j:
                            break
                        last = word[starts[j] : j]
                        stay = apart.get(f"{last} {token}")
                        if self._stay_apart(last, token) if stay is None else stay:
                            break
                counts.append(counts[j] + 1)
                starts.append(j)
                if i <= _KEPT_PREFIX:
                    known[word[:i]] = (counts[j] + 1) << 8 | j
            else:
                counts.append(state >> 8)
                starts.append(state & 255)
        if len(known) > _KEPT:
            known.clear()
        return counts[1:]

    def _spell(self, word: str) -> str:
        """A word as byte letters."""
        if word.isascii() and (word.isalnum() or word[1:].isalnum() and word[0] == " "):
            return word.replace(" ", self.letters[32])
        return "".join([self.letters[b] for b in word.encode()])

    @staticmethod
    def _by_character(word: str, counts: list[int]) -> list[int]:
        """Of counts per byte, those at the ends of characters."""
        if word.isascii():
            return counts
        return [counts[k - 1] for k in np.cumsum([len(c.encode()) for c in word]).tolist()]

    def _plain(self, text: str) -> list[int]:
        """Counts for each character prefix of text without special tokens."""
        out, base, space = [], 0, ""
        for match in _WORD.finditer(text):
            word = match[0]
            if _SPACE.match(word):
                out += [base + c for c in self._by_character(word, self.word(self._spell(word)))]
                space = word
                continue
            # The last blank before a word belongs to it, what stands before does not.
            lead = ""
            if space:
                parts = [space[:-1]] if space[-1] == " " else [space[:-1], space[-1]]
                lead, space = self.letters[32] if len(parts) == 1 else "", ""
                base += sum(self.word(self._spell(x))[-1] for x in parts if x)
            counts = self._by_character(word, self.word(lead + self._spell(word))[len(lead) :])
            if word in ("'re", "'ve", "'ll"):
                counts[1] = 2  # without its last letter it is an apostrophe and a word
            out += [base + c for c in counts]
            base = out[-1]
        return out

    def compute(self, texts: list[str]) -> list[list[int]]:
        found = []
        for text in texts:
            letters = text[1:] if text.startswith(" ") else text
            if letters.isalpha():
                own = self.word(self._spell(text))
                found.append(self._by_character(text, own))
                continue
            counts: list[int] = []
            at = base = 0
            for match in self.cut_special.finditer(text) if self.cut_special and "<" in text else ():
                counts += [base + c for c in self._plain(text[at : match.end() - 1])]
                before = counts[match.start() - 1] if match.start() > at else base
                counts.append(before + 1)
                at, base = match.end(), before + 1
            found.append(counts + [base + c for c in self._plain(text[at:])])
        return found


def _count(tokenizer, limit: int, table: bool):
    def count(batches):
        counts = piece_table(PrefixCounts, tokenizer.value)
        for batch in batches:
            for at, to, data, rows in text_slices(batch.column("text")):
                starts = piece_starts(data, rows)
                pieces = counts.lookup(data, starts, np.append(starts[1:], len(data)))
                first = np.searchsorted(starts, rows)
                low, high = counts.ends[pieces - 1], counts.ends[pieces]
                base = np.concatenate([[0], np.cumsum(counts.values[high - 1])])
                chars = np.concatenate([[0], np.cumsum(high - low)])
                n_tokens, fits = np.diff(base[first]), np.diff(chars[first])
                for d in np.flatnonzero(n_tokens > limit).tolist():
                    # The last piece that starts under the limit holds the last prefix within it.
                    k = int(np.searchsorted(base[first[d] : first[d + 1]], base[first[d]] + limit, "left")) - 1 + int(first[d])
                    own = np.flatnonzero(counts.values[low[k] : high[k]] + base[k] - base[first[d]] <= limit)
                    fits[d] = chars[k] - chars[first[d]] + (own[-1] + 1 if own.size else 0)
                columns = [batch.column("doc_id").slice(at, to - at), pa.array(np.diff(rows), pa.int64()), pa.array(n_tokens, pa.int64())]
                columns += [pa.array(n_tokens > limit), pa.array(fits, pa.int64())]
                names = ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"]
                if table:
                    source = np.repeat(low - chars[:-1], high - low) + np.arange(chars[-1])
                    values = counts.values[source] + np.repeat(base[:-1] - base[first[:-1]].repeat(np.diff(first)), high - low)
                    columns.append(pa.ListArray.from_arrays(pa.array(chars[first], pa.int32()), pa.array(values, pa.int32())))
                    names.append("prefix_tokens")
                yield pa.RecordBatch.from_arrays(columns, names)

    return count


def prefix_token_counts(documents: DataFrame, tokenizer: str, limit: int = LIMIT, table: bool = True) -> DataFrame:
    """Token counts per document: of the whole text and, in ``prefix_tokens``, of every prefix.

    ``tokenizer`` is the path of a byte-level tokenizer file.  ``fitting_chars``
    is the length of the longest prefix of at most ``limit`` tokens.  Without
    ``table`` the counts of all prefixes serve only to find that length.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = share_tokenizer(documents.sparkSession, tokenizer)
    schema = f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    return documents.select("doc_id", "text").mapInArrow(_count(shared, limit, table), schema + ", prefix_tokens array<int>" * table)


def tokens_of_prefix(n_chars: Column | int, prefix_tokens: str = "prefix_tokens") -> Column:
    """Tokens of a document's first ``n_chars`` characters, from its stored counts."""
    n = F.least(F.lit(n_chars), F.size(prefix_tokens))
    return F.when(n <= 0, 0).otherwise(F.get(prefix_tokens, n - 1))


def longest_prefix(budget: Column | int, prefix_tokens: str = "prefix_tokens") -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens, from its stored counts."""
    fits = F.transform(F.col(prefix_tokens), lambda n, i: F.when(n <= F.lit(budget), i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))


def document_token_counts(spark, data_dir: str) -> DataFrame:
    """Token counts of every document against the context limit."""
    return prefix_token_counts(read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER), table=False)
