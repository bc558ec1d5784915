"""Packing: exact coverage, no overlap, and close to the smallest number of sequences."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from farebox.llm.packing import Bins, pack_documents, packed_sequences
from farebox.llm.tokens import tokenizer_path
from tests.llm.helpers import documents

PATH = tokenizer_path("byte_bpe_50k.json")


def texts(n):
    rng = random.Random(9)
    return [None, "", *(" ".join(rng.choice(["the", "mouse", "Élan", "12"]) for _ in range(int(rng.paretovariate(1) * 4))) for _ in range(n))]


def check(rows, pairs, size):
    """Every document's ids once, in order; sequences without gaps or overlap."""
    library = Tokenizer.from_file(PATH)
    want = []
    for i, text in pairs:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
        want += [(i, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return len(places), -(-sum(x[3] for x in want) // size)


def test_all_pieces_are_placed_once(spark):
    pairs = [*enumerate(texts(600)), (3, "again"), (3, "again")]
    docs = documents(spark, pairs).selectExpr("*", "1 AS length", "2 AS bin")
    for group in (50_000, 100):
        used, least = check(pack_documents(docs, PATH, size=64, group_pieces=group).collect(), pairs, 64)
        assert used <= least + 1


def test_pieces_too_large_to_share_a_sequence(spark):
    pairs = [(i, "a b c d e f g h i j") for i in range(300)]
    used, _ = check(pack_documents(documents(spark, pairs), PATH, size=16, group_pieces=50).collect(), pairs, 16)
    assert used == 300


def test_exchanges_empty_a_bin():
    # Best fit leaves 6 bins for these; five hold them all.
    lengths = np.array([6, 6, 5, 5, 4, 4, 4, 3, 3, 3, 3, 2, 2])
    bins = Bins(lengths, 10)
    before = (bins.fill**2).sum()
    bins.search()
    assert (bins.fill > 0).sum() == 5 and (bins.fill**2).sum() >= before
    assert np.array_equal(np.bincount(bins.bin, lengths, len(bins.fill)), bins.fill)


def test_search_never_overfills_and_never_adds_bins():
    rng = np.random.default_rng(0)
    for _ in range(60):
        size = int(rng.integers(8, 60))
        lengths = rng.integers(1, size + 1, int(rng.integers(1, 80)))
        bins = Bins(lengths, size)
        before = (bins.fill > 0).sum()
        bins.search()
        assert bins.fill.max() <= size and (bins.fill > 0).sum() <= before
        assert np.array_equal(np.bincount(bins.bin, lengths, len(bins.fill)), bins.fill)


def test_sequences_hold_the_ids(spark):
    rows = packed_sequences(documents(spark, ["one two three", None, "four"]), PATH, size=64).collect()
    library = Tokenizer.from_file(PATH)
    (row,) = rows
    want = {0: "one two three", 1: "", 2: "four"}
    assert row.ids == [x for i in row.doc_ids for x in [*library.encode(want[i]).ids, 0]]


def test_no_documents(spark):
    assert pack_documents(documents(spark, []), PATH).count() == 0
