"""Token ids, prefix counts and token files against the tokenizers library itself."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm.token_counts import longest_prefix, prefix_token_counts, tokens_of_prefix
from farebox.llm.token_files import Codebook, code_lengths, read_token_files, write_token_files
from farebox.llm.tokens import encoded_slices, tokenizer_path
from farebox.sources.tables import new_workspace
from tests.llm.helpers import documents

PARTS = ["a", "B", "é", "ñ", " ", "  ", "\n", "\t", " ", "　", " ", "\x85", "'s", "'", "'re", " 'll", "12", "3",
         "<|endoftext|>", "<|end", "́", ".", "!!", "?,", "漢字", "😀", "\x00", "\x1c", "\r\n", "ß", "İ", "the", "ing", "than"]


def odd_texts(n, longest, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(longest))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_librarys(name):
    path = tokenizer_path(name)
    texts = odd_texts(5000, 14)
    want = [x.ids for x in Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)]
    with open(path, encoding="utf-8") as file:
        slices = list(encoded_slices(pa.array(texts), file.read()))
    got = [ids[rows[i] : rows[i + 1]].tolist() for at, to, ids, rows in slices for i in range(to - at)]
    assert got == want


def test_every_prefix_has_its_exact_count(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", *odd_texts(300, 12), "antidisestablishmentarianism" * 20]
    budget = 3
    rows = prefix_token_counts(documents(spark, texts), path, limit=budget).withColumns(
        {"half": tokens_of_prefix(F.expr("size(prefix_tokens) div 2")), "fits": longest_prefix(budget)}
    )
    rows = rows.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        want = [len(x.ids) for x in library.encode_batch_fast([text[: k + 1] for k in range(len(text))], add_special_tokens=False)]
        assert row.prefix_tokens == want, repr(text)
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), want[-1] if want else 0)
        assert row.over_limit == (row.n_tokens > budget)
        fitting = max([0, *(k + 1 for k, n in enumerate(want) if n <= budget)])
        assert row.fits == fitting
        assert row.fitting_chars == (len(text) if row.n_tokens <= budget else fitting)
        assert row.half == ([0, *want][len(text) // 2])


def test_code_lengths_are_limited_and_optimal():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 1000])
    free, short = code_lengths(counts, 16), code_lengths(counts, 4)
    for lengths, most in ((free, 16), (short, 4)):
        assert lengths.max() <= most and np.isclose((0.5**lengths).sum(), 1)
    assert (counts * free).sum() == 1 * 9 + 1 * 9 + 2 * 8 + 3 * 7 + 5 * 6 + 8 * 5 + 13 * 4 + 21 * 3 + 34 * 2 + 1000
    assert code_lengths(np.array([7]), 16).tolist() == [1]
    with pytest.raises(ValueError):
        code_lengths(np.ones(5, int), 2)


def test_codes_round_trip():
    rng = np.random.default_rng(2)
    ids = np.minimum(rng.zipf(1.3, 10_000), 3000).astype(np.int32)
    values, counts = np.unique(ids, return_counts=True)
    book = Codebook(values, code_lengths(counts, 16), 16)
    for n in (0, 1, 255, 256, 257, 10_000):
        payload, checkpoints = book.encode(ids[:n])
        assert np.array_equal(book.decode(payload, checkpoints, n), ids[:n])


def test_files_return_every_document_in_order(spark):
    path = tokenizer_path("word_bpe_49k.json")
    texts = [None, "", *odd_texts(200, 30), "long text, " * 3000]
    pairs = list(enumerate(texts)) + [(None, "no id"), (7, texts[7]), (7, "same id")]
    random.Random(4).shuffle(pairs)
    folder = new_workspace(spark, "test-token-files")
    write_token_files(documents(spark, pairs), folder, path, block_tokens=50)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(path)
    want = sorted((-1 if i is None else i, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in pairs)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids) for r in rows) == want
    assert [r.doc_id for r in rows] == [None] + sorted(i for i, _ in pairs if i is not None)
    start = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += r.n_tokens


def test_files_of_no_documents(spark):
    folder = new_workspace(spark, "test-token-files")
    write_token_files(documents(spark, []), folder, tokenizer_path("word_bpe_49k.json"))
    assert read_token_files(spark, folder).count() == 0


def test_long_batches_take_little_memory():
    texts = pa.array(["some words of a long batch, and more of them. " * 200] * 900)
    path = tokenizer_path("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    next(encoded_slices(texts, tokenizer))  # the tables that a worker keeps
    tracemalloc.start()
    try:
        assert sum(to - at for at, to, _, _ in encoded_slices(texts, tokenizer)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 25 << 20
    finally:
        tracemalloc.stop()
