"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import near_duplicates as module
from farebox.llm.components import connected_components
from farebox.llm.near_duplicates import near_duplicates, remove_near_duplicates
from tests.llm.helpers import documents, lower_ascii


def plain_groups(pairs, words, percent=80):
    sets = []
    for _, text in pairs:
        own = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(pairs)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(pairs):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted((doc_id, len(s), least[top(i)], least[top(i)] == doc_id) for i, ((doc_id, _), s) in enumerate(zip(pairs, sets)))


def corpus(copies, seed=2):
    """Unrelated texts, texts with a common passage, and copies with ever more words replaced."""
    rng = random.Random(seed)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, base = text(40), text(120)
    texts = [None, "", " \n", "one", "ONE", "one two", "x " * 60_000]
    texts += [" ".join(text(rng.randrange(1, 80))) for _ in range(60)]
    texts += [" ".join(text(30) + passage + text(30)) for _ in range(60)]
    for _ in range(copies):
        own = list(base)
        for _ in range(rng.randrange(9)):
            own[rng.randrange(len(own))] = f"edit{rng.randrange(40)}"
        texts.append(" ".join(own))
    chain = text(100)
    for _ in range(12):
        chain = chain[3:] + text(3)
        texts.append(" ".join(chain))
    texts += texts[-5:]
    ids = rng.sample(range(10 * len(texts)), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("small_band", [16, 2])
def test_groups_equal_all_pairs(spark, monkeypatch, small_band):
    monkeypatch.setattr(module, "SMALL_BAND", small_band)
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 1500)
    pairs = corpus(150)
    got = near_duplicates(documents(spark, pairs).selectExpr("*", "1 AS set_id"), words=4)
    assert sorted(tuple(r) for r in got.collect()) == plain_groups(pairs, 4)


def test_odd_rows(spark):
    pairs = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, None), (3, None), (3, "")]
    docs = documents(spark, pairs).selectExpr("*", "0 AS kept", "0 AS component_id")
    rows = near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, 0, True), (0, 2, 1, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (3, 0, 3, True)]
    kept = remove_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 1, 3, 3]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_blocks_of_many_short_texts_take_little_memory():
    # Two blocks as a large group of short texts gives them: 2,500 sets of 20 shingles each, in pairs of near copies.
    rng = np.random.default_rng(1)
    ours = rng.integers(-(1 << 60), 1 << 60, (2500, 20))
    theirs = ours.copy()
    theirs[::2, 0] += 1
    theirs[1::2, :3] += 1
    kind = pa.list_(pa.struct([("set_id", pa.binary()), ("shingles", pa.list_(pa.int64()))]))
    side = lambda name, sets: [{"set_id": name + str(i).encode(), "shingles": s} for i, s in enumerate(sets.tolist())]
    batch = pa.RecordBatch.from_arrays([pa.array([side(b"a", ours)], kind), pa.array([side(b"b", theirs)], kind)], ["loose", "members"])
    tracemalloc.start()
    (links,) = module._block_links(80)([batch])
    assert tracemalloc.get_traced_memory()[1] < 150 << 20
    tracemalloc.stop()
    assert sorted(zip(*links.to_pydict().values())) == sorted((b"b%d" % i, b"a%d" % i) for i in range(0, 2500, 2))


def test_estimates_are_close():
    rng = np.random.default_rng(1)
    for share in (0.3, 0.8, 0.95):
        found = []
        for _ in range(60):
            values = rng.integers(1, 2**63, 2000, dtype=np.uint64) * np.uint64(2)
            common = int(2000 * share)
            a = np.sort(values[: common + (2000 - common) // 2])
            b = np.sort(np.concatenate([values[:common], values[common + (2000 - common) // 2 :]]))
            one, two = (module.registers(x, np.array([0, len(x)])) for x in (a, b))
            found.append(module.estimated_similarity(one, two, np.array([len(a)]), np.array([len(b)]))[0])
        assert abs(np.mean(found) - share) < 0.03


def test_components_of_a_long_path(spark):
    n = 300
    order = random.Random(5).sample(range(n), n)
    links = spark.createDataFrame([(order[i], order[i + 1]) for i in range(n - 1)] + [(1000, 1001)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(n), 0), 1000: 1000, 1001: 1000}
