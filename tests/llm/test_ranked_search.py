"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from farebox.llm.ranked_search import _Ball, _Search, _Vectors, ranked_documents
from tests.llm.helpers import documents, lower_ascii


def terms(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower_ascii(text))


def expected(docs, items, best=10) -> list[tuple]:
    found = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    found = [(doc_id, tf, sum(tf.values())) for doc_id, tf in found if tf]
    n_docs, n_terms = len(found), sum(n for *_, n in found)
    df = Counter(t for _, tf, _ in found for t in tf)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * k + 1))) for t, k in df.items()}
    out = []
    for item, text in items:
        scores = []
        for doc_id, tf, n in found:
            m = 100 - 75 + (75 * n * n_docs) // n_terms
            score = sum(weight[t] * (1_000_000_000 * tf[t] // (1000 * tf[t] + 8 * m)) for t in terms(text) if t in tf)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def made_texts(seed: int, count: int) -> list[str | None]:
    """Texts made up for the tests: words of very uneven frequency, copies, NULLs and empty texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Été", "W3", "a-b"]
    text = lambda: " ".join(words[min(int(rng.paretovariate(0.6)), 402)] for _ in range(rng.choice([1, 5, 40, 200])))
    texts = [text() for _ in range(count)]
    return texts + rng.choices(texts, k=count // 4) + texts[:1] * 30 + [None, "", "--"]


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_equals_scoring_all(spark, block_bytes):
    docs = list(enumerate(made_texts(3, 500)))
    items = [(i, text) for i, text in enumerate(made_texts(4, 30))]
    queries = spark.createDataFrame(items, "item_id int, text string")
    got = ranked_documents(documents(spark, docs).repartition(3), queries, block_bytes=block_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, items)


def test_very_long_text_repeated_rows_and_missing_ids(spark):
    docs = [(5, "apple pear"), (5, "apple pear"), (None, "apple pear"), (7, "plum " * 300_000 + "apple"), (8, "fig")]
    queries = spark.createDataFrame([("a", "Apple"), (None, "fig fig"), ("a", "plum")], "item_id string, text string")
    got = ranked_documents(documents(spark, docs).selectExpr("*", "1 as score", "2 as rank", "3 as n"), queries)
    assert [(r.item_id, r["rank"], r.doc_id) for r in got.orderBy("item_id", "score", "rank").collect() if r.item_id is None] == [(None, 1, 8)]
    ranks = sorted((r["rank"], r.doc_id or 0) for r in got.where("item_id = 'a'").collect())
    assert ranks == [(1, 5), (1, 7), (2, 5), (3, 0), (4, 7)]


def test_nothing_to_find(spark):
    nothing = spark.createDataFrame([], "item_id int, text string")
    one = spark.createDataFrame([(1, "word"), (2, None), (3, "?")], "item_id int, text string")
    assert ranked_documents(documents(spark, ["a word"]), nothing).collect() == []
    assert ranked_documents(documents(spark, []), one).collect() == []
    assert ranked_documents(documents(spark, [None, "other"]), one).collect() == []


def test_bounds_hold_and_leave_leaves_unread():
    rng = np.random.default_rng(5)
    topic = np.repeat(np.arange(20), 50)
    sets = [np.unique(rng.integers(0, 30, 25) + 30 * t) for t in topic]
    ends = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
    vectors = _Vectors(np.arange(1000), np.concatenate(sets), rng.integers(1, 800_000, ends[-1]), ends)
    weights, group = rng.integers(1, 9000, 600), np.arange(600) // 30
    tree = _Ball(vectors, np.sqrt(weights), group, 16)
    one = _Search(np.arange(30), np.ones(30, np.int64), weights, np.sqrt(weights), group, 5)

    def check(ball) -> int:
        if ball.leaf:
            ids, used, table = ball.leaf
            top = (table @ one.factor[used]).max()
            leaves = 1
        else:
            (top, left), (other, right) = map(check, ball.halves)
            top, leaves = max(top, other), left + right
        assert top <= one.bound(ball)
        return top, leaves

    _, leaves = check(tree)
    assert 0 < one.visit(tree) < leaves / 4
