"""Benchmark hits against a plain search over word lists."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from farebox.llm.contamination import benchmark_hits, remove_contamination
from tests.llm.helpers import documents, lower_ascii


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def plain_hits(text, items, window=13):
    words, hit, found = split(text), set(), set()
    for item, other in items:
        own = split(other)
        n = min(window, len(own))
        for k in range(len(own) - n + 1 if n else 0):
            for i in range(len(words) - n + 1):
                if words[i : i + n] == own[k : k + n]:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
    ids = ",".join(sorted(found))
    return len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words)


def corpus():
    rng = random.Random(3)
    word = lambda: rng.choice(["Été", "a", "b2", "the", "ZOO", "Straße", "x-y", "né"])
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 3, 12, 13, 14, 40])))) for i in range(12)]
    items += [(3, items[0][1]), (90, None), (91, ""), (92, "...")]
    texts = [None, "", " .,\n", "a" * 50_000, "é"]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randrange(1, 60))) for _ in range(2)]
        texts.append(", ".join([parts[0], rng.choice(items)[1] or "", parts[1]]))
    return texts + texts[-3:], items


@pytest.mark.parametrize("block_bytes", [64 << 20, 300])
def test_matches_a_plain_search(spark, block_bytes):
    texts, items = corpus()
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_hits(documents(spark, texts), bench, block_bytes=block_bytes).collect()
    assert len(got) == len(texts)
    for row in got:
        assert tuple(row)[1:6] == plain_hits(texts[row.doc_id], items), texts[row.doc_id]


def test_removal_keeps_clean_documents_and_all_columns(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen"
    texts = [None, "", "Clean text.", f"Before. {passage}! After.", passage + " filler" * 400]
    docs = documents(spark, texts).selectExpr("*", "1 AS items", "2 AS hits")
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = remove_contamination(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 4]
    cut = {r.doc_id: r.text for r in remove_contamination(docs, bench, remove="spans").collect()}
    assert cut == {0: None, 1: "", 2: "Clean text.", 3: "Before. ! After.", 4: " filler" * 400}
    small = remove_contamination(docs, bench, block_bytes=10)
    assert sorted(r.doc_id for r in small.collect()) == [0, 1, 2, 4]


@pytest.mark.parametrize("block_bytes", [64 << 20, 10])
def test_removal_is_the_same_for_every_size_of_benchmark(spark, block_bytes):
    words = [f"w{k}" for k in range(20)]
    bench = spark.createDataFrame([(1, " ".join(words[:13])), (2, " ".join(words[7:]))], "item_id long, text string")
    docs = documents(spark, [(1, "clean"), (1, " ".join(words)), (None, " ".join(words)), (None, "clean too")])
    kept = remove_contamination(docs, bench, block_bytes=block_bytes)
    assert sorted(r.text for r in kept.collect()) == ["clean", "clean too"]
    cut = remove_contamination(docs, bench, remove="spans", block_bytes=block_bytes)
    assert sorted(r.text for r in cut.collect()) == ["", "", "clean", "clean too"]


def test_empty_tables(spark):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in benchmark_hits(documents(spark, ["a b"]), bench).collect()] == [0]
    assert benchmark_hits(documents(spark, []), bench).count() == 0
