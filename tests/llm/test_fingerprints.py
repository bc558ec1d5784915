"""Fingerprints: likeness against plain sets, neighbours by id, equal texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from farebox.llm.fingerprints import document_versions, sectioned_differences
from farebox.sources.tables import new_workspace
from tests.llm.helpers import documents


def share(a, b):
    one, two = ({x for x in t.split("\n") if x} for t in (a, b))
    return len(one & two) / len(one | two) if one | two else 1.0


def test_versions_and_neighbours(spark):
    rng = random.Random(3)
    lines = [f"líne {k} 😀" for k in range(40)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(0, 30))) for _ in range(60)]
    texts += [None, "", "x" * 9, texts[0], texts[0], "\n".join(f"row {k}" for k in range(150))]
    ids = rng.sample(range(-50, 10**12), len(texts))
    folder = new_workspace(spark, "test-versions")
    documents(spark, list(zip(ids, texts))).selectExpr("*", "1 AS own", "2 AS key").write.parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: r for r in document_versions(spark, folder).collect()}
    assert len(rows) == len(texts)
    order = [(i, t or "") for i, t in sorted(zip(ids, texts))]
    prints = {}
    for k, (doc_id, text) in enumerate(order):
        following = order[(k + 1) % len(order)][1]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        row = rows[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(share(text, edited)) and row.near_next == pytest.approx(share(text, following))
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert prints.setdefault(edited, row.edited_fingerprint) == row.edited_fingerprint


def test_edits_of_a_text_without_line_breaks_stay_local(spark):
    rng = random.Random(5)
    spaced = [" ".join(f"w{rng.randrange(10_000)}" for _ in range(1000)) for _ in range(2)]
    unspaced = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(5000)) for _ in range(2)]
    folder = new_workspace(spark, "test-versions")
    documents(spark, spaced + unspaced).write.parquet(f"{folder}/documents.parquet")
    for row in document_versions(spark, folder).collect():
        # Three of four quarters are common, of five in all.
        assert 0.4 < row.near_edited < 0.8 and row.near_next == 0


def test_a_very_long_text_is_compared_whole(spark):
    rng = random.Random(6)
    text = "".join(rng.choice("abcdefghij klmnop") for _ in range(1_000_000))
    folder = new_workspace(spark, "test-versions")
    documents(spark, [text, text[:500_000] + "!" + text[500_000:]]).write.parquet(f"{folder}/documents.parquet")
    for row in document_versions(spark, folder).collect():
        assert row.near_next > 0.999 and 0.4 < row.near_edited < 0.8


def test_larger_tables_count_as_sets_do(spark):
    rng = random.Random(7)
    sets = [rng.sample(range(1, 4000), rng.choice([0, 1, 5, 60, 900])) for _ in range(80)]
    pairs = list(zip(range(40), sets, sets[40:])) + [(40, [1, 2], [1, 2])]
    found = sectioned_differences(spark.createDataFrame(pairs, "pair long, a array<long>, b array<long>"))
    assert {r.pair: r.differing for r in found.collect()} == {k: len(set(a) ^ set(b)) for k, a, b in pairs if a or b}


def test_larger_tables_shuffle_counts_alone(spark):
    pairs = spark.createDataFrame([(1, [1, 2, 3], [3, 4])], "pair long, a array<long>, b array<long>")
    plan = sectioned_differences(pairs)._jdf.queryExecution().executedPlan().toString()
    before = plan.split("Exchange")
    assert len(before) == 2 and "partial_sum" in before[1]


def test_odd_rows(spark):
    for pairs in ([], [(1, "only\none")], [(1, "a"), (1, "a"), (1, "b"), (None, None), (None, "c")]):
        folder = new_workspace(spark, "test-versions")
        documents(spark, pairs).write.parquet(f"{folder}/documents.parquet")
        rows = document_versions(spark, folder).collect()
        assert len(rows) == len(pairs) and all(0 <= r.near_next <= 1 and r.edited_sha256 for r in rows)
