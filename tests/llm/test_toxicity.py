"""The factorisation machine on texts made up for the test, and on held-out rows of the tables."""

from __future__ import annotations

import random
import zlib

import numpy as np

from farebox.llm.toxicity import document_toxicity, remove_toxic, score_toxicity, train_toxicity
from farebox.sources.tables import read_table
from tests.llm.helpers import documents

LABELS = "doc_id long, quality int, toxic int"


def made_up(n):
    """Neither word alone is toxic, only both together: a linear model cannot learn that."""
    rng = random.Random(6)
    rows = []
    for i in range(n):
        words = [f"word{rng.randrange(300)}" for _ in range(rng.randrange(5, 40))]
        first, second = rng.random() < 0.5, rng.random() < 0.5
        words += ["Insult"] * first + ["group"] * second
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(first and second)))
    return rows


def test_pairs_of_terms_are_learnt(spark):
    rows = made_up(4000)
    docs = documents(spark, [r[:2] for r in rows])
    labels = spark.createDataFrame([(i, 1, y) for i, _, y in rows], LABELS)
    scored = {r.doc_id: r for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    held = [i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sorted(i for i in scored if scored[i].held_out) == held
    right = np.mean([scored[i].predicted == rows[i][2] for i in held])
    assert right > 0.97, right


def test_odd_rows_and_removal(spark):
    rows = made_up(1500)
    docs = documents(spark, [r[:2] for r in rows])
    model = train_toxicity(docs, spark.createDataFrame([(i, 1, y) for i, _, y in rows] + [(3, 1, rows[3][2]), (7, None, None)], LABELS))
    odd = documents(spark, [(1, None), (1, ""), (2, "insult group"), (2, "insult group"), (None, "insult"), (5, "long text " * 50_000)])
    odd = odd.selectExpr("*", "7 AS score", "'x' AS terms")
    found = score_toxicity(odd, model).collect()
    assert len(found) == 6 and all(0 <= r.score <= 1 and r.held_out is not None for r in found)
    assert [r.predicted for r in found if r.doc_id == 2] == [1, 1]
    kept = remove_toxic(odd, model)
    assert kept.columns == odd.columns and kept.count() == 4


def test_no_rows_and_no_labels(spark):
    none = spark.createDataFrame([], LABELS)
    model = train_toxicity(documents(spark, ["a text"]), none)
    assert [r.predicted for r in score_toxicity(documents(spark, ["a text"]), model).collect()] == [0]
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_held_out_rows_of_the_tables(spark, sf01):
    labels = {r.doc_id: r.toxic for r in read_table(spark, sf01, "labels").collect()}
    held = [r for r in document_toxicity(spark, sf01).collect() if r.held_out and r.doc_id in labels]
    scores = np.array([r.score for r in held])
    toxic = np.array([labels[r.doc_id] == 1 for r in held])
    better = (scores[toxic][:, None] > scores[~toxic]).mean()
    assert better > 0.8, better
