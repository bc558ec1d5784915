"""The Merkle manifest against a recursive version of its own."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from farebox.llm.manifest import COLUMNS, document_manifest, fold, merkle_nodes, merkle_proofs, proof_digest, row_digest
from tests.llm.helpers import DOCUMENT_SCHEMA, lower_ascii


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    values = [None if row[c] is None else str(row[c]) for c in COLUMNS]
    return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(digests: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The top digest, and for each leaf its siblings left and right, level by level."""
    paths, at, nodes = [[] for _ in digests], list(range(len(digests))), digests
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i // 8 * 8
            paths[leaf].append((nodes[run:i], nodes[i + 1 : run + 8]))
            at[leaf] = i // 8
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows) -> dict:
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        members = sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"])
        trees[lang] = members, *climb([leaf_of(r) for r in members])
    root, tops = climb([trees[lang][1] for lang in langs])
    out = {}
    for lang, top in zip(langs, tops):
        members, subroot, paths = trees[lang]
        for row, path in zip(members, paths):
            steps = path + top
            changed = dict(row.asDict())
            if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and row["text"] is not None:
                changed["text"] = lower_ascii(row["text"])
            folded = leaf_of(changed)
            for left, right in steps:
                folded = sha(*left, folded, *right)
            proof = sha(*[d for left, right in steps for d in left + right])
            out[row["doc_id"]] = (leaf_of(row), subroot, root, proof, folded, folded == root)
    return out


def made_rows(count: int):
    """Rows made up for the tests, with NULLs, empty and equal texts, and letters outside ASCII."""
    texts = ["Abc", "", None, "déjà Vu", "all lower", "X" * 3000]
    langs = ["en"] * 5 + ["fr", None, "é", "de"]
    return [(i * 7 % 1000, texts[i % 6], langs[i % 9], None if i % 11 == 0 else f"s{i % 3}", None if i % 13 == 0 else i) for i in range(count)]


@pytest.mark.parametrize("count", [1, 9, 700])
def test_equals_recursive_version(spark, tmp_path, count):
    rows = spark.createDataFrame(made_rows(count), DOCUMENT_SCHEMA)
    rows.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r[1:]) for r in document_manifest(spark, str(tmp_path)).collect()}
    assert got == expected(rows.collect())


def test_many_groups_have_an_upper_tree_of_several_levels(spark):
    rows = [(i, str(i), f"lang{i % 75}", "s", 1) for i in range(200)]
    table = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    leaves = table.select("*", row_digest([F.col(c) for c in COLUMNS]).alias("leaf"))
    proofs = merkle_proofs(leaves, "leaf", "lang", "doc_id").select("row.doc_id", "root", proof_digest(F.col("path")))
    want = expected(table.collect())
    assert {r[0]: tuple(r[1:]) for r in proofs.collect()} == {k: (v[2], v[3]) for k, v in want.items()}


def test_columns_that_share_the_proofs_names(spark):
    names = ["tree", "path", "root", "size", "children", "lo"]
    rows = spark.createDataFrame([(i, "en", *[i] * 6) for i in range(20)], ["doc_id", "lang", *names])
    leaves = rows.withColumn("leaf", row_digest([F.col("doc_id")]))
    proofs = merkle_proofs(leaves, "leaf", "lang", "doc_id")
    assert proofs.where(fold(F.col("row.leaf"), F.col("path")) != F.col("root")).count() == 0
    assert sorted(r[0] for r in proofs.select("row.path").collect()) == list(range(20))


def test_repeated_rows_are_leaves_of_their_own_and_nodes_cover_all(spark):
    rows = spark.createDataFrame([(1, "a", "en", "s", 1)] * 10 + [(None, None, None, None, None)] * 2, DOCUMENT_SCHEMA)
    leaves = rows.withColumn("leaf", row_digest([F.col(c) for c in COLUMNS]))
    proofs = merkle_proofs(leaves, "leaf", "lang", "doc_id")
    assert proofs.where(fold(F.col("row.leaf"), F.col("path")) == F.col("root")).count() == 12
    nodes = merkle_nodes(leaves, "leaf", "lang", "doc_id").where("level > 0").collect()
    assert sorted((r.tree, r.level, r.lo, r.hi) for r in nodes) == [("", 1, 0, 2), ("=en", 1, 0, 8), ("=en", 1, 8, 10), ("=en", 2, 0, 10)]


def test_empty_table(spark):
    rows = spark.createDataFrame([], DOCUMENT_SCHEMA).withColumn("leaf", row_digest([F.col("doc_id")]))
    assert merkle_proofs(rows, "leaf", "lang", "doc_id").collect() == []
