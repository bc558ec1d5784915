"""Ranked lexical search: the documents that fit each query best, found exactly.

A document is a sparse vector over the queries' terms, and its score for a query
is an inner product.  Each task arranges its documents in ball trees: a ball has
a centre and, for each group of terms, the largest distance of a document from
it.  Centre and distances bound every score inside the ball.  A query opens balls
best first and stops once no bound reaches its tenth best document.  Bounds are
rounded up, and leaves are scored with 64-bit integers, so the result is exact.

Terms are runs of letters and digits with A-Z in lower case.  With N documents
that have terms, L terms in all, df documents holding a term, n terms in a
document and tf occurrences there::

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m      = 25 + (75 * n * N) div L
    score  = sum of weight * ((1000000000 * tf) div (1000 * tf + 8 * m))

The sum runs over the query's terms, repeats included.  Queries are held by every
task, ``block_bytes`` of their text at a time; each further block reads the
documents again.

Defined results for odd input: a NULL or empty text has no terms and finds
nothing; every row of queries is a query of its own, also under a repeated or
NULL id; a document without an id comes after others of equal score; repeated
documents take a rank each.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from farebox.llm.components import stored
from farebox.llm.words import ALPHANUMERIC, find_words, text_slices
from farebox.sources.tables import read_table

BEST = 10
#: Text of queries held by one task at a time.
BLOCK_BYTES = 1 << 20
#: Documents in one tree and in one leaf.
TREE, LEAF = 4096, 48
#: Groups of terms with a distance of their own.
GROUPS = 256

_NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Terms of a block of queries: sorted hashes, and each query's terms and how often it has them."""

    terms: np.ndarray
    own: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def read(cls, texts: list[str | None]) -> Queries:
        found = []
        for _, _, data, rows in text_slices(pa.array(texts, pa.string())):
            words = find_words(data, rows, ALPHANUMERIC)
            found += [np.unique(words.hash[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:])]
        terms = np.unique(np.concatenate([x for x, _ in found])) if found else np.zeros(0, np.uint64)
        return cls(terms, [(np.searchsorted(terms, x), n) for x, n in found])

    def groups(self) -> np.ndarray:
        """A group for each term, so that the terms that only one query has lie together."""
        group = np.zeros(len(self.terms), np.int64)
        for q, (terms, _) in enumerate(self.own):
            group[terms] = q % GROUPS
        return group


def _term_counts(queries):
    """Per document: its terms, and how often it has each of the queries' terms."""

    def count(batches):
        known = queries.value.terms
        for batch in batches:
            for at, to, data, rows in text_slices(batch.column("text")):
                words = find_words(data, rows, ALPHANUMERIC)
                place = np.minimum(np.searchsorted(known, words.hash), max(len(known) - 1, 0))
                hit = known[place] == words.hash if len(known) else np.zeros(len(place), bool)
                document = np.repeat(np.arange(to - at), words.counts)
                keys, tf = np.unique(document[hit] * len(known) + place[hit], return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(to - at + 1) * len(known)).astype(np.int32))
                terms = pa.array((keys % max(len(known), 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, to - at),
                        pa.array(words.counts, pa.int64()),
                        pa.ListArray.from_arrays(ends, terms),
                        pa.ListArray.from_arrays(ends, pa.array(tf.astype(np.int32))),
                    ],
                    ["doc_id", "n", "terms", "tf"],
                )

    return count


class _Vectors:
    """Sparse rows: ``terms`` and ``values`` of row i at ``ends[i]:ends[i + 1]``."""

    def __init__(self, ids, terms, values, ends):
        self.ids, self.terms, self.values, self.ends = ids, terms, values, ends

    def take(self, rows: np.ndarray) -> _Vectors:
        size = np.diff(self.ends)[rows]
        ends = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self.ends[rows] - ends[:-1], size) + np.arange(ends[-1])
        return _Vectors(self.ids[rows], self.terms[at], self.values[at], ends)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids)), np.diff(self.ends))


class _Ball:
    """A node: centre, distance per group of terms, and two halves or a leaf's documents."""

    __slots__ = ("terms", "centre", "reach", "halves", "leaf")

    def __init__(self, vectors: _Vectors, scale: np.ndarray, group: np.ndarray, leaf: int):
        scaled = vectors.values * scale[vectors.terms]
        n = len(vectors.ids)
        centre = np.bincount(vectors.terms, scaled, len(scale)) / n
        self.terms = np.flatnonzero(centre)
        self.centre = centre[self.terms]
        # |x - c|^2 = |c|^2 + sum over x's terms of x * (x - 2 c), per group.
        key = vectors.rows() * GROUPS + group[vectors.terms]
        apart = np.bincount(key, scaled * (scaled - 2 * centre[vectors.terms]), n * GROUPS).reshape(n, GROUPS)
        inner = np.bincount(group, centre * centre, GROUPS)
        size = np.bincount(group[vectors.terms], scaled * scaled, GROUPS) + inner
        # What rounding may have taken away is added back.
        self.reach = np.sqrt(np.maximum(apart.max(0) + inner, 0) + 1e-11 * size)
        self.halves = self.leaf = None
        if n > leaf:
            far = apart.sum(1)
            one = self._distances(vectors, scaled, len(scale), int(far.argmax()))
            two = self._distances(vectors, scaled, len(scale), int(one.argmax()))
            near = np.argsort(one - two, kind="stable")
            parts = near[: n // 2], near[n // 2 :]
            self.halves = [_Ball(vectors.take(np.sort(part)), scale, group, leaf) for part in parts]
        else:
            used, column = np.unique(vectors.terms, return_inverse=True)
            table = np.zeros((n, len(used)), np.int64)
            table[vectors.rows(), column] = vectors.values
            self.leaf = vectors.ids, used, table

    @staticmethod
    def _distances(vectors: _Vectors, scaled: np.ndarray, width: int, row: int) -> np.ndarray:
        pivot = np.zeros(width)
        own = slice(vectors.ends[row], vectors.ends[row + 1])
        pivot[vectors.terms[own]] = scaled[own]
        return np.bincount(vectors.rows(), scaled * (scaled - 2 * pivot[vectors.terms]), len(vectors.ids))


class _Search:
    """One query's best documents so far, as a heap of ``(score, -id)``."""

    def __init__(self, terms, counts, weights, scale, group, best):
        self.best, self.heap = best, []
        self.factor = np.zeros(len(scale), np.int64)
        self.factor[terms] = counts * weights[terms]
        self.scaled = np.zeros(len(scale))
        self.scaled[terms] = counts * scale[terms]
        self.norm = np.sqrt(np.bincount(group, self.scaled**2, GROUPS))

    def bound(self, ball: _Ball) -> float:
        """No document in the ball has a higher score."""
        return (self.scaled[ball.terms] @ ball.centre + self.norm @ ball.reach) * (1 + 1e-9) + 1

    def least(self) -> int:
        """The score that a further document has to reach."""
        return self.heap[0][0] if len(self.heap) == self.best else 1

    def visit(self, tree: _Ball) -> int:
        """Search a tree; returns the number of leaves scored."""
        open_, order, leaves = [(-self.bound(tree), 0, tree)], 1, 0
        while open_ and -open_[0][0] >= self.least():
            ball = heapq.heappop(open_)[2]
            if ball.halves:
                for half in ball.halves:
                    heapq.heappush(open_, (-self.bound(half), order, half))
                    order += 1
                continue
            leaves += 1
            ids, used, table = ball.leaf
            scores = table @ self.factor[used]
            for i in np.flatnonzero(scores >= self.least()).tolist():
                found = int(scores[i]), -int(ids[i])
                if len(self.heap) < self.best:
                    heapq.heappush(self.heap, found)
                elif found > self.heap[0]:
                    heapq.heapreplace(self.heap, found)
        return leaves


def _tables(batches, size: int):
    """Arrow batches joined to tables of about ``size`` rows."""
    held, rows = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            held.append(part)
            rows += part.num_rows
            if rows >= size:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _best(queries, weights: np.ndarray, n_documents: int, n_terms: int, best: int):
    """Each query's best documents among those of one task."""

    def search(batches):
        block = queries.value
        group, scale = block.groups(), np.sqrt(weights)
        searches = [_Search(terms, counts, weights, scale, group, best) for terms, counts in block.own]
        for table in _tables(batches, TREE):
            table = table.combine_chunks()
            terms, tf = (table.column(c).combine_chunks() for c in ("terms", "tf"))
            size = terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            # n * N may pass 64 bits in a very large corpus.
            m = np.array([25 + 75 * n * n_documents // n_terms for n in table.column("n").to_pylist()], np.int64)
            tf = tf.flatten().to_numpy().astype(np.int64)
            values = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, size))
            ids = table.column("doc_id").fill_null(_NO_ID).to_numpy()
            vectors = _Vectors(ids, terms.flatten().to_numpy(), values, np.concatenate([[0], np.cumsum(size)]))
            tree = _Ball(vectors, scale, group, LEAF)
            for one in searches:
                one.visit(tree)
        rows = [(q, -i, score) for q, one in enumerate(searches) for score, i in one.heap]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return search


def _query_blocks(queries: DataFrame, block_bytes: int):
    """Rows of ``queries`` as lists of bounded size; the driver holds one at a time."""
    items = queries.select("item_id", "text").where(F.octet_length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        yield [tuple(r) for r in block.collect()]


def ranked_documents(documents: DataFrame, queries: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` documents of each query: ``item_id, rank, doc_id, score``.

    ``queries`` has ``item_id`` and ``text``.  Equal scores rank by ascending ``doc_id``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    names = StructType([StructField("query", LongType()), StructField("item_id", queries.schema["item_id"].dataType)])
    out = None
    for block in _query_blocks(queries, block_bytes):
        terms = spark.sparkContext.broadcast(Queries.read([text for _, text in block]))
        vectors = texts.mapInArrow(_term_counts(terms), "doc_id long, n long, terms array<int>, tf array<int>")
        vectors = stored(vectors, "term-counts")
        n_documents, n_terms = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        weights = np.zeros(len(terms.value.terms), np.int64)
        for term, df in holding:
            weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
        found = vectors.where(F.size("terms") > 0).mapInArrow(
            _best(terms, weights, n_documents, n_terms or 1, best), "query long, doc_id long, score long"
        )
        # Tasks' lists are first merged in groups of tasks, then as a whole.
        found = found.withColumn("part", F.spark_partition_id() % 64)
        for keys in (["query", "part"], ["query"]):
            place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
            found = found.withColumn("rank", place).where(F.col("rank") <= best)
        ids = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(block)], names)
        doc_id = F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id")
        ranked = stored(found.join(F.broadcast(ids), "query").select("item_id", "rank", doc_id, "score"), "ranked")
        terms.unpersist()
        out = ranked if out is None else out.unionByName(ranked)
    return out


def benchmark_search(spark, data_dir: str) -> DataFrame:
    """The ten documents of ``documents`` that fit each item of ``benchmark`` best."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
