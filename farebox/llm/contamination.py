"""Find and remove benchmark passages in training documents.

The benchmark's word windows become a hash set that every task holds; the
documents are only scanned, never shuffled.  Each hash hit is confirmed on the
words themselves.  A benchmark larger than ``block_bytes`` is split into blocks
of items, and the documents are scanned once per block.

Texts are lower-cased (A-Z) and split into words of letters and digits.  A
window is ``window`` consecutive words of an item; a shorter item is one window
of its own length.  A document word inside any occurrence of a window is *hit*;
a document is contaminated when at least ``share_percent`` percent of its words
are hit.

Defined results for odd input: a NULL or empty text has no words and no hits; a
NULL or empty item has no window; items repeated under one id are one item, and
an item without an id counts towards hits but is not listed.  Repeated
documents are judged row by row.  An empty benchmark hits nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from farebox.llm.words import ALPHANUMERIC, find_words, gram_hashes, text_slices
from farebox.sources.tables import new_workspace, read_table

WINDOW = 13
SHARE_PERCENT = 5
#: Benchmark text held by one task at a time.
BLOCK_BYTES = 64 << 20

_FILTER_BITS = 20


class WindowIndex:
    """Windows of benchmark items: sorted hashes, their words and the items that hold them."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        found: dict[int, dict[int, tuple[bytes, set]]] = {}
        texts = pa.array([text for _, text in items], pa.string())
        for at, to, data, rows in text_slices(texts):
            words = find_words(data, rows, ALPHANUMERIC)
            for i in range(at, to):
                first, end = words.first[i - at], words.first[i - at + 1]
                n = min(window, end - first)
                if n:
                    for k, value in enumerate(gram_hashes(words.hash[first:end], n).tolist()):
                        entry = found.setdefault(int(n), {}).setdefault(value, (words.text(first + k, n), set()))
                        if items[i][0] is not None:
                            entry[1].add(items[i][0])
        self.lengths = {}
        for n, entries in found.items():
            hashes = np.array(sorted(entries), np.uint64)
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.lengths[n] = hashes, maybe, [entries[h] for h in hashes.tolist()]

    def scan(self, words) -> tuple[np.ndarray, list[set]]:
        """``(hit mark per word, items per document)``."""
        edges = np.zeros(len(words.hash) + 1, np.int32)
        items: list[set] = [set() for _ in words.counts]
        for n, (hashes, maybe, entries) in self.lengths.items():
            own = gram_hashes(words.hash, n)
            at = np.flatnonzero(maybe[own >> np.uint64(64 - _FILTER_BITS)])
            place = np.minimum(np.searchsorted(hashes, own[at]), len(hashes) - 1)
            same = hashes[place] == own[at]
            at, place = at[same], place[same]
            document = np.searchsorted(words.first, at, "right") - 1
            inside = at + n <= words.first[document + 1]
            for i, k, d in zip(at[inside].tolist(), place[inside].tolist(), document[inside].tolist()):
                text, ids = entries[k]
                if words.text(i, n) == text:
                    edges[i] += 1
                    edges[i + n] -= 1
                    items[d] |= ids
        return np.cumsum(edges[:-1]) > 0, items


def _index_blocks(benchmark: DataFrame, window: int, block_bytes: int):
    """The benchmark as indexes of bounded size; the driver holds one block at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("words"))
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == k) if blocks > 1 else items
        yield WindowIndex([tuple(r) for r in block.collect()], window)


def _hits(index):
    """Hit words as ``[start, end, start, end, ...]`` and item ids, joined to what earlier blocks found."""

    def hits(batches):
        for whole in batches:
            for at, to, data, rows in text_slices(whole.column("row").field("text")):
                batch, words = whole.slice(at, to - at), find_words(data, rows, ALPHANUMERIC)
                hit, items = index.value.scan(words)
                spans = []
                for first, end in zip(words.first[:-1], words.first[1:]):
                    spans.append(np.flatnonzero(np.diff(np.concatenate([[False], hit[first:end], [False]]).astype(np.int8))).tolist())
                if "spans" in batch.schema.names:
                    spans = [a + b for a, b in zip(batch.column("spans").to_pylist(), spans)]
                    items = [a.union(b) for a, b in zip(items, batch.column("items").to_pylist())]
                columns = [batch.column("row"), pa.array(words.counts, pa.int64())]
                columns += [pa.array(spans, pa.list_(pa.int32())), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "spans", "items"])

    return hits


def _all_hits(documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Each document, whole, as ``row``, with its ``n_words`` and the ``spans`` and ``items`` of all blocks."""
    spark = documents.sparkSession
    found = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    schema = StructType([*found.schema.fields]).add("n_words", LongType())
    schema = schema.add("spans", ArrayType(IntegerType())).add("items", ArrayType(StringType()))
    for k, index in enumerate(_index_blocks(benchmark, window, block_bytes)):
        if k:
            path = new_workspace(spark, "benchmark-hits")
            found.write.parquet(path)
            found = spark.read.parquet(path)
        found = found.mapInArrow(_hits(spark.sparkContext.broadcast(index)), schema)
    return found


def merged(spans: list[int]) -> list[tuple[int, int]]:
    """The ``start, end`` pairs of a list, in order; those that overlap or touch are one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(zip(spans[::2], spans[1::2])):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def covered(spans: list[int]) -> int:
    """Words under a list of ``start, end`` pairs that may overlap."""
    return sum(end - start for start, end in merged(spans))


def _contaminated(hit: list[int], words: list[int], share_percent: int) -> pa.Array:
    return pa.array([h > 0 and 100 * h >= share_percent * n for h, n in zip(hit, words)], pa.bool_())


def _report(share_percent: int):
    def report(batches):
        for batch in batches:
            words = batch.column("n_words").to_pylist()
            hit = [covered(x) for x in batch.column("spans").to_pylist()]
            items = batch.column("items").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").field("doc_id"),
                    batch.column("n_words"),
                    pa.array(hit, pa.int64()),
                    pa.array([len(x) for x in items], pa.int64()),
                    pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items], pa.string()),
                    _contaminated(hit, words, share_percent),
                    batch.column("items"),
                    batch.column("spans"),
                ],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items", "spans"],
            )

    return report


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    share_percent: int = SHARE_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document: its words, hit words, the items found and the verdict.

    ``spans`` lists hit word ranges as ``start, end`` pairs, ``items`` the ids of
    the items, sorted as text.
    """
    found = documents.select("doc_id", "text")
    kind = found.schema["doc_id"].dataType.simpleString()
    return _all_hits(found, benchmark, window, block_bytes).mapInArrow(
        _report(share_percent),
        f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
        "items array<string>, spans array<int>",
    )


def _clean(share_percent: int):
    def clean(batches):
        for batch in batches:
            hit = [covered(x) for x in batch.column("spans").to_pylist()]
            bad = _contaminated(hit, batch.column("n_words").to_pylist(), share_percent)
            yield batch.select(["row"]).filter(pc.invert(bad))

    return clean


def _cut(batches):
    """Texts without their hit words, as ``left``; what separates the remaining words stays."""
    for whole in batches:
        for at, to, data, rows in text_slices(whole.column("row").field("text")):
            batch, words = whole.slice(at, to - at), find_words(data, rows, ALPHANUMERIC)
            texts = batch.column("row").field("text").to_pylist()
            for d, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    original, base, first, kept, done = texts[d].encode(), words.rows[d], words.first[d], [], 0
                    for start, end in merged(spans):
                        kept.append(original[done : words.start[first + start] - base])
                        done = words.end[first + end - 1] - base
                    texts[d] = b"".join([*kept, original[done:]]).decode()
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "left"])


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = WINDOW,
    share_percent: int = SHARE_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The documents with all their columns, without contaminated ones (``remove="documents"``)
    or with every hit passage cut out of its text (``remove="spans"``).

    Hits of the whole benchmark are collected before anything is removed.
    """
    found = _all_hits(documents, benchmark, window, block_bytes)
    schema = StructType([found.schema["row"]])
    own = {c: F.col("row")[c] for c in documents.columns}
    if remove == "documents":
        found = found.mapInArrow(_clean(share_percent), schema)
    else:
        found = found.mapInArrow(_cut, schema.add("left", StringType()))
        own["text"] = F.col("left")
    return found.select(*[column.alias(c) for c, column in own.items()])


def document_contamination(spark, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document in ``documents``."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.drop("items", "spans")
