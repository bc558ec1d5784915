"""Near-duplicate documents: HyperMinHash sketches, banding, exact confirmation.

A document is the set of its distinct word shingles; two documents are linked
when their sets' Jaccard similarity reaches the threshold.

1. Documents with equal sets form one class, whatever their number.
2. Each class gets a sketch: the shingles' hashes fall into 128 buckets, and of a
   bucket's smallest hash only the count of leading zeros and the next ten bits
   are kept.  Sketches with an equal band of five registers are candidates.
3. In a band shared by few classes all pairs are candidates.  In a larger one the
   most central class is compared with all others; what is linked to it needs no
   further comparison.  Classes that are not are compared with the whole group,
   in blocks, as a product of shingle matrices.
4. Candidate pairs whose sketches are too unlike, after correction for chance
   collisions, are dropped; the rest is confirmed on full sets.
5. Links are joined into components.

At similarity 0.8 two documents share no band with a probability below 0.0001.

Defined results for odd input: NULL and empty texts have no shingles and are
linked with nothing; a text shorter than a shingle is one shingle.  Rows may
repeat a ``doc_id``: each is a document of its own.  A document without an id is
always kept, and its group is named by the ids of the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components, stored
from farebox.llm.words import SPACED, find_words, grams, mix, text_slices
from farebox.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

BUCKET_BITS = 7
MANTISSA_BITS = 10
BAND_REGISTERS = 5
#: Bands shared by at most so many classes are compared pair by pair.
SMALL_BAND = 16
#: Shingles of the documents in one block of a large group.
BLOCK_SHINGLES = 50_000

_BUCKETS = 1 << BUCKET_BITS
_BANDS = _BUCKETS // BAND_REGISTERS
_EMPTY = 0xFFFF
#: Five standard errors of an estimate from 128 registers at similarity 0.8.
_MARGIN = 5 * (0.8 * 0.2 / _BUCKETS) ** 0.5


def shingle_sets(texts: pa.Array, words: int):
    """``(first row, end row, hashes, offsets)``: each document's distinct shingles in ascending order."""
    for at, to, data, rows in text_slices(texts):
        hashes, _, offsets = grams(find_words(data, rows, SPACED), words)
        own = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield at, to, np.concatenate(own), np.concatenate([[0], np.cumsum([len(x) for x in own])])


def set_ids(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """A 16-byte name for each set; equal sets have equal names."""
    totals = []
    for salt in (1, 2):
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(salt)))])
        totals.append(running[offsets[1:]] - running[offsets[:-1]])
    raw = np.stack(totals, axis=1).tobytes()
    return [raw[i : i + 16] for i in range(0, len(raw), 16)]


def registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """HyperMinHash registers, one row per set: leading zeros and mantissa of each bucket's smallest hash."""
    out = np.full((len(offsets) - 1, _BUCKETS), _EMPTY, np.uint16)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = owner * _BUCKETS + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))  # hashes ascend within a set
    rest = hashes[first] << np.uint64(BUCKET_BITS)
    zeros = np.minimum(64 - np.frexp(rest.astype(np.float64))[1], 62)
    mantissa = (rest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    out.reshape(-1)[place[first]] = zeros.astype(np.uint64) << np.uint64(MANTISSA_BITS) | mantissa
    return out


def band_hashes(sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per band, and whether the band has any register in use."""
    parts = sketch[:, : _BANDS * BAND_REGISTERS].reshape(len(sketch), _BANDS, BAND_REGISTERS)
    out = np.broadcast_to(np.arange(1, _BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(BAND_REGISTERS):
        out = mix(out + parts[:, :, k])
    return out.view(np.int64), (parts != _EMPTY).any(axis=2)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard estimate from two arrays of registers for sets of ``n`` and ``m`` shingles.

    Unlike registers agree by chance; their expected number is taken off first.
    """
    used = ((a != _EMPTY) | (b != _EMPTY)).sum(axis=1)
    equal = ((a == b) & (a != _EMPTY)).sum(axis=1)
    ratio = np.minimum(n, m) / np.maximum(n, m)
    by_chance = 0.1699 * _BUCKETS / (1 << MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
    return np.maximum(equal - by_chance, 0) / np.maximum(used, 1)


def _sketch(words: int):
    def sketch(batches):
        for batch in batches:
            for at, to, hashes, offsets in shingle_sets(batch.column("text"), words):
                found = registers(hashes, offsets)
                bands, used = band_hashes(found)
                raw = found.tobytes()
                ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])
                columns = [
                    batch.column("doc_id").slice(at, to - at),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.array(set_ids(hashes, offsets), pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands[used])),
                    pa.array([raw[i : i + 2 * _BUCKETS] for i in range(0, len(raw), 2 * _BUCKETS)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "bands", "sketch"])

    return sketch


def _sets(words: int):
    def sets(batches):
        for batch in batches:
            for _, _, hashes, offsets in shingle_sets(batch.column("text"), words):
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(hashes, offsets), pa.binary()), lists], ["set_id", "shingles"])

    return sets


def _alike(least: float):
    """Keep candidate pairs whose estimate, with its margin, can reach the threshold."""

    def read(column) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, _BUCKETS)

    def alike(batches):
        for batch in batches:
            n, m = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            close = estimated_similarity(read(batch.column("sketch_a")), read(batch.column("sketch_b")), n, m) >= least
            yield batch.select(["a", "b"]).filter(pa.array(close))

    return alike


def _block_links(percent: int):
    """Components among the similar pairs of two blocks of sets, as links to one of their members."""

    def read(cell) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Names, shingles and sizes of a block's sets, without a Python object per shingle."""
        names, lists = cell.values.field("set_id"), cell.values.field("shingles")
        return names.to_pylist(), lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int32)

    def links(batches):
        for batch in batches:
            for left, right in zip(batch.column("loose"), batch.column("members")):
                (names, ours, sizes), (others, theirs, other_sizes) = read(left), read(right)
                k, names = len(names), names + others
                _, numbers = np.unique(np.concatenate([ours, theirs]), return_inverse=True)
                ours, theirs = numbers[: len(ours)], numbers[len(ours) :]
                starts, other_starts = np.cumsum(sizes) - sizes, np.cumsum(other_sizes) - other_sizes
                # One set at a time is marked and counted in all others, so memory grows with the sets alone.
                own, common = np.zeros(len(numbers), np.int32), np.zeros((k, len(others)), np.int32)
                for i, (start, size) in enumerate(zip(starts.tolist(), sizes.tolist())):
                    own[ours[start : start + size]] = 1
                    common[i] = np.add.reduceat(own[theirs], other_starts)
                    own[ours[start : start + size]] = 0
                union = sizes[:, None] + other_sizes[None, :] - common
                similar = 100 * common >= percent * union
                label = np.arange(len(names), dtype=np.int32)
                while True:
                    low = np.where(similar, label[None, k:], np.int32(len(names))).min(axis=1, initial=len(names))
                    label[:k] = np.minimum(label[:k], low)
                    high = np.where(similar, label[:k, None], np.int32(len(names))).min(axis=0, initial=len(names))
                    if (high >= label[k:]).all():
                        break
                    label[k:] = np.minimum(label[k:], high)
                linked = np.flatnonzero(label != np.arange(len(names)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[i] for i in linked], pa.binary()), pa.array([names[label[i]] for i in linked], pa.binary())], ["a", "b"]
                )

    return links


def _blocks(sets: DataFrame, name: str) -> DataFrame:
    """Sets of each group in blocks of about ``BLOCK_SHINGLES``."""
    sizes = sets.groupBy("hub").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).alias("blocks"))
    dealt = sets.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    return dealt.groupBy("hub", "block", "blocks").agg(F.collect_list(F.struct("set_id", "shingles")).alias(name))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``(a, b)`` with ``similar``, decided on full sets."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - F.col("common")
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_set", "b_set", common.alias("common"))
    return both.select("a", "b", (100 * F.col("common") >= percent * union).alias("similar"))


def similar_sets(documents: DataFrame, sketches: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between classes that join all similar classes, directly or through others."""
    classes = stored(sketches.where("n_shingles > 0").dropDuplicates(["set_id"]), "classes")
    bands = classes.select("set_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(bands.join(shared, "band"), "bands")
    few, many = members.where(F.col("size") <= SMALL_BAND), members.where(F.col("size") > SMALL_BAND)
    pairs = few.alias("x").join(few.alias("y"), "band").where("x.set_id < y.set_id")
    pairs = pairs.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
    # The class found in most of the large bands is the most central one.
    central = many.groupBy("set_id").agg(F.count("*").alias("bands"))
    hubs = many.join(central, "set_id").groupBy("band").agg(F.max(F.struct("bands", "set_id")).alias("hub"))
    groups = stored(many.join(hubs.select("band", F.col("hub.set_id").alias("hub")), "band").select("hub", "set_id").distinct(), "groups")

    sketch = lambda name: classes.select(F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    alike = pairs.distinct().join(sketch("a"), "a").join(sketch("b"), "b")
    alike = stored(alike.mapInArrow(_alike(percent / 100 - _MARGIN), "a binary, b binary"), "candidates")

    needed = alike.select(F.col("a").alias("set_id")).union(alike.select("b")).union(groups.select("set_id")).distinct()
    chosen = classes.join(needed, "set_id", "left_semi").select("doc_id").distinct()
    texts = documents.select("doc_id", "text").join(chosen.withColumnRenamed("doc_id", "id"), F.expr("doc_id <=> id"), "left_semi")
    sets = stored(texts.mapInArrow(_sets(words), "set_id binary, shingles array<long>").dropDuplicates(["set_id"]), "sets")

    with_hub = groups.where("hub != set_id").select(F.col("hub").alias("a"), F.col("set_id").alias("b"))
    tested = stored(confirmed(alike, sets, percent).where("similar").drop("similar"), "links")
    starred = stored(confirmed(with_hub, sets, percent), "links")
    loose = starred.where("NOT similar").select(F.col("a").alias("hub"), F.col("b").alias("set_id")).join(sets, "set_id")
    rest = groups.join(loose.select("hub").distinct(), "hub", "left_semi").join(sets, "set_id")
    # Each block of the group goes to every block of loose classes, which spreads a large group over many tasks.
    ours = _blocks(loose, "loose")
    counts = ours.groupBy("hub").agg(F.max("blocks").alias("n"))
    theirs = _blocks(rest, "members").join(counts, "hub").select("hub", "members", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("block"))
    blocks = ours.join(theirs, ["hub", "block"]).select("loose", "members").repartition(F.xxhash64("loose.set_id", "members.set_id"))
    compared = blocks.mapInArrow(_block_links(percent), "a binary, b binary")
    return tested.unionByName(starred.where("similar").drop("similar")).unionByName(compared)


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    sketches = stored(
        documents.select("doc_id", "text").mapInArrow(
            _sketch(words), f"doc_id {kind}, n_shingles long, set_id binary, bands array<long>, sketch binary"
        ),
        "sketches",
    )
    links = similar_sets(documents, sketches, words, percent)
    groups = connected_components(links).select(F.col("node").alias("set_id"), "component")
    own = sketches.select("doc_id", "n_shingles", "set_id")
    classes = own.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    classes = classes.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    found = stored(classes.join(first, "component").select("set_id", "component_id"), "components")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return own.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def remove_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The first document of each group and all documents without near-duplicates, with all columns.

    Rows that repeat the ``doc_id`` of a document that stays, or have none, stay too.
    """
    kept = near_duplicates(documents, words, percent).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(F.col("kept_id")), "left_semi")


def document_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all ``documents``, on shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)
