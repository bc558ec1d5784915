"""Quality rules: text that a host repeats on page after page isn't worth keeping.

Lines are normalised and hashed, and the documents of each host that hold a line
are counted.  A line in more than ``share`` of its host's documents, and in
``min_documents`` at least, is boilerplate.  A document is *depleted* when less
than ``min_left`` of its words stand in other lines.  Two rules look at the text
alone: too few words, or too many words inside repeated windows of three.

Two texts count as the same line if they have the same words of letters and
digits, with A-Z in lower case and all whole numbers read alike.

One line may stand in a large part of all documents.  Lines that take more than
``1 / HEAVY`` of all line entries are fewer than ``HEAVY``, however large the
table, so they are broadcast; all others are joined by key, where no key has
more than that part of the entries.

Defined results for odd input: a NULL text has no words; documents without a
host form a host of their own; repeated rows count as documents of their own;
lines without letters and digits are never boilerplate.  An empty table has an
empty report.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import stored
from farebox.llm.words import ALPHANUMERIC, SPACED, find_words, grams, mix, span_hashes, text_slices
from farebox.sources.tables import read_table

SHARE = 0.01
MIN_DOCUMENTS = 10
MIN_LEFT = 0.5
MIN_WORDS = 50
MAX_REPEATED = 0.5
HEAVY = 10_000

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_NUMBER = np.uint64(10)

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_row(marks: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Number of set marks in each ``[rows[i], rows[i + 1])``."""
    running = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return running[rows[1:]] - running[rows[:-1]]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(stands elsewhere too, stands earlier too)`` for each key."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    earlier, elsewhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    elsewhere[order[1:]] = same
    elsewhere[order[:-1]] |= same
    return elsewhere, earlier


def _own(hashes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same document."""
    return mix(hashes + mix(document.astype(np.uint64) + np.uint64(1)))


class _Lines:
    """Lines of consecutive documents: byte spans, their documents and normalised hashes."""

    def __init__(self, data: np.ndarray, rows: np.ndarray):
        breaks = np.flatnonzero(data == 0x0A)
        self.start = np.sort(np.concatenate([rows[:-1], breaks + 1]), kind="stable")
        # A break that ends a document's text starts an empty last line there.
        self.document = np.concatenate([np.arange(len(rows) - 1), np.searchsorted(rows, breaks, "right") - 1])
        self.document.sort(kind="stable")
        last = np.append(self.document[1:] != self.document[:-1], True) if len(self.start) else np.zeros(0, bool)
        self.end = np.where(last, rows[self.document + 1], np.append(self.start[1:] - 1, 0))
        words = find_words(data, np.append(self.start, len(data)), ALPHANUMERIC)
        self.words = words.counts
        other = np.concatenate([[0], np.cumsum((data < 0x30) | (data > 0x39))])
        hashes = np.where(other[words.start] == other[words.end], _NUMBER, words.hash)
        place = np.arange(len(hashes)) - np.repeat(words.first[:-1], self.words)
        running = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes + mix(place.astype(np.uint64) + np.uint64(1))), out=running[1:])
        self.hash = mix(running[words.first[1:]] - running[words.first[:-1]])


def _measure(batches):
    """Counts of each document's text, and its distinct normalised lines with the words in them."""
    for batch in batches:
        for at, to, data, rows in text_slices(batch.column("text")):
            words = find_words(data, rows, SPACED, lower=False)
            lines = _Lines(data, rows)
            inside = np.zeros(len(data) + 1, np.int8)
            inside[words.start] += 1
            inside[words.end] -= 1
            letters = np.cumsum(inside[:-1], dtype=np.int8).astype(bool) & ((data & 0xC0) != 0x80)

            first = np.searchsorted(words.start, lines.start)
            filled = first < np.searchsorted(words.start, lines.end)
            _, again = _repeats(_own(span_hashes(data, lines.start[filled], lines.end[filled]), lines.document[filled]))
            copies = np.bincount(lines.document[filled][again], minlength=to - at)

            windows, place, ends = grams(words, 3, short=False)
            repeated, _ = _repeats(_own(windows, np.repeat(np.arange(to - at), np.diff(ends))))
            edges = np.zeros(len(words.hash) + 3, np.int32)
            np.add.at(edges, place[repeated], 1)
            np.add.at(edges, place[repeated] + 3, -1)
            covered = np.cumsum(edges[: len(words.hash)]) > 0

            some = np.flatnonzero(lines.words)
            _, head, group = np.unique(_own(lines.hash[some], lines.document[some]), return_index=True, return_inverse=True)
            total = np.bincount(group, weights=lines.words[some], minlength=len(head)).astype(np.int64)
            order = np.argsort(some[head])
            kept = some[head][order]
            list_ends = pa.array(np.searchsorted(lines.document[kept], np.arange(to - at + 1)).astype(np.int32))

            counts = [words.counts, _per_row(letters, rows), _per_row(_SYMBOLS[data], rows), copies, _per_row(covered, words.first)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, to - at), batch.column("host").slice(at, to - at), batch.column("text_hash").slice(at, to - at)]
                + [pa.array(x, pa.int64()) for x in counts]
                + [pa.ListArray.from_arrays(list_ends, pa.array(lines.hash[kept].view(np.int64)))]
                + [pa.ListArray.from_arrays(list_ends, pa.array(total[order]))],
                ["doc_id", "host", "text_hash", *_MEASURES, "lines", "line_words"],
            )


def _measured(documents: DataFrame, host: str) -> DataFrame:
    """One stored row per document, numbered by ``row``."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.xxhash64(F.col(host)).alias("host"), F.xxhash64("text").alias("text_hash"), "text")
    counts = ", ".join(f"{name} long" for name in _MEASURES)
    found = texts.mapInArrow(_measure, f"doc_id {kind}, host long, text_hash long, {counts}, lines array<long>, line_words array<long>")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "line-measures")


def _boilerplate(measured: DataFrame, share: float, min_documents: int) -> DataFrame:
    """``row, line, words`` for every boilerplate line of every document."""
    line = F.arrays_zip(F.col("lines").alias("line"), F.col("line_words").alias("words"))
    entries = measured.select("row", "host", F.explode(line).alias("x")).select("row", "host", "x.line", "x.words")
    hosts = measured.groupBy("host").agg(F.count("*").alias("host_documents"))
    frequent = (
        entries.groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .join(hosts, "host")
        .where(F.col("documents") > share * F.col("host_documents"))
        .select("host", "line", "documents")
    )
    frequent = stored(frequent, "frequent-lines")
    total = measured.agg(F.sum(F.size("lines"))).first()[0] or 0
    heavy = F.col("documents") > total / HEAVY
    key = ["host", "line"]
    light = entries.join(frequent.where(~heavy).select(*key), key)
    return light.unionByName(entries.join(F.broadcast(frequent.where(heavy).select(*key)), key)).select("row", "line", "words")


def line_quality(
    documents: DataFrame,
    host: str = "source",
    share: float = SHARE,
    min_documents: int = MIN_DOCUMENTS,
    min_left: float = MIN_LEFT,
) -> DataFrame:
    """Per document: counts of its text, words in boilerplate lines, and the verdict ``kept``.

    ``boilerplate`` lists the hashes of the document's boilerplate lines.
    """
    measured = _measured(documents, host)
    bad = _boilerplate(measured, share, min_documents).groupBy("row")
    bad = bad.agg(F.sum("words").alias("bad_words"), F.collect_list("line").alias("boilerplate"))
    all_words = F.aggregate("line_words", F.lit(0).cast("long"), lambda n, x: n + x)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        measured.join(bad, "row", "left")
        .withColumn("boilerplate_words", F.coalesce("bad_words", F.lit(0)))
        .withColumn("depleted", all_words - F.col("boilerplate_words") < min_left * all_words)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
        .select("doc_id", *_MEASURES, "base_failed", "kept", "depleted", "boilerplate_words", "text_hash", "boilerplate")
    )


def _without(batches):
    """Texts without their boilerplate lines, as ``left``."""
    for whole in batches:
        for at, to, data, rows in text_slices(whole.column("row").field("text")):
            batch, lines = whole.slice(at, to - at), _Lines(data, rows)
            texts, bad = batch.column("row").field("text").to_pylist(), batch.column("boilerplate").to_pylist()
            ends = np.searchsorted(lines.document, np.arange(to - at + 1))
            for d, hashes in enumerate(bad):
                if hashes:
                    own = slice(ends[d], ends[d + 1])
                    keep = ~np.isin(lines.hash[own].view(np.int64), hashes) | (lines.words[own] == 0)
                    spans = zip(lines.start[own][keep].tolist(), lines.end[own][keep].tolist())
                    texts[d] = b"\n".join(data[start:end].tobytes() for start, end in spans).decode()
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "left"])


def remove_boilerplate(documents: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that the rules keep, with all their columns, and their texts without boilerplate lines."""
    verdicts = line_quality(documents, host, **limits).where("kept")
    verdicts = verdicts.groupBy(F.col("doc_id").alias("id"), "text_hash", F.xxhash64("doc_id").alias("id_hash")).agg(F.first("boilerplate").alias("boilerplate"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    same = (F.xxhash64("row.doc_id") == F.col("id_hash")) & (F.xxhash64("row.text") == F.col("text_hash"))
    kept = rows.join(verdicts, same).select("row", "boilerplate")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, left string"
    own = [F.col("left").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    return kept.mapInArrow(_without, schema).select(*own)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality verdicts for every document in ``documents``; its ``source`` is the host."""
    return line_quality(read_table(spark, data_dir, "documents")).drop("text_hash", "boilerplate")
