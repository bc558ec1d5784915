"""Compressed token-id files: canonical Huffman codes of bounded length, in blocks.

A corpus is encoded once, its ids are counted, and every id gets a prefix code
whose length follows its frequency, no longer than ``max_bits`` so that one
table lookup decodes an id.  Codes are canonical: their lengths alone define them.

Layout of a written folder, all Parquet:

``blocks``    whole documents in ascending ``doc_id`` order, about ``BLOCK_TOKENS``
              ids each (a longer document has a block of its own): ``start`` in
              the file part, ``doc_ids``, ``lengths`` in ids, the bit stream ``payload`` and ``checkpoints``, the
              bit offset of every ``STRIDE``-th id.  A block decodes on its own, and
              a reader can start at any checkpoint.
``codebook``  each id that occurs, its count and the length of its code.
``offsets``   the ids that stand before each file part.

A NULL text is empty and consists of the end id alone.  Documents that share a
``doc_id`` (or have none, which come first) are ordered by their ids.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm.tokens import encoded_slices, share_tokenizer, tokenizer_path
from farebox.sources.tables import new_workspace, read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
MAX_BITS = 16
BLOCK_TOKENS = 1 << 17
STRIDE = 256


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``max_bits`` bits (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << max_bits:
        raise ValueError(f"{n} ids need codes of more than {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    weights, is_leaf, levels = leaves, np.ones(n, bool), []
    for _ in range(max_bits):
        levels.append(is_leaf)
        even = len(weights) // 2 * 2
        merged = np.concatenate([leaves, weights[:even:2] + weights[1:even:2]])
        by_weight = np.argsort(merged, kind="stable")
        weights, is_leaf = merged[by_weight], by_weight < n
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:taken].sum())
        lengths[:chosen] += 1
        taken = 2 * (taken - chosen)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes by id, and the decoding table indexed by the next ``max_bits`` bits."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, max_bits: int):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        sizes = np.left_shift(1, max_bits - lengths)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        self.max_bits = max_bits
        self.code = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.uint32)
        self.length = np.zeros(len(self.code), np.int64)
        self.code[ids], self.length[ids] = starts >> (max_bits - lengths), lengths
        self.table_id = np.zeros(1 << max_bits, np.int32)
        self.table_length = np.ones(1 << max_bits, np.int64)
        self.table_id[: sizes.sum()] = np.repeat(ids, sizes)
        self.table_length[: sizes.sum()] = np.repeat(lengths, sizes)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """``(bit stream, bit offset of every STRIDE-th id)``."""
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        total = int(ends[-1]) if len(ids) else 0
        out = np.zeros(total // 8 + 8, np.uint8)
        # A code covers up to four bytes from the one it starts in; no two codes share a bit.
        shifted = self.code[ids].astype(np.uint64) << (32 - lengths - (at & 7)).astype(np.uint64)
        place = at >> 3
        first = np.flatnonzero(np.diff(place, prepend=-1))
        if len(ids):
            words = np.add.reduceat(shifted, first)
            for k in range(4):
                out[place[first] + k] |= (words >> np.uint64(24 - 8 * k)).astype(np.uint8)
        return out.tobytes(), at[::STRIDE]

    def decode(self, payload: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The first ``n`` ids of a stream, all strides side by side."""
        data = np.frombuffer(payload, np.uint8).astype(np.int64)
        words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        lanes = -(-n // STRIDE)
        out = np.zeros((STRIDE, lanes), np.int32)
        at, mask, last = np.array(checkpoints[:lanes], np.int64), (1 << self.max_bits) - 1, len(words) - 1
        for k in range(min(n, STRIDE)):
            seen = words[np.minimum(at >> 3, last)] >> (32 - self.max_bits - (at & 7)) & mask
            out[k] = self.table_id[seen]
            at += self.table_length[seen]
        return out.T.reshape(-1)[:n]


def _store(tokenizer, end_id: int, width: int):
    """Each document's ids, the end id included, as little-endian integers of ``width`` bytes."""

    def store(batches):
        for batch in batches:
            for at, to, ids, rows in encoded_slices(batch.column("text"), tokenizer.value):
                data = np.insert(ids, rows[1:], end_id).astype(f"<u{width}").tobytes()
                ends = (rows + np.arange(len(rows))) * width
                stored = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, to - at), stored], ["doc_id", "ids"])

    return store


def _count(width: int):
    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                own = np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width}"), minlength=len(total))
                own[: len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    return count


def _write_blocks(codebook, width: int, kind: pa.DataType, block_tokens: int):
    def block(start: int, doc_ids: list, parts: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(parts)
        payload, checkpoints = codebook.value.encode(ids)
        row = [
            pa.array([TaskContext.get().partitionId()], pa.int32()),
            pa.array([start], pa.int64()),
            pa.array([len(ids)], pa.int64()),
            pa.array([doc_ids], pa.list_(kind)),
            pa.array([[len(x) for x in parts]], pa.list_(pa.int32())),
            pa.array([checkpoints], pa.list_(pa.int64())),
            pa.array([payload], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(row, ["part", "start", "n_tokens", "doc_ids", "lengths", "checkpoints", "payload"])

    def write(batches):
        start, doc_ids, parts, size = 0, [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                own = np.frombuffer(ids.as_buffer(), f"<u{width}").astype(np.int32)
                if parts and size + len(own) > block_tokens:
                    yield block(start, doc_ids, parts)
                    start, doc_ids, parts, size = start + size, [], [], 0
                doc_ids.append(doc_id)
                parts.append(own)
                size += len(own)
        if parts:
            yield block(start, doc_ids, parts)

    return write


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = END_ID,
    max_bits: int = MAX_BITS,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode all documents with the tokenizer file ``tokenizer`` and write them below ``path``."""
    spark = documents.sparkSession
    shared = share_tokenizer(spark, tokenizer)
    field = documents.select("doc_id").schema[0].dataType.simpleString()
    width = 2 if Tokenizer.from_str(shared.value).get_vocab_size() <= 1 << 16 else 4
    stored = new_workspace(spark, "token-ids")
    (
        documents.select("doc_id", "text")
        .mapInArrow(_store(shared, end_id, width), f"doc_id {field}, ids binary")
        .write.parquet(stored)
    )
    ids = spark.read.parquet(stored)
    # One row for each id of the vocabulary at most.
    counts = ids.select("ids").mapInArrow(_count(width), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    values, n = np.array([r.id for r in counts], np.int64), np.array([r.n for r in counts], np.int64)
    lengths = code_lengths(n, max_bits)
    book = [(int(a), int(b), int(c)) for a, b, c in zip(values, n, lengths)]
    spark.createDataFrame(book, "id long, n long, length int").coalesce(1).write.parquet(f"{path}/codebook")
    codebook = spark.sparkContext.broadcast(Codebook(values, lengths, max_bits))
    kind = pa.int64() if field == "bigint" else pa.int32() if field == "int" else pa.string()
    (
        ids.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(
            _write_blocks(codebook, width, kind, block_tokens),
            f"part int, start long, n_tokens long, doc_ids array<{field}>, lengths array<int>, checkpoints array<long>, payload binary",
        )
        .write.parquet(f"{path}/blocks")
    )
    # One row for each written file.
    parts = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0] + [r.n for r in parts]).tolist()
    offsets = [(r.part, start) for r, start in zip(parts, starts)]
    spark.createDataFrame(offsets, "part int, start long").coalesce(1).write.parquet(f"{path}/offsets")


def _read(shared, with_ids: bool):
    def read(batches):
        codes, starts = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                start = starts[batch.column("part")[row].as_py()] + batch.column("start")[row].as_py()
                n = batch.column("n_tokens")[row].as_py()
                checkpoints = batch.column("checkpoints")[row].values.to_numpy(zero_copy_only=False)
                ids = codes.decode(batch.column("payload")[row].as_buffer(), checkpoints, n)
                lengths = batch.column("lengths")[row].values.to_numpy(zero_copy_only=False).astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                data = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                columns = [batch.column("doc_ids")[row].values, pa.array(start + ends[:-1]), pa.array(lengths), pa.array(crc, pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return read


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents from written token files: their place in the corpus, length, CRC-32 and ids.

    ``ids_crc32`` is taken over the decoded ids as little-endian 32-bit integers.
    """
    book = spark.read.parquet(f"{path}/codebook").collect()
    lengths = np.array([r.length for r in book], np.int64)
    codebook = Codebook(np.array([r.id for r in book], np.int64), lengths, max(MAX_BITS, int(lengths.max(initial=1))))
    blocks = spark.read.parquet(f"{path}/blocks")
    field = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    starts = {r.part: r.start for r in spark.read.parquet(f"{path}/offsets").collect()}
    return blocks.mapInArrow(
        _read(spark.sparkContext.broadcast((codebook, starts)), with_ids),
        f"doc_id {field}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids,
    )


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report each from what the files hold."""
    path = new_workspace(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path(TOKENIZER))
    return read_token_files(spark, path, with_ids=False)
