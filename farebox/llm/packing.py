"""Pack tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces; the remainder comes
first.  The pieces are then dealt into groups of bounded size.  Each group is
packed by best fit, largest piece first, and improved by local search: pieces
of the emptiest sequences move into gaps of fuller ones, or are exchanged one
for one or two for one, always so that the sum of squared fills grows, until
sequences run empty.  What the groups leave in underfull sequences is packed
again together.

Only places and lengths are shuffled, never texts or ids.  A NULL text is empty
and consists of the end id; repeated documents are packed once each.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tokens import encoded_slices, share_tokenizer, tokenizer_path
from farebox.sources.tables import new_workspace, read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048
#: Pieces that one task packs together.
GROUP_PIECES = 10_000


class Bins:
    """Pieces by bin, with exchanges between bins that are not full."""

    def __init__(self, lengths: np.ndarray, size: int):
        self.lengths, self.size = lengths, size
        self.bin = np.zeros(len(lengths), np.int64)
        self.fill: list[int] = []
        self._best_fit()
        self.fill = np.array(self.fill, np.int64)

    def _best_fit(self) -> None:
        """Largest piece first, each into the fullest bin that holds it."""
        by_room, rooms = defaultdict(list), 0  # rooms: bit r is set if a bin has room r
        for i in np.argsort(-self.lengths, kind="stable").tolist():
            n = int(self.lengths[i])
            fitting = rooms >> n
            if fitting:
                room = n + (fitting & -fitting).bit_length() - 1
                b = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room, b = self.size, len(self.fill)
                self.fill.append(0)
            self.bin[i] = b
            self.fill[b] += n
            room -= n
            if room:
                by_room[room].append(b)
                rooms |= 1 << room

    def _could_save(self) -> bool:
        used = self.fill > 0
        return used.sum() > -(-int(self.fill.sum()) // self.size)

    def _move(self, pieces: list[int], to: int) -> None:
        for i in pieces:
            self.fill[self.bin[i]] -= self.lengths[i]
            self.fill[to] += self.lengths[i]
            self.bin[i] = to

    def _give(self, donor: int, pieces: list[int], others: np.ndarray) -> bool:
        """Put pieces of ``donor`` into a fuller bin, against one of its pieces if there is no room."""
        n = int(self.lengths[pieces].sum())
        bins = np.flatnonzero((self.fill >= self.fill[donor]) & (self.fill + n <= self.size))
        bins = bins[bins != donor]
        if bins.size:
            self._move(pieces, int(bins[np.argmax(self.fill[bins])]))
            return True
        homes = self.bin[others]
        left = self.size - self.fill[homes] + self.lengths[others] - n
        fits = np.flatnonzero((left >= 0) & (self.lengths[others] < n) & (homes != donor) & (self.fill[homes] >= self.fill[donor]))
        if not fits.size:
            return False
        back = int(others[fits[np.argmin(left[fits])]])
        home = int(self.bin[back])
        self._move([back], donor)
        self._move(pieces, home)
        return True

    def search(self) -> None:
        """Exchange pieces until no bin can be emptied that way."""
        saved = True
        while saved and self._could_save():
            saved = False
            others = np.flatnonzero(self.fill[self.bin] < self.size)
            for donor in np.unique(self.bin[others])[np.argsort(self.fill[np.unique(self.bin[others])], kind="stable")].tolist():
                if not self._could_save():
                    return
                moved = True
                while moved and self.fill[donor]:
                    own = others[self.bin[others] == donor]
                    _, kinds = np.unique(-self.lengths[own], return_index=True)
                    own = own[kinds].tolist()  # one piece of each length, the longest first
                    moved = any(self._give(donor, [i], others) for i in own)
                    moved = moved or any(self._give(donor, [i, j], others) for k, i in enumerate(own) for j in own[k + 1 :])
                saved |= not self.fill[donor]

    def offsets(self) -> np.ndarray:
        """Each piece's place in its bin, in the order of pieces."""
        order = np.argsort(self.bin, kind="stable")
        ends = np.cumsum(self.lengths[order])
        starts = ends - self.lengths[order]
        first = np.flatnonzero(np.diff(self.bin[order], prepend=-1))
        out = np.empty(len(order), np.int64)
        out[order] = starts - np.repeat(starts[first], np.diff(np.append(first, len(order))))
        return out


def _cut(tokenizer, end_id: int, size: int, with_ids: bool):
    def cut(batches):
        for batch in batches:
            for at, to, ids, rows in encoded_slices(batch.column("text"), tokenizer.value):
                ids = np.insert(ids, rows[1:], end_id).astype("<u4")
                rows = rows + np.arange(len(rows))
                counts = -(-np.diff(rows) // size)
                last = np.cumsum(counts)
                document = np.repeat(np.arange(to - at), counts)
                piece = np.arange(len(document)) - (last - counts)[document]
                end = rows[1:][document] - (counts[document] - 1 - piece) * size
                start = np.maximum(end - size, rows[:-1][document])
                data = memoryview(ids.tobytes())
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(start.tolist(), end.tolist())]
                columns = [batch.column("doc_id").slice(at, to - at).take(pa.array(document)), pa.array(piece, pa.int32())]
                columns += [pa.array(x, pa.int64()) for x in (start - rows[:-1][document], end - start, crc)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(start, rows[-1]), pa.int32()), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return cut


def cut_documents(
    documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """Documents as pieces of at most ``size`` tokens: ``doc_id, piece, start, length, ids_crc32`` and ``ids``."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    shared = share_tokenizer(documents.sparkSession, tokenizer)
    return documents.select("doc_id", "text").mapInArrow(_cut(shared, end_id, size, with_ids), schema)


def _pack(size: int, first_id: int):
    def pack(table: pa.Table) -> pa.Table:
        bins = Bins(table.column("length").to_numpy(), size)
        bins.search()
        ids = first_id + table.column("group")[0].as_py() * GROUP_PIECES + bins.bin
        columns = {"sequence_id": ids, "offset": bins.offsets(), "is_full": bins.fill[bins.bin] == size}
        for name, values in columns.items():
            table = table.append_column(name, pa.array(values))
        return table.drop_columns("group")

    return pack


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give each piece (any columns, with its ``length``) a ``sequence_id`` and an ``offset`` in it."""
    spark = pieces.sparkSession
    names = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    done, first_id, groups = [], 0, None
    while True:
        path = new_workspace(spark, "packing")
        pieces.select(*names).write.parquet(path)
        pieces = spark.read.parquet(path)
        left = -(-pieces.count() // group_pieces) or 1
        if groups and left > 0.8 * groups and left > 1:
            # Few sequences were filled, so packing these once more would change little.
            return _union(done + [placed.where(~F.col("is_full"))])
        groups = left
        # The stored rows keep their order, so a repeated task deals them out alike.
        dealt = pieces.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
        packed = dealt.groupBy("group").applyInArrow(
            _pack(size, first_id), f"{schema}, sequence_id long, offset long, is_full boolean"
        )
        if groups == 1:
            return _union(done + [packed])
        path = new_workspace(spark, "packing")
        packed.write.parquet(path)
        placed = spark.read.parquet(path)
        done.append(placed.where("is_full"))
        pieces = placed.where(~F.col("is_full"))
        first_id += groups * group_pieces


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole.drop("is_full")


def pack_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Where each piece of each document goes: one row per piece."""
    return pack_pieces(cut_documents(documents, tokenizer, size, with_ids=False), size, group_pieces)


def packed_sequences(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The sequences themselves: ``sequence_id``, their ``ids`` and the documents' ids in order."""
    placed = pack_pieces(cut_documents(documents, tokenizer, size), size)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )


def packed_corpus(spark, data_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER))
