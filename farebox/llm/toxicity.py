"""Score texts for toxicity with a factorisation machine over hashed terms.

A linear model adds up single words.  A factorisation machine also learns, for
each pair of terms, how much worse they are together, through a short vector
per term.  Terms are lower-cased words hashed into ``2**HASH_BITS`` places;
those that tell the classes apart in the training rows take part, so that a
long harmless text does not drown one insult.

The model is trained on at most ``MAX_TRAINING_ROWS`` labelled documents, chosen
by a hash of their id; every document is then scored whole, in parallel.  The
texts are the only input of a score: NULL and empty texts have no terms and get
the model's base rate.  Repeated documents are scored row by row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import ALPHANUMERIC, find_words, text_slices
from farebox.sources.tables import read_table

HASH_BITS = 22
#: Labelled documents used for training: the bound on what the driver holds.
MAX_TRAINING_ROWS = 20_000
FACTORS = 4
TERMS = 400
HELD_OUT_FOLDS = 5


def term_lists(texts: pa.Array):
    """``(first row, end row, term numbers, offsets)``: each document's distinct terms."""
    for at, to, data, rows in text_slices(texts):
        words = find_words(data, rows, ALPHANUMERIC)
        document = np.repeat(np.arange(to - at, dtype=np.int64), words.counts)
        both = np.unique(document << HASH_BITS | (words.hash >> np.uint64(64 - HASH_BITS)).astype(np.int64))
        yield at, to, (both & ((1 << HASH_BITS) - 1)).astype(np.int32), np.searchsorted(both >> HASH_BITS, np.arange(to - at + 1))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of rows, empty groups included."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


class FactorizationMachine:
    """``bias + sum of term weights + sum over term pairs of the product of their vectors``."""

    def __init__(self, terms: int = TERMS, factors: int = FACTORS, seed: int = 1):
        self.terms, self.factors, self.seed = terms, factors, seed

    def fit(self, terms: np.ndarray, offsets: np.ndarray, labels: np.ndarray, epochs: int = 20) -> FactorizationMachine:
        rng = np.random.default_rng(self.seed)
        self.number = self._select(terms, np.diff(offsets), labels)
        n = int(self.number.max()) + 1
        self.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2)))
        self.weight, self.vector = np.zeros(n), rng.normal(0, 0.01, (n, self.factors))
        numbers, offsets = self._kept(terms, offsets)
        seen = [np.full(n, 1e-3), np.full((n, self.factors), 1e-3)]
        rows = min(max(len(labels) // 64, 16), 256)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for batch in np.array_split(order, -(-len(labels) // rows)) if len(labels) else ():
                counts = offsets[batch + 1] - offsets[batch]
                own = np.concatenate([[0], np.cumsum(counts)])
                at = numbers[np.repeat(offsets[batch] - own[:-1], counts) + np.arange(own[-1])]
                total = _sums(self.vector[at], own)
                error = self._probability(at, own, total) - labels[batch]
                row = np.repeat(np.arange(len(batch)), counts)
                steps = error[row], error[row, None] * (total[row] - self.vector[at])
                self.bias -= 0.05 * error.mean()
                for value, step, past in zip((self.weight, self.vector), steps, seen):
                    change = np.zeros_like(value)
                    np.add.at(change, at, step)
                    touched = np.unique(at)
                    change = change[touched] + 0.01 * value[touched]
                    past[touched] += change**2
                    value[touched] -= 0.1 * change / np.sqrt(past[touched])
        return self

    def _select(self, terms: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Number the terms whose presence differs most between the classes; others get -1."""
        of = np.repeat(labels, counts)
        bad, good = (np.bincount(terms[of == k], minlength=1 << HASH_BITS) for k in (1, 0))
        rate = labels.sum() / max(len(labels), 1)
        expected = (bad + good) * rate
        strength = np.abs(bad - expected) / np.sqrt(expected * (1 - rate) + 1)
        number = np.full(1 << HASH_BITS, -1, np.int32)
        chosen = np.argsort(-strength, kind="stable")[: self.terms]
        number[chosen] = np.arange(len(chosen))
        return number

    def _kept(self, terms: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        numbers = self.number[terms]
        known = numbers >= 0
        return numbers[known], np.concatenate([[0], np.cumsum(known)])[offsets]

    def _probability(self, at: np.ndarray, offsets: np.ndarray, total: np.ndarray) -> np.ndarray:
        pairs = 0.5 * (total**2 - _sums(self.vector[at] ** 2, offsets)).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(self.bias + _sums(self.weight[at], offsets) + pairs, -30, 30)))

    def predict(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        at, offsets = self._kept(terms, offsets)
        return self._probability(at, offsets, _sums(self.vector[at], offsets))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept apart from training, by the CRC-32 of its id; so is one without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == 0, F.lit(True))


def _terms(batches):
    for batch in batches:
        for at, to, terms, offsets in term_lists(batch.column("text")):
            own = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(terms))
            yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(at, to - at), own], ["toxic", "terms"])


def train_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorizationMachine:
    """Learn from labelled documents that are not held out, ``max_rows`` at most."""
    labelled = labels.where(F.col("toxic").isNotNull() & ~is_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .orderBy("doc_id")
        .select(F.col("toxic").cast("int").alias("toxic"), "text")
        .mapInArrow(_terms, "toxic int, terms array<int>")
        .toArrow()
    )
    lists = rows.column("terms").combine_chunks()
    counts = np.array([], np.int64) if not len(rows) else np.diff(lists.offsets.to_numpy())
    terms = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return FactorizationMachine().fit(terms, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64), rows.column("toxic").to_numpy().astype(float))


def _score(model):
    def score(batches):
        for batch in batches:
            for at, to, terms, offsets in term_lists(batch.column("text")):
                result = pa.array(model.value.predict(terms, offsets))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, to - at), result], ["doc_id", "score"])

    return score


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; 1 means toxic."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)
    scored = documents.select("doc_id", "text").mapInArrow(_score(shared), f"doc_id {kind}, score double")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_toxic(documents: DataFrame, model: FactorizationMachine, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            for at, to, terms, offsets in term_lists(batch.column("text")):
                yield batch.slice(at, to - at).filter(pa.array(shared.value.predict(terms, offsets) < threshold))

    return documents.mapInArrow(keep, documents.schema)


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from ``labels``."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, train_toxicity(documents, read_table(spark, data_dir, "labels")))
