"""Find licence notices in documents by diagonal voting.

Every pair of neighbouring words of every document is joined to the places where
the same pair stands in a small set of notices.  A match votes for its diagonal:
the place in the document where the notice would have to begin.  An unaltered
notice puts all its votes on one diagonal; inserted or missing words move the
rest to diagonals close by, which are merged.  A span counts once enough of the
notice is found inside it.

Short names ("mit license") must stand there word by word; longer notices need
``MIN_SHARE`` of their word pairs.  Texts are lower-cased (A-Z) and split into
words of letters and digits.  A NULL or empty text has no words, no labels and
score 0; repeated rows are reported once each, with the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.words import ALPHANUMERIC, find_words, gram_hashes, span_hashes, text_slices
from farebox.sources.tables import read_table

#: Names of licences and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual wordings of licence notices and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit-text",
    "licensed under the apache license version 2 0": "apache-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license as published by the free software foundation": "gpl-text",
    "gnu general public license version 3": "gpl-3.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd-text",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "this work is licensed under a creative commons attribution": "cc-text",
}

MIN_SHARE = 0.8
#: Words that may be missing or added in one place of a notice.
SLACK = 3

_KEY = ["doc_id", "text_hash"]


def _template_pairs(spark, names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Word pairs of all names and notices: one row per pair and place, a few hundred in all."""
    rows = []
    for number, (text, label) in enumerate([*names.items(), *notices.items()]):
        (_, _, data, ends), = text_slices(pa.array([text]))
        pairs = gram_hashes(find_words(data, ends, ALPHANUMERIC).hash, 2).view(np.int64).tolist()
        if not pairs:
            raise ValueError(f"a notice needs two words at least: {text!r}")
        rows += [(pair, number, label, number < len(names), at, len(pairs)) for at, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "pair long, notice int, label string, is_name boolean, place int, pairs int")


def _words(with_pairs: bool):
    """``(doc_id, text_hash, n_words)`` per document, and its word pairs in order."""

    def words(batches):
        for batch in batches:
            for at, to, data, rows in text_slices(batch.column("text")):
                found = find_words(data, rows, ALPHANUMERIC)
                text = span_hashes(data, rows[:-1], rows[1:]).view(np.int64)
                columns = [batch.column("doc_id").slice(at, to - at), pa.array(text), pa.array(found.counts, pa.int64())]
                names = [*_KEY, "n_words"]
                if with_pairs:
                    counts = np.maximum(found.counts - 1, 0)
                    inside = np.ones(max(len(found.hash) - 1, 0), bool)
                    edge = found.first[1:-1]
                    inside[edge[(edge > 0) & (edge < len(found.hash))] - 1] = False
                    pairs = gram_hashes(found.hash, 2)[inside].view(np.int64)
                    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs)))
                    names.append("word_pairs")
                yield pa.RecordBatch.from_arrays(columns, names)

    return words


def license_spans(documents: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Places of names and notices: ``doc_id, text_hash, label, is_name, first_word, end_word, share, verified``.

    ``share`` is the part of the notice's word pairs found in the span.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    text = documents.select("doc_id", "text")
    pairs = text.mapInArrow(_words(True), f"doc_id {kind}, text_hash long, n_words long, word_pairs array<long>")
    votes = pairs.select(*_KEY, F.posexplode("word_pairs").alias("at", "pair")).join(
        F.broadcast(_template_pairs(documents.sparkSession, names, notices)), "pair"
    )
    notice = ["notice", "label", "is_name", "pairs"]
    # A diagonal has one vote at most for each place of its notice.
    diagonals = votes.groupBy(*_KEY, *notice, (F.col("at") - F.col("place")).alias("start")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    by_start = Window.partitionBy(*_KEY, "notice").orderBy("start")
    apart = F.col("is_name") | (F.col("start") - F.lag("start", 1, -(1 << 30)).over(by_start) > SLACK)
    share = lambda places: F.size(places) / F.col("pairs")
    return (
        diagonals.withColumn("chain", F.sum(apart.cast("int")).over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*_KEY, *notice, "chain")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"),
            F.max(F.size("places")).alias("most"),
            F.min("first").alias("first_word"),
            (F.max("last") + 2).alias("end_word"),
        )
        .withColumn("share", share("places"))
        .withColumn("close", F.col("end_word") - F.col("first_word") <= 2 * (F.col("pairs") + 1))
        .withColumn(
            "verified",
            F.when(F.col("is_name"), F.col("most") == F.col("pairs")).otherwise(
                (F.col("most") >= MIN_SHARE * F.col("pairs")) | (F.col("close") & (F.col("share") >= MIN_SHARE))
            ),
        )
        .select(*_KEY, "label", "is_name", "first_word", "end_word", "share", "verified")
    )


def scan_licenses(documents: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Per document: how often and where licence names stand, all labels, and a score.

    ``first_word`` and ``last_word`` are the smallest and largest start of a
    name; ``score`` is the largest share of any one notice that was found.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    named = F.col("is_name") & F.col("verified")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = (
        license_spans(documents, names, notices)
        .groupBy(*_KEY)
        .agg(
            F.count_if(named).alias("n_base"),
            F.min(F.when(named, F.col("first_word"))).cast("long").alias("first_word"),
            F.max(F.when(named, F.col("first_word"))).cast("long").alias("last_word"),
            joined(F.collect_set(F.when(named, F.col("label")))).alias("base_labels"),
            joined(F.collect_set(F.when(F.col("verified"), F.col("label")))).alias("labels"),
            F.max("share").alias("score"),
        )
    )
    words = documents.select("doc_id", "text").mapInArrow(_words(False), f"doc_id {kind}, text_hash long, n_words long").alias("w")
    same = F.col("w.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("w.text_hash") == F.col("f.text_hash"))
    return words.join(found.alias("f"), same, "left").select(
        "w.doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Licence notices of every document in ``documents``."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
