"""Licence scans against a plain search over word lists."""

from __future__ import annotations

import random
import re

from farebox.llm.licenses import NAMES, NOTICES, scan_licenses
from tests.llm.helpers import documents, lower_ascii


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    starts, labels = [], set()
    for name, label in NAMES.items():
        own = name.split()
        at = [i for i in range(len(words)) if words[i : i + len(own)] == own]
        starts += at
        labels |= {label} if at else set()
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_names_are_found_wherever_they_stand(spark):
    rng = random.Random(1)
    vocabulary = ["MIT", "license", "apache", "cc", "by", "gnu", "general", "public", "é", "the", "of", "Apache-License", "x"]
    texts = [None, "", "cc", "CC-BY", "mit\nlicense" * 3, "cc by " * 500, "word " * 30_000 + "mit license"]
    texts += [rng.choice([" ", ", "]).join(rng.choice(vocabulary) for _ in range(rng.randrange(60))) for _ in range(150)]
    pairs = [*enumerate(texts), (5, texts[5]), (5, "another"), (None, "mit license"), (None, None)]
    rows = scan_licenses(documents(spark, pairs)).collect()
    want = [(i, *plain(t)) for i, t in pairs]
    order = lambda rows: sorted(rows, key=lambda r: repr(r))
    assert order(tuple(r)[:6] for r in rows) == order(want)
    for row in rows:
        assert 0 <= row.score <= 1
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}
        assert row.labels.split(",") == sorted(set(row.labels.split(",")))


def test_altered_notices_keep_their_label(spark):
    (notice,) = [text for text, label in NOTICES.items() if label == "bsd-text"]
    words = notice.split()
    altered = " ".join(["Intro:", *words[:9], "very", "own", *words[9:15], *words[16:], "end"])
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, [notice, altered, " ".join(words[:8]), "nothing here"])).collect()}
    assert [rows[i].labels for i in range(4)] == ["bsd-text", "bsd-text", "", ""]
    assert rows[0].score == 1 and 0.8 <= rows[1].score < 1 and rows[3].score == 0


def test_no_documents(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
