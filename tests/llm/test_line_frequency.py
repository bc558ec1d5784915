"""Quality rules against a plain version that reads texts with regular expressions."""

from __future__ import annotations

import random
import re
from collections import Counter

from farebox.llm import line_frequency
from farebox.llm.line_frequency import line_quality, remove_boilerplate
from tests.llm.helpers import DOCUMENT_SCHEMA, lower_ascii

WORD = re.compile("[^\x20\x09-\x0d]+")


def normalised(line: str) -> str:
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower_ascii(line))
    return " ".join("0" if re.fullmatch("[0-9]+", w) else w for w in words)


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall("[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def expected(rows, share, min_documents) -> dict:
    hosts, lines = Counter(), Counter()
    for _, text, _, host, _ in rows:
        hosts[host] += 1
        lines.update({(host, normalised(line)) for line in (text or "").split("\n")})
    out = {}
    for doc_id, text, _, host, _ in rows:
        own = [normalised(line) for line in (text or "").split("\n")]
        bad = [x for x in own if x and lines[host, x] >= min_documents and lines[host, x] > share * hosts[host]]
        size = lambda xs: sum(len(x.split()) for x in xs)
        found = counts(text)
        failed = found[0] < 50 or found[4] > 0.5 * found[0]
        depleted = size(own) - size(bad) < 0.5 * size(own)
        out[doc_id] = (*found, failed, not failed and not depleted, depleted, size(bad))
    return out


def made_rows(seed: int, count: int):
    """Documents made up for the tests: footers with changing numbers, repeated lines, symbols, NULLs."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["plain", "Text", "wörd", "#tag", "1,200", "a|b", "--", "x" * rng.randint(1, 9)])
    line = lambda: " ".join(word() for _ in range(rng.randint(0, 12)))
    rows = []
    for i in range(count):
        lines = [line() for _ in range(rng.randint(1, 14))]
        lines += rng.choices(lines, k=rng.randint(0, 3))
        if i % 3:
            lines.insert(rng.randint(0, len(lines)), f"Page {i} of 900b7. All rights reserved, " + "no copies " * (20 * (i % 2)))
        text = rng.choice(["\n", "\n\n", "\r\n"]).join(lines)
        rows.append((i, [text, None, "", "\n", " \n a"][i % 40 if i % 40 < 5 else 0], "en", [None, "h1", "h2", "h1"][i % 4], 1))
    return rows


def test_equals_plain_version(spark):
    rows = made_rows(1, 400) + [(900, "long line " * 200_000 + "\nend", "en", "h1", 1)]
    report = line_quality(spark.createDataFrame(rows, DOCUMENT_SCHEMA), share=0.05).drop("text_hash", "boilerplate")
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == expected(rows, 0.05, 10)


def test_lines_joined_by_key_and_by_broadcast_agree(spark, monkeypatch):
    table = spark.createDataFrame(made_rows(2, 300), DOCUMENT_SCHEMA)
    results = []
    for heavy in (1, 60, 10**9):
        monkeypatch.setattr(line_frequency, "HEAVY", heavy)
        results.append(sorted(line_quality(table).drop("boilerplate").collect()))
    assert results[0] == results[1] == results[2]
    assert any(r.boilerplate_words for r in results[0])


def test_removes_lines_and_keeps_the_rest_as_it_is(spark):
    own = [" ".join(f"w{chr(97 + i)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60)) for i in range(20)]
    rows = [(i, f"{text}\n\nShare this page: {i}\n  end. ", "en", "h", 1) for i, text in enumerate(own)]
    rows.append((None, own[0], None, None, None))
    rows += [(i, "Share this page: 7\n" * 40, "en", "h", 1) for i in (50, 51)]
    table = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr("*", "1 as boilerplate", "2 as left", "3 as host")
    kept = remove_boilerplate(table, min_documents=15)
    assert kept.columns == table.columns
    got = {r.doc_id: r.text for r in kept.collect()}
    assert got == {None: own[0]} | {i: f"{text}\n" for i, text in enumerate(own)}


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert line_quality(empty).collect() == [] and remove_boilerplate(empty).collect() == []
    text = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    same = spark.createDataFrame([(1, text, "en", "h", 1)] * 3, DOCUMENT_SCHEMA)
    assert [r.kept for r in line_quality(same).collect()] == [True] * 3
    assert remove_boilerplate(same).count() == 3
