"""Small document tables for the corpus operators' tests."""

from __future__ import annotations

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id: int = 0):
    """A ``documents`` table from texts, or from ``(doc_id, text)`` pairs."""
    pairs = [x if isinstance(x, tuple) else (first_id + i, x) for i, x in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "made", None if t is None else len(t)) for i, t in pairs], DOCUMENT_SCHEMA)


def lower_ascii(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
