"""Builders of small made-up texts for the corpus operators."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    """Invented words drawn with a fixed seed."""
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]


def documents(spark, texts, first_id: int = 0):
    """A ``documents`` table with one row per text."""
    rows = [(first_id + i, t, "en", f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)
