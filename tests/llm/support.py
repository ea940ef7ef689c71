"""Small corpora built for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{min(rng.randrange(vocabulary), rng.randrange(vocabulary))}" for _ in range(n)]


def documents(spark, texts: list[str | None], langs=None, sources=None):
    """A documents table with ids 0, 1, ... and the given texts."""
    rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else "a", None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)
