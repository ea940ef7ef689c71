"""Repeated passages against a search of every run of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rankwise.llm.repeats import remove_repeated_passages
from tests.llm.support import documents, prose


def brute_force(texts, size):
    words = [(t or "").encode().split() for t in texts]
    runs = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - size + 1):
            if runs[tuple(w[i:i + size])] > 1:
                gone.update(range(i, i + size))
        out.append((len(w), len(gone), [x.decode() for i, x in enumerate(w) if i not in gone]))
    return out


def corpus():
    rng = random.Random(5)
    shared = [prose(rng, n) for n in (5, 11, 12, 13, 40, 200)]
    texts = [None, "", " \n\t ", "one", "é ü x", "a b " * 60, "same " * 50, "x\x1cy " * 20]
    for i in range(60):
        parts = prose(rng, rng.randrange(60))
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "changed"
            parts += passage + prose(rng, rng.randrange(30))
        texts.append(rng.choice([" ", "  ", "\n"]).join(parts))
    return texts + texts[20:25] + [" ".join(prose(rng, 30_000))]


@pytest.mark.parametrize("size", [1, 3, 12, 35])
def test_removes_what_a_full_search_removes(spark, size):
    texts = corpus()
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts), size).collect()}
    for i, (n_words, n_removed, kept) in enumerate(brute_force(texts, size)):
        assert (rows[i].n_words, rows[i].n_removed) == (n_words, n_removed), i
        assert [w.decode() for w in (rows[i].text or "").encode().split()] == kept
        if not n_removed:
            assert rows[i].text == texts[i]


def test_repeated_rows_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d", 7, "x"), (1, "a b c d", 7, "x"), (None, "a b e", 8, "y")],
                                 "doc_id long, text string, n_removed int, `row` string")
    rows = remove_repeated_passages(docs, 3).collect()
    assert sorted((r.text, r.n_removed, r.row) for r in rows) == [("", 4, "x"), ("", 4, "x"), ("a b e", 0, "y")]
    assert remove_repeated_passages(docs.limit(0), 3).count() == 0
