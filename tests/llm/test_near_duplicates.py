"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from rankwise.llm.components import connected_components
from rankwise.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import documents, prose


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(texts, width):
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def corpus(seed=3):
    rng = random.Random(seed)
    texts = [None, "", " \t", "One", "one", "Two words", "two WORDS", "É é", "é é", "a b c d e", "a b c d f", "x " * 500]
    for _ in range(12):
        base = prose(rng, rng.randrange(5, 200))
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 12)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(99)}"
            texts.append(" ".join(copy))
    base = prose(rng, 120)
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(9999)}"
        texts.append(" ".join(copy))
    return texts + [" ".join(prose(rng, 40_000))] * 2


@pytest.mark.parametrize("width,cell_shingles", [(2, 1_000_000), (5, 1_000_000), (2, 3_000)])
def test_groups_match_a_comparison_of_all_pairs(spark, width, cell_shingles):
    texts = corpus()
    rows = near_duplicate_groups(documents(spark, texts), width, cell_shingles=cell_shingles).collect()
    want = brute_force(texts, width)
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (i, n, g, g == i) for i, (n, g) in enumerate(want)]


def test_keeps_one_row_per_group_with_its_columns(spark):
    text = " ".join(prose(random.Random(1), 50))
    docs = spark.createDataFrame([(3, text, "b"), (2, text + " end", "a"), (2, text + " end", "a"), (9, "other", "c"),
                                  (None, "null id", "d"), (4, None, "e")], "doc_id long, text string, `row` string")
    rows = drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.row) for r in rows) == [(0, "d"), (2, "a"), (4, "e"), (9, "c")]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 60)}, 200: 200, 201: 200, 202: 200, 5: 5}
