"""Fingerprints from spots."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rankwise.llm.spot_signatures import fingerprint, likeness, spot_set, spots
from tests.llm.support import documents


def test_spots_are_common_words_with_their_content_words(spark):
    texts = ["At the rally to kick off a weeklong campaign", "The end.", None, " ?! ", "one | two | three | four | five", "Other!", "x " * 50_000, "the " * 9]
    rows = [r.s for r in documents(spark, texts).orderBy("doc_id").select(spots(F.col("text")).alias("s")).collect()]
    assert rows[0] == ["the~rally to~kick", "to~kick off", "a~weeklong campaign"]
    assert rows[1:4] == [["the~end"], [], []]
    assert [s.strip() for s in rows[4]] == ["one two three four", "two three four five"]
    assert rows[5] == ["other"] and len(set(rows[6])) == 1 and len(rows[7]) <= 1


def test_likeness_is_jaccard_similarity(spark):
    base = " ".join(f"the w{i} v{i}" for i in range(20))
    docs = documents(spark, [base, base.upper() + "!", base + " of new words", "nothing in common with it", "", None])
    sets = docs.select("doc_id", spot_set(F.col("text")).alias("s"))
    pairs = sets.alias("a").join(sets.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    rows = {(r[0], r[1]): r for r in pairs.select("a.doc_id", "b.doc_id", F.col("a.s"), F.col("b.s"), likeness(F.col("a.s"), F.col("b.s")),
                                                  likeness(F.col("a.s"), F.col("b.s"), 0.9), fingerprint(F.col("a.s")) == fingerprint(F.col("b.s"))).collect()}
    for a, b, x, y, near, pruned, same in rows.values():
        exact = len(set(x) & set(y)) / len(set(x) | set(y)) if x or y else 1.0
        assert near == exact and pruned == (exact if exact >= 0.9 else 0.0) and same == (x == y)
    assert rows[0, 1][4] == rows[4, 5][4] == 1.0 and rows[0, 2][4] > 0.8 and rows[0, 3][4] == 0.0


def test_texts_without_spaces_stay_alike_after_a_small_edit(spark):
    rng = random.Random(8)
    for first, last in ((0x4E00, 0x5E00), (0x3041, 0x3096), (0x0E01, 0x0E30)):  # made-up strings of Chinese, Japanese and Thai characters
        text = "".join(chr(rng.randrange(first, last)) for _ in range(600))
        other = "".join(chr(rng.randrange(first, last)) for _ in range(600))
        a, b, c = (r.s for r in documents(spark, [text, text[:-5] + other[:5], other]).orderBy("doc_id").select(spot_set(F.col("text")).alias("s")).collect())
        assert len(set(a) & set(b)) > 0.8 * len(set(a) | set(b)) and len(set(a) & set(c)) < 0.1 * len(set(a))
