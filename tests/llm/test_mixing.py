"""Mixing to target weights: shares, the count distribution and odd rows."""

from __future__ import annotations

from collections import Counter
from math import exp, factorial

from rankwise.llm import mixing
from rankwise.llm.mixing import balanced_weights, mix_sources


def corpus(spark, n=20_000):
    return spark.range(n).selectExpr("id as doc_id", "concat('text ', id) as text", "if(id % 10 < 7, 'big', if(id % 10 < 9, 'mid', null)) as source")


def test_sources_reach_their_weights(spark):
    weights = spark.createDataFrame([("big", 1.0), ("mid", 1.0), (None, 2.0), ("absent", 5.0)], "source string, weight double")
    rows = Counter(r.source for r in mix_sources(corpus(spark), weights.where("source is null or source != 'absent'"), 2.0).collect())
    for source, share in (("big", 0.25), ("mid", 0.25), (None, 0.5)):
        assert abs(rows[source] / 40_000 - share) < 0.02


def test_counts_are_poisson_and_repeatable(spark):
    docs = corpus(spark)
    weights = balanced_weights(docs, 1.0)
    mixed = mix_sources(docs, weights, 1.5, seed=4)
    ids = [r.doc_id for r in mixed.select("doc_id").collect()]
    counts = Counter(Counter(ids).values())
    for k in range(1, 5):
        assert abs(counts[k] / 20_000 - exp(-1.5) * 1.5**k / factorial(k)) < 0.012
    assert ids == [r.doc_id for r in mix_sources(docs, weights, 1.5, seed=4).select("doc_id").collect()]
    assert sorted(ids) != sorted(r.doc_id for r in mix_sources(docs, weights, 1.5, seed=5).select("doc_id").collect())
    assert ids != sorted(ids)


def test_large_rates_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a", 1), (1, None, "a", 1), (None, "x", None, 2)], "doc_id long, text string, source string, place int")
    rows = mix_sources(docs, balanced_weights(docs, 0.0), 1000.0).collect()
    assert abs(len(rows) - 3000) < 400 and rows[0].asDict().keys() == {"doc_id", "text", "source", "place"}
    assert mix_sources(docs.limit(0), balanced_weights(docs)).count() == 0
    assert mix_sources(docs, balanced_weights(docs).limit(0)).count() == 0


def test_more_sources_than_are_broadcast(spark, monkeypatch):
    docs = corpus(spark, 3000)
    few = mix_sources(docs, balanced_weights(docs), 1.3).collect()
    for limit in (1, 2):
        monkeypatch.setattr(mixing, "BROADCAST_SOURCES", limit)
        assert mix_sources(docs, balanced_weights(docs), 1.3).collect() == few
