"""Reasons for recommendations against a plain calculation."""

from __future__ import annotations

import numpy as np
import pytest

from rankwise.operators.explain import explain_recommendations
from rankwise.operators.fold_in import fit_users

VECTORS = {1: [1.0, 0.0], 2: [0.5, 1.0], 3: [0.0, 2.0], 4: [1.0, 1.0], 5: [-1.0, 0.5], 6: [1.0, 0.0]}
RATINGS = [(1, 1, 4.0), (1, 2, 2.0), (1, 2, 3.0), (1, 6, 4.0), (1, 3, 1.0), (1, 9, 5.0), (1, 5, None), (1, 5, float("nan")),
           (1, None, 3.0), (2, 3, float("inf")), (3, 3, 2.0)]


def _expected(user, item, reg=0.01):
    rows = [(i, r) for u, i, r in RATINGS if u == user and i in VECTORS and r is not None and np.isfinite(r)]
    v = np.array([VECTORS[i] for i, _ in rows])
    weights = np.linalg.solve(v.T @ v + reg * len(rows) * np.eye(2), VECTORS[item])
    parts = {}
    for (i, r), vector in zip(rows, v):
        parts[i] = parts.get(i, 0.0) + r * (vector @ weights)
    best = sorted(parts.items(), key=lambda x: (-round(x[1], 9), x[0]))[:3]
    return [(n + 1, i, pytest.approx(x)) for n, (i, x) in enumerate(best)], pytest.approx(sum(parts.values()))


def _tables(spark):
    return (spark.createDataFrame(RATINGS, "user_id long, item_id long, rating double"),
            spark.createDataFrame([*VECTORS.items(), (9, []), (8, None)], "item_id long, features array<double>"))


def test_reasons_equal_a_plain_calculation(spark):
    ratings, items = _tables(spark)
    recs = spark.createDataFrame([(1, 4, 1), (1, 5, 2), (2, 4, 1), (3, 4, 1)], "user_id long, item_id long, position int")
    got = explain_recommendations(recs, ratings, items).collect()
    assert {r.user_id for r in got} == {1, 3}  # user 2 has no rating that counts
    for user, item, position in ((1, 4, 1), (1, 5, 2), (3, 4, 1)):
        rows = sorted((r for r in got if (r.user_id, r.item_id) == (user, item)), key=lambda r: r.reason)
        reasons, total = _expected(user, item)
        assert [(r.reason, r.rated_id, r.contribution) for r in rows] == reasons
        assert all(r.explained == total and r.position == position for r in rows)
    fitted = {r.user_id: r.features for r in fit_users(ratings, items).collect()}
    assert next(r.explained for r in got if r.user_id == 1 and r.item_id == 4) == pytest.approx(np.dot(fitted[1], VECTORS[4]))


def test_nothing_to_explain(spark):
    ratings, items = _tables(spark)
    recs = spark.createDataFrame([], "user_id long, item_id long, position int")
    assert explain_recommendations(recs, ratings, items).count() == 0
    some = spark.createDataFrame([(1, 4, 1)], recs.schema)
    assert explain_recommendations(some, ratings, items.limit(0)).columns == explain_recommendations(some, ratings, items).columns
    assert explain_recommendations(some, ratings.limit(0), items).count() == 0


def test_ratings_are_not_copied_for_each_recommendation(spark):
    ratings, items = _tables(spark)
    recs = spark.createDataFrame([(1, 4, 1), (1, 5, 2)], "user_id long, item_id long, position int")
    plan = explain_recommendations(recs, ratings, items)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Window" not in plan
