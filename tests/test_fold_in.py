"""Vectors fitted for users that the stored model does not know."""

from __future__ import annotations

import numpy as np
import pytest

from rankwise.jobs.heldout import predict_pairs
from rankwise.jobs.recommend import fold_in_predictions
from rankwise.operators.fold_in import fit_users, predict_with_new_users

VECTORS = {1: [1.0, 0.0, 0.5], 2: [0.0, 1.0, -1.0], 3: [2.0, 1.0, 0.0], 4: None, 5: []}


def _items(spark):
    return spark.createDataFrame(list(VECTORS.items()), "item_id long, features array<double>")


def test_each_origin_and_the_fitted_values(spark):
    nan, inf = float("nan"), float("inf")
    ratings = [(7, 1, 4.0), (7, 1, 4.0), (7, 3, 1.0), (7, 4, 5.0), (7, 2, None), (7, 2, nan), (7, 2, inf), (7, None, 3.0),
               (8, 4, 5.0), (9, 1, 2.0)]
    users = spark.createDataFrame([(9, [1.0, 2.0, 3.0]), (8, None)], "user_id long, features array<double>")
    pairs = spark.createDataFrame([(u, i) for u in (7, 8, 9, 10) for i in (2, 3, 4, 6)] + [(7, 2)], "user_id long, item_id long")
    got = {(r.user_id, r.item_id): (r.origin, r.prediction) for r in predict_with_new_users(
        pairs, spark.createDataFrame(ratings, "user_id long, item_id long, rating double"), users, _items(spark)).collect()}
    assert len(got) == 16
    v, r = np.array([VECTORS[1], VECTORS[1], VECTORS[3]]), np.array([4.0, 4.0, 1.0])
    x = np.linalg.solve(v.T @ v + 0.03 * np.eye(3), v.T @ r)
    for item in (2, 3):
        assert got[7, item] == ("fitted", pytest.approx(x @ VECTORS[item]))
        assert got[9, item] == ("stored", pytest.approx(np.dot([1.0, 2.0, 3.0], VECTORS[item])))
    assert got[7, 4] == got[7, 6] == ("fitted", None)
    assert {got[u, i] for u in (8, 10) for i in (2, 3, 4, 6)} == {("none", None)}


def test_no_vectors_and_uneven_vectors(spark):
    ratings = spark.createDataFrame([(7, 1, 4.0)], "user_id long, item_id long, rating double")
    assert fit_users(ratings, _items(spark).where("item_id > 3")).count() == 0
    with pytest.raises(ValueError, match="length"):
        fit_users(ratings, spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "item_id long, features array<double>"))


def test_stored_users_keep_their_predictions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {(r.user_id, r.item_id): r for r in fold_in_predictions(spark, folder).collect()}
    for r in predict_pairs(spark, folder).collect():
        assert got[r.user_id, r.item_id].origin == "stored"
        assert got[r.user_id, r.item_id].prediction == r.prediction
    assert {r.origin for r in got.values()} >= {"stored", "fitted"}


def test_long_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(30, 120))
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "item_id long, features array<double>")
    ratings = rng.integers(1, 6, 30).astype(float)
    rows = spark.createDataFrame([(7, i, float(r)) for i, r in enumerate(ratings)], "user_id long, item_id long, rating double")
    want = np.linalg.solve(vectors.T @ vectors + 0.01 * 30 * np.eye(120), vectors.T @ ratings)
    assert np.allclose(fit_users(rows, items).first().features, want)
