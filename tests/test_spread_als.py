"""Training in parts: equal to plain least squares, with a heavy user, and after a stop."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankwise.operators import als, spread_als as spread
from rankwise.operators.als import AlsParams, factor_tables, fit_als, train_factors
from rankwise.operators.scoring import predict_pairs
from rankwise.operators.metrics import mse


def skewed(n_users=60, n_items=200, seed=2):
    """Ratings by known factors; user 0 has about a third of them."""
    rng = np.random.default_rng(seed)
    users, items = rng.random((n_users, 3)), rng.random((n_items, 3)) * 2
    pairs = {(0, i) for i in range(n_items)} | {(u, int(i)) for u in range(1, n_users) for i in rng.choice(n_items, 7, replace=False)}
    return [(u * 10, i, float(users[u] @ items[i])) for u, i in sorted(pairs)]


def plain_als(rows, rank, iterations, reg, seed, implicit, alpha):
    """One dense system per vector."""
    ids = sorted({i for _, i, _ in rows})
    vectors = np.abs(np.random.default_rng(seed).normal(size=(len(ids), rank)))
    other = dict(zip(ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))

    def half(rows, other):
        out = {}
        shared = sum(np.outer(v, v) for v in other.values()) if implicit else 0
        for key in sorted({k for k, _, _ in rows}):
            own = [(other[j], r) for k, j, r in rows if k == key]
            weight = [alpha * r if implicit else 1 for _, r in own]
            matrix = shared + sum(w * np.outer(v, v) for w, (v, _) in zip(weight, own)) + reg * len(own) * np.eye(rank)
            out[key] = np.linalg.solve(matrix, sum(v * (1 + w if implicit else r) for w, (v, r) in zip(weight, own)))
        return out

    turned = [(i, u, r) for u, i, r in rows]
    for _ in range(iterations):
        other = half(turned, half(rows, other))
    return half(rows, other), other


@pytest.mark.parametrize("implicit", [False, True])
def test_parts_add_up_to_plain_least_squares(spark, implicit, monkeypatch):
    monkeypatch.setattr(spread, "ITEMS_AT_ONCE", 64)
    rows = skewed()
    table = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    got = spread.spread_als(table, 3, 3, 0.05, 7, implicit, 0.5, part_rows=60)
    for side, want in zip(got, plain_als(rows, 3, 3, 0.05, 7, implicit, 0.5)):
        found = {r[0]: r.features for r in side.collect()}
        assert set(found) == set(want) and side.count() == len(want)
        assert max(abs(found[k] - want[k]).max() for k in want) < 1e-3


def test_heavy_user_is_dealt_into_even_parts(spark):
    table = spark.createDataFrame(skewed(), "user_id long, item_id long, rating double")
    blocks = spread.rating_blocks(table, np.arange(200), 60).select("heavy", F.size("ratings").alias("n"), F.size("user_ids").alias("users")).collect()
    assert sum(b.n for b in blocks) == len(skewed())
    assert sum(b.heavy for b in blocks) > 1 and all(b.users == 1 for b in blocks if b.heavy)
    assert max(b.n for b in blocks) < 2.5 * 60


def test_skewed_ratings_choose_training_in_parts(spark, monkeypatch):
    rows = spark.createDataFrame(skewed(), "user_id int, item_id int, rating double")
    params = AlsParams(3, 10, 0.01, blocks=8)
    error = lambda users, items: mse(rows.join(predict_pairs(rows.select("user_id", "item_id"), users, items), ["user_id", "item_id"])).first()["value"]
    usual = error(*factor_tables(fit_als(rows, params)))
    monkeypatch.setattr(als, "fit_als", None)
    assert error(*train_factors(rows, params)) <= usual * 1.1 + 1e-4


def test_no_ratings(spark):
    users, items = spread.spread_als(spark.createDataFrame([], "user_id int, item_id int, rating double"), 3, 2)
    assert users.count() == items.count() == 0


def test_every_task_gets_as_many_blocks(spark):
    rows = [(u, i, 3.0) for u in range(400) for i in range(u % 7, 40, 8)]
    table = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    blocks = spread.rating_blocks(table, np.arange(40), len(rows) // 8 + 1)
    assert [r[0] for r in blocks.groupBy(F.spark_partition_id()).count().select("count").collect()] == [2] * 4


def test_many_ratings_choose_training_in_parts(spark, monkeypatch):
    rows = spark.createDataFrame([(u, i, 1.0 + (u * i) % 5) for u in range(50) for i in range(u % 3, 30, 3)], "user_id int, item_id int, rating double")
    monkeypatch.setattr(als, "SPREAD_ROWS", 400)
    monkeypatch.setattr(als, "fit_als", None)
    users, items = train_factors(rows, AlsParams(3, 2))
    assert (users.count(), items.count()) == (50, 30)


@pytest.mark.parametrize("implicit", [False, True])
def test_vectors_of_few_and_of_many_ratings(implicit):
    rng = np.random.default_rng(5)
    sizes = np.array([1, 2, 3, 4, 5, 9, 40, 9000])
    starts = np.append(0, np.cumsum(sizes))
    vectors, rows, ratings = rng.random((50, 4)), rng.integers(0, 50, starts[-1]), rng.integers(1, 6, starts[-1]) * 1.0
    got = spread.Equations(4, 0.05, implicit, 0.5).fit(starts, vectors, rows, ratings)
    for n, found, first in zip(sizes, got, starts):
        v, r = vectors[rows[first:first + n]], ratings[first:first + n, None]
        weight = 0.5 * r if implicit else np.ones_like(r)
        matrix = (vectors.T @ vectors if implicit else 0) + v.T @ (weight * v) + 0.05 * n * np.eye(4)
        assert found == pytest.approx(np.linalg.solve(matrix, v.T @ (1 + weight if implicit else r))[:, 0], abs=1e-9)


def test_iterations_leave_no_shuffle_files(spark):
    rows = spark.createDataFrame(skewed(), "user_id long, item_id long, rating double")

    def shuffle_files() -> int:
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return sum("shuffle_" in str(blocks.apply(i)) for i in range(blocks.size()))

    def left(iterations: int) -> int:
        before = shuffle_files()
        spread.spread_als(rows, 3, iterations, part_rows=60)
        time.sleep(1)  # files are deleted in the background
        return shuffle_files() - before

    assert left(8) <= left(1) + 2
