"""Ids of any integer type, repeated interactions, strict ids, empty tables and fresh reports."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F
from rankwise.operators.als import AlsParams, block_count, factor_tables, fit_als
from rankwise.operators.scoring import predict_pairs
from rankwise.operators.topk import recommend_top_k, unseen_pairs


@pytest.mark.parametrize("kind", ["int", "bigint"])
def test_seen_items_stay_out_for_any_id_type(spark, kind):
    ids = lambda n, name: spark.range(1, n).select(F.col("id").cast(kind).alias(name))
    users, items = ids(30, "user_id"), ids(60, "item_id").withColumn("features", F.array(F.lit(1.0)))
    factors = users.withColumn("features", F.array(F.lit(1.0)))
    seen = users.join(items.select("item_id"), F.expr("item_id % 3 = user_id % 3"))
    top = recommend_top_k(users.select(F.col("user_id").cast("bigint")), factors, items, seen, 100, user_rows=7, item_rows=11)
    rest = unseen_pairs(users, items.select(F.col("item_id").cast("bigint")), seen, user_rows=7, item_rows=11)
    for pairs in (top, rest):
        assert pairs.count() == 29 * 59 - seen.count()
        assert pairs.where("item_id % 3 = user_id % 3").count() == 0


def test_repeated_interactions_stay_near_preference_one(spark):
    rows = [(u, i, 5.0) for u in range(1, 9) for i in range(1, 9) if (u + i) % 2 for _ in range(100 if u == i + 1 else 1)]
    users, items = factor_tables(fit_als(spark.createDataFrame(rows, "user_id long, item_id long, rating double"), AlsParams(4, 10, implicit=True)))
    predicted = predict_pairs(spark.createDataFrame([(2, 1), (3, 2), (1, 4)], "user_id long, item_id long"), users, items)
    assert all(0.8 < r.prediction < 1.2 for r in predicted.collect())


def test_blocks_follow_the_rows_without_a_limit():
    assert [block_count(n) for n in (0, 400_000, 10**7, 10**12)] == [2, 8, 64, 500_000]
