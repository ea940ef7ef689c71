"""Properties of preparation and metrics on the project's tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rankwise.operators import prepare as prep
from rankwise.operators.metrics import error_report
from rankwise.operators.scoring import join_actual_predicted
from rankwise.plans.evaluation import heldout_per_user
from rankwise.sources.tables import item_factors, read_table, user_factors


def _dir(root, sf="sf0.001"):
    return os.path.join(root, sf)


def test_split_is_disjoint_complete_and_pair_consistent(spark, data_root):
    valid = prep.valid_ratings(read_table(spark, _dir(data_root), "ratings"))
    split = prep.train_test_split(valid)
    assert split.count() == valid.count()
    sides_per_pair = split.groupBy("user_id", "item_id").agg(F.countDistinct("side").alias("n"))
    assert sides_per_pair.where("n > 1").count() == 0
    share = split.where("side = 'train'").count() / split.count()
    assert 0.75 < share < 0.85
    # Independent of partitioning.
    again = prep.train_test_split(valid.repartition(7))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, split.collect()))


def test_random_split_share(spark, data_root):
    valid = prep.valid_ratings(read_table(spark, _dir(data_root), "ratings"))
    n = valid.count()
    train = prep.train_test_split(valid, 0.8, 0, "random").where("side = 'train'").count()
    assert abs(train / n - 0.8) <= 3 / n ** 0.5


def test_merge_twice_changes_nothing(spark):
    existing = spark.createDataFrame([(1, 10, 3.0, None), (1, 20, 4.0, "2020-01-01")],
                                     "user_id bigint, item_id bigint, rating double, rated_at string")
    incoming = spark.createDataFrame([(1, 20, 2.0, "2021-01-01"), (2, 30, 1.0, None)],
                                     "user_id bigint, item_id bigint, rating double, rated_at string")
    cast = "user_id", "item_id", "rating", "cast(rated_at as timestamp) as rated_at"
    e, i = existing.selectExpr(*cast), incoming.selectExpr(*cast)
    once = prep.merge_ratings(e, i)
    twice = prep.merge_ratings(once, i)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {(r["user_id"], r["item_id"]): r["rating"] for r in once.collect()} == {
        (1, 10): 3.0, (1, 20): 2.0, (2, 30): 1.0}


def test_error_and_ndcg_laws(spark, data_root):
    d = _dir(data_root, "sf0.01")
    valid = prep.valid_ratings(read_table(spark, d, "ratings"))
    _, test = prep.sides(prep.train_test_split(valid))
    labelled = join_actual_predicted(test.where("rating >= 0"), user_factors(spark, d), item_factors(spark, d))
    errors = {r["metric"]: r["value"] for r in error_report(labelled).collect()}
    assert errors["mae"] ** 2 <= errors["mse"] + 1e-12
    per_user = heldout_per_user(labelled, 1, 20)
    bounds = per_user.agg(F.min("ndcg"), F.max("ndcg")).first()
    assert bounds[0] >= 0.0 and bounds[1] <= 1.0 + 1e-12
    perfect = heldout_per_user(labelled.withColumn("prediction", F.col("rating")), 1, 20)
    assert perfect.where("ndcg is not null and abs(ndcg - 1) > 1e-9").count() == 0


def test_approx_stats_within_five_percent(spark, data_root):
    valid = prep.valid_ratings(read_table(spark, _dir(data_root, "sf0.01"), "ratings"))
    exact = prep.dataset_stats(valid).first()
    approx = prep.approx_dataset_stats(valid).first()
    assert approx["n_ratings"] == exact["n_ratings"]
    for c in ("n_users", "n_items"):
        assert abs(approx[c] - exact[c]) / exact[c] <= 0.05
