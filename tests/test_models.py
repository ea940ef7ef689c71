"""Factor-model storage, ALS training and resumable experiments."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rankwise.operators import prepare as prep
from rankwise.operators.als import AlsParams, factor_tables, fit_als
from rankwise.sources.tables import read_table

FACTORS = "user_id bigint, features array<double>"
ITEMS = "item_id bigint, features array<double>"


def test_explicit_als_fits_training_data(spark, data_root):
    ratings = prep.valid_ratings(read_table(spark, os.path.join(data_root, "sf0.001"), "ratings"))
    train, _ = prep.sides(prep.train_test_split(ratings))
    users, items = factor_tables(fit_als(train, AlsParams(rank=20, iterations=15)))
    scored = (train.join(users.withColumnRenamed("features", "uf"), "user_id")
              .join(items.withColumnRenamed("features", "itf"), "item_id")
              .select("rating", F.aggregate(F.zip_with("uf", "itf", lambda a, b: a * b), F.lit(0.0),
                                            lambda acc, v: acc + v).alias("p")))
    stats = scored.agg(F.avg((F.col("rating") - F.col("p")) ** 2).alias("mse"),
                       F.var_pop("rating").alias("var")).first()
    assert stats["mse"] < stats["var"] / 4
    assert users.where(F.size("features") != 20).count() == 0


def test_model_transform_agrees_with_factor_tables(spark):
    from rankwise.operators.scoring import predict_pairs, predict_with_model

    rows = [(u, i, float(1 + (u * i) % 5)) for u in range(1, 25) for i in range(1, 15) if (u + i) % 3]
    train = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    model = fit_als(train, AlsParams(rank=3, iterations=5))
    pairs = spark.createDataFrame([(1, 2), (1, 2), (3, 4), (99, 1), (2, 99)], "user_id bigint, item_id bigint")
    users, items = factor_tables(model)
    via_model = {(r["user_id"], r["item_id"]): r["prediction"] for r in predict_with_model(model, pairs).collect()}
    via_tables = {(r["user_id"], r["item_id"]): r["prediction"] for r in predict_pairs(pairs, users, items).collect()}
    assert via_model.keys() == via_tables.keys() == {(1, 2), (3, 4)}
    for key, value in via_tables.items():
        assert via_model[key] == pytest.approx(value, rel=1e-5, abs=1e-5)
