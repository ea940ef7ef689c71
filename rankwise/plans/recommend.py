"""Recommendation jobs: top-k unseen items for many users, and pair predictions.

All of them rank with the blocked top-k of ``operators.topk``; none builds
the users x items pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.functions.vectors import dot, usable
from rankwise.operators.als import AlsParams
from rankwise.operators.als import train_factors as _train_factors
from rankwise.operators.scoring import score_with_factors
from rankwise.operators.topk import recommend_top_k

REC_COLUMNS = ["user_id", "item_id", "prediction", "position"]


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Every (user, item) a user has any rating row for, whatever its value."""
    return ratings.where(F.col("item_id").isNotNull()).select("user_id", "item_id")


def recommend_for_users(users: DataFrame, ratings: DataFrame, user_factors: DataFrame,
                        item_factors: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` usable items each listed user has not rated; users need a usable vector."""
    u = user_factors.where(usable("features"))
    wanted = users.select("user_id").distinct().join(u.select("user_id"), "user_id", "left_semi")
    items = item_factors.where(usable("features"))
    seen = rated_pairs(ratings).join(wanted, "user_id", "left_semi")
    recs = recommend_top_k(wanted, u, items, seen, k)
    return recs.select(*REC_COLUMNS)


def batch_recommendations(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                          k: int = 10) -> DataFrame:
    """Top ``k`` unrated items for every user with a usable vector."""
    users = user_factors.where(usable("features"))
    items = item_factors.where(usable("features"))
    return recommend_top_k(users, users, items, rated_pairs(ratings), k).select(*REC_COLUMNS)


def directions(item_factors: DataFrame) -> DataFrame:
    """Items whose vector has a direction, with that vector at length 1."""
    def scaled(length: Column) -> Column:
        return F.transform("features", lambda x: x / length)

    # Dividing by the largest element first keeps the squares within range.
    usable_values = F.forall("features", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    items = item_factors.where(usable("features") & usable_values).select(
        "item_id", "features", F.array_max(F.transform("features", F.abs)).alias("largest")).where("largest > 0")
    items = items.select("item_id", scaled(F.col("largest")).alias("features"))
    return items.select("item_id", scaled(F.sqrt(dot("features", "features"))).alias("features"))


def similar_items(item_factors: DataFrame, k: int = 10) -> DataFrame:
    """Each item's ``k`` nearest others by cosine: item_id, position, similar_id, similarity.

    Similarities are rounded to 9 decimals, so that equal angles tie; ties go to the lower id.  Items whose
    vector is null, empty, all zero or not finite take no part.  Vectors of different lengths fail.
    """
    items = directions(item_factors)
    queries = items.withColumnRenamed("item_id", "user_id")
    itself = items.select(F.col("item_id").alias("user_id"), "item_id")
    return recommend_top_k(queries, queries, items, itself, k, decimals=9).select(
        F.col("user_id").alias("item_id"), F.col("position").cast("int").alias("position"),
        F.col("item_id").alias("similar_id"), F.col("prediction").alias("similarity"))


def train_factors(interactions: DataFrame, params: AlsParams) -> tuple[DataFrame, DataFrame]:
    """Fit ALS on all interactions and return its (user_factors, item_factors)."""
    return _train_factors(interactions.select("user_id", "item_id", "rating"), params)


def recommend_with_model(interactions: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                         k: int = 10) -> DataFrame:
    """Top ``k`` of the model's items for every user with an interaction, seen items excluded."""
    users = interactions.select("user_id").distinct()
    recs = recommend_top_k(users, user_factors, item_factors, interactions.select("user_id", "item_id"), k)
    return recs.select(*REC_COLUMNS)


def predict_requested(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """One prediction per requested row (repeats kept), NULL when the model lacks the user or item."""
    return score_with_factors(pairs.select("user_id", "item_id"), user_factors, item_factors)
