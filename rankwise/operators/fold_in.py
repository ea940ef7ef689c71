"""Vectors for users that a trained model does not know, fitted to their own ratings.

With the item vectors fixed, a user's best vector solves a small linear system.  Its sums
over the user's ratings are aggregated before any shuffle, so an account may have any number of
ratings, and no other user's ratings take part.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.functions.vectors import dot, usable

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

STORED, FITTED, NONE = "stored", "fitted", "none"


def equations(sums: pa.Array, rank: int, reg: float) -> tuple[np.ndarray, np.ndarray]:
    """Left and right sides of the systems that ``rating_sums`` added up, one per row."""
    upper = np.triu_indices(rank)
    rows = sums.flatten().to_numpy(zero_copy_only=False).reshape(len(sums), -1)
    left = np.zeros((len(rows), rank, rank))
    left[:, upper[0], upper[1]] = left[:, upper[1], upper[0]] = rows[:, :len(upper[0])]
    left[:, range(rank), range(rank)] += reg * rows[:, -1:]
    return left, rows[:, len(upper[0]):-1]


def _solver(rank: int, reg: float):
    """Column function: the vector that solves each row's sums."""
    def solve(sums: pa.Array) -> pa.Array:
        left, right = equations(sums, rank, reg)
        found = np.linalg.solve(left, right[:, :, None])
        return pa.ListArray.from_arrays(np.arange(len(left) + 1, dtype=np.int32) * rank, found.ravel())
    return F.arrow_udf(solve, "array<double>")


def usable_items(item_factors: DataFrame) -> tuple[DataFrame, int | None]:
    """Items with a vector and the length of all vectors (None without items); different lengths fail."""
    items = item_factors.where(usable("features")).select("item_id", "features")
    low, high = items.agg(F.min(F.size("features")), F.max(F.size("features"))).first()
    if low != high:
        raise ValueError(f"item vectors differ in length: {low} and {high}")
    return items, low


def finite_ratings(ratings: DataFrame, *more: Column) -> DataFrame:
    """``user_id, item_id, rating`` and ``more`` of the rows whose rating is a finite number."""
    rating = F.col("rating").cast("double")
    return ratings.where(rating.isNotNull() & ~F.isnan(rating) & (F.abs(rating) < float("inf"))).select(
        "user_id", "item_id", rating.alias("rating"), *more)


def rating_sums(rated: DataFrame, rank: int) -> DataFrame:
    """``user_id, sums``: upper triangle, right side and number of ratings of each user's linear system.

    ``rated`` has one row per user and item, or several: ``features``, the number of ratings ``n`` and their sum ``rating``.
    """
    v = F.transform("features", lambda x: F.coalesce(x.cast("double"), F.lit(0.0)))
    upper = F.flatten(F.transform(v, lambda x, i: F.transform(F.slice(v, i + 1, rank), lambda y: F.col("n") * x * y)))
    right = F.transform(v, lambda x: F.col("rating") * x)
    parts = rated.select("user_id", array_to_vector(F.concat(upper, right, F.array(F.col("n").cast("double")))).alias("parts"))
    return parts.groupBy("user_id").agg(vector_to_array(Summarizer.sum(F.col("parts"))).alias("sums"))


def fit_users(ratings: DataFrame, item_factors: DataFrame, reg: float = 0.01) -> DataFrame:
    """``user_id, features`` minimizing the squared error of each user's ratings plus ``reg * n * |features|^2``.

    ``n`` is the user's number of ratings that count, repeats included: those that are finite and whose
    item has a vector.  Users without one are left out.  Item vectors must have one length.
    """
    if not reg > 0:
        raise ValueError(f"regularization must be above 0, got {reg}")
    items, rank = usable_items(item_factors)
    rated = finite_ratings(ratings).join(items, "item_id")
    if rank is None:
        return rated.select("user_id", "features")
    return rating_sums(rated.withColumn("n", F.lit(1)), rank).select("user_id", _solver(rank, reg)("sums").alias("features"))


def predict_with_new_users(pairs: DataFrame, ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                           reg: float = 0.01) -> DataFrame:
    """``user_id, item_id, origin, prediction`` of each distinct pair, also for users without a stored vector.

    ``origin`` says where the user's vector is from: 'stored', 'fitted' to their ratings, or 'none'.
    The prediction is null when the user or the item has no vector.
    """
    pairs = pairs.select("user_id", "item_id").distinct()
    known = user_factors.where(usable("features")).select("user_id", "features")
    new = pairs.select("user_id").distinct().join(known, "user_id", "left_anti")
    fitted = fit_users(ratings.join(new, "user_id", "left_semi"), item_factors, reg)
    users = known.select("user_id", F.col("features").alias("_uf"), F.lit(STORED).alias("origin")).unionByName(
        fitted.select("user_id", F.col("features").alias("_uf"), F.lit(FITTED).alias("origin")))
    items = item_factors.where(usable("features")).select("item_id", F.col("features").alias("_if"))
    return pairs.join(users, "user_id", "left").join(items, "item_id", "left").select(
        "user_id", "item_id", F.coalesce("origin", F.lit(NONE)).alias("origin"),
        F.when(F.col("_uf").isNotNull() & F.col("_if").isNotNull(), dot("_uf", "_if")).alias("prediction"))
