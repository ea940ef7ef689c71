"""Preparing ratings: validation, profiling, implicit conversion, deduplication, splitting.

Ratings have at least ``user_id``, ``item_id`` and ``rating``; ``rated_at`` is
used where present.  A *valid* row has an item and a rating that is neither
NULL nor NaN; every other value, negatives and out-of-range stars included,
is kept as it is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.functions.hashing import md5_bucket

IMPLICIT_RATING = 5.0
SPLIT_BUCKETS = 10000


def is_valid() -> Column:
    """Row predicate of a usable rating: item present, rating present and not NaN."""
    return F.col("item_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan(F.col("rating"))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_valid())


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Every row with ``status`` ('ok' or 'bad') and ``reason`` ('item_id' or 'rating')."""
    reason = (F.when(F.col("item_id").isNull(), "item_id")
              .when(F.col("rating").isNull() | F.isnan(F.col("rating")), "rating"))
    return ratings.select("*", F.when(reason.isNull(), "ok").otherwise("bad").alias("status"),
                          reason.alias("reason"))


def dataset_stats(ratings: DataFrame) -> DataFrame:
    """One row: exact distinct users, distinct items and rows (repeats counted)."""
    return ratings.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def approx_dataset_stats(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The profile with HyperLogLog++ distinct counts (relative standard deviation ``rsd``)."""
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users"),
        F.approx_count_distinct("item_id", rsd).cast("double").alias("n_items"),
        F.count(F.lit(1)).cast("double").alias("n_ratings"),
    )


def to_implicit_ratings(ratings: DataFrame, value: float = IMPLICIT_RATING) -> DataFrame:
    """Rows with an item become interactions of strength ``value``, repeats kept."""
    return ratings.where(F.col("item_id").isNotNull()).select(
        "user_id", "item_id", F.lit(float(value)).alias("rating"))


def _latest_key(rated_at: Column, rating: Column) -> Column:
    # Struct order: a known time beats an unknown one, a later time an earlier one,
    # then the higher rating.
    return F.struct(rated_at.isNotNull().alias("known"), rated_at.alias("t"), rating.alias("r"))


def dedupe_ratings(ratings: DataFrame, order_by: str | None = "rated_at") -> DataFrame:
    """One row per (user_id, item_id): latest ``order_by`` (NULL oldest), then highest rating.

    ``max`` over a struct is a partial aggregate, so repeats collapse on the map
    side before the shuffle, which keeps a hot user or item cheap.
    """
    if order_by is None:
        best = F.max("rating")
        return ratings.groupBy("user_id", "item_id").agg(best.alias("rating"))
    best = F.max(_latest_key(F.col(order_by), F.col("rating")))
    return (ratings.groupBy("user_id", "item_id").agg(best.alias("_best"))
            .select("user_id", "item_id", F.col("_best.r").alias("rating"),
                    F.col("_best.t").alias(order_by)))


def merge_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``existing``: one row per pair, latest time then highest rating.

    On a full tie the incoming row wins; its values are the same.  Merging the
    same rows twice gives the same table.
    """
    cols = ["user_id", "item_id", "rating", "rated_at"]
    both = (existing.select(*cols, F.lit(0).alias("_src"))
            .unionByName(incoming.select(*cols, F.lit(1).alias("_src"))))
    key = F.struct(F.col("rated_at").isNotNull().alias("known"), F.col("rated_at").alias("t"),
                   F.col("rating").alias("r"), F.col("_src").alias("s"))
    return (both.groupBy("user_id", "item_id").agg(F.max(key).alias("_best"))
            .select("user_id", "item_id", F.col("_best.r").alias("rating"),
                    F.col("_best.t").alias("rated_at")))


def check_ratio(ratio: float) -> float:
    if not (0.0 <= float(ratio) <= 1.0):
        raise ValueError(f"training ratio must lie in [0, 1], got {ratio}")
    return float(ratio)


def split_threshold(ratio: float) -> int:
    """round(ratio * 10000), halves rounded up."""
    return int(math.floor(check_ratio(ratio) * SPLIT_BUCKETS + 0.5))


def hash_side(seed: int, ratio: float) -> Column:
    """'train' or 'test' from a seeded MD5 bucket of (seed, user_id, item_id)."""
    bucket = md5_bucket(seed, F.col("user_id"), F.col("item_id")) % SPLIT_BUCKETS
    return F.when(bucket < split_threshold(ratio), "train").otherwise("test")


def train_test_split(ratings: DataFrame, ratio: float = 0.8, seed: int = 0,
                     method: str = "hash") -> DataFrame:
    """The rows with a ``side`` column, 'train' or 'test'.

    ``hash`` (default) depends only on (seed, user, item): reproducible under any
    partitioning, and all repeats of a pair share a side.  ``random`` draws
    independently per row; it is reproducible only for the
    same input layout, so persist it before reuse.
    """
    if method == "hash":
        side = hash_side(seed, ratio)
    elif method == "random":
        side = F.when(F.rand(int(seed)) < check_ratio(ratio), "train").otherwise("test")
    else:
        raise ValueError(f"unknown split method {method!r}")
    return ratings.withColumn("side", side)


def sides(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test) of a split table, without the ``side`` column."""
    train = split.where(F.col("side") == "train").drop("side")
    test = split.where(F.col("side") == "test").drop("side")
    return train, test


def user_histories(train: DataFrame, test: DataFrame) -> DataFrame:
    """user_id, train, test: each side's (item_id, rating) structs, sorted, for users in both."""
    def history(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.sort_array(F.collect_list(F.struct("item_id", "rating"))).alias(name))

    return history(train, "train").join(history(test, "test"), "user_id", "inner")


def users_in_both(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct users with at least one train and one test row (the semi-join form of histories)."""
    return (train.select("user_id").distinct()
            .join(test.select("user_id").distinct(), "user_id", "left_semi"))
