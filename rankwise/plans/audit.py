"""Compare what recommenders put before users, without asking whether users liked it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.vectors import dot
from rankwise.operators.ranking import flatten_supplied_lists, rank_within_user
from rankwise.plans.recommend import directions


def best_supplied(lists: DataFrame, item_factors: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, item_id``: up to ``k`` distinct catalog items with the highest prediction on each supplied list."""
    entries = flatten_supplied_lists(lists).join(item_factors.select("item_id"), "item_id", "left_semi")
    best = entries.groupBy("user_id", "item_id").agg(F.max("prediction").alias("prediction"))
    return rank_within_user(best, (F.desc("prediction"), F.asc("item_id")), k).select("user_id", "item_id")


def _concentration(listed: DataFrame, n_catalog: int) -> DataFrame:
    """``source, coverage, gini, popularity`` from the number of lists, ``x``, that each listed item is on.

    Items on equally many lists are counted together, so few rows are left to be put in order.
    """
    groups = listed.groupBy("source", "x").agg(F.count(F.lit(1)).cast("double").alias("c"),
                                               F.sum(F.col("x") * F.col("users")).alias("seen"))
    lower = Window.partitionBy("source").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("source")
    groups = groups.select("*", (F.coalesce(F.sum("c").over(lower), F.lit(0.0)) + n_catalog - F.sum("c").over(every)).alias("fewer"),
                           F.coalesce(F.sum(F.col("c") * F.col("x")).over(lower), F.lit(0.0)).alias("fewer_lists"))
    entries = F.sum(F.col("c") * F.col("x"))
    return groups.groupBy("source").agg(
        (F.sum("c") / n_catalog).alias("coverage"),
        (F.sum(F.col("c") * (F.col("x") * F.col("fewer") - F.col("fewer_lists"))) / (n_catalog * entries)).alias("gini"),
        (F.sum("seen") / entries).alias("popularity"))


def _variety(lists: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``source, n_lists, variety``: the mean distance between two items of one list."""
    vectors = F.col("vectors")
    apart = F.flatten(F.transform(vectors, lambda a, i: F.transform(
        F.slice(vectors, i + 2, F.size(vectors)), lambda b: 1 - F.round(dot(a, b), 9))))
    each = (lists.join(directions(item_factors), "item_id", "left").groupBy("source", "user_id")
            .agg(F.collect_list("features").alias("vectors")).select("source", apart.alias("apart")))
    mean = F.when(F.size("apart") > 0, F.aggregate("apart", F.lit(0.0), lambda total, x: total + x) / F.size("apart"))
    return each.groupBy("source").agg(F.count(F.lit(1)).alias("n_lists"), F.avg(mean).alias("variety"))


def audit_recommendations(lists: dict[str, DataFrame], ratings: DataFrame, item_factors: DataFrame) -> DataFrame:
    """One row per named set of lists (user_id, item_id; short lists of distinct catalog items).

    * ``n_lists``: lists with an item
    * ``coverage``: share of the catalog on any list
    * ``gini``: how unevenly catalog items are listed, from 0 (all alike) towards 1
    * ``popularity``: mean number of users who rated a listed item
    * ``variety``: mean over lists of 1 - cosine between two of their items

    The catalog is every item of ``item_factors``.  Values that are undefined, for want of lists or items, are null.
    """
    spark = ratings.sparkSession
    rows = None
    for source, table in lists.items():
        table = table.select(F.lit(source).alias("source"), "user_id", "item_id")
        rows = table if rows is None else rows.unionByName(table)
    n_catalog = item_factors.select("item_id").distinct().count()
    users = ratings.select("user_id", "item_id").distinct().groupBy("item_id").agg(F.count(F.lit(1)).alias("users"))
    listed = (rows.groupBy("source", "item_id").agg(F.count(F.lit(1)).alias("x"))
              .join(users, "item_id", "left").fillna(0, ["users"]))
    sources = spark.createDataFrame([(source,) for source in lists], "source string")
    nothing = F.lit(0.0) if n_catalog else F.lit(None).cast("double")
    return (sources.join(_variety(rows, item_factors), "source", "left")
            .join(_concentration(listed, n_catalog), "source", "left")
            .select("source", F.coalesce("n_lists", F.lit(0)).cast("bigint").alias("n_lists"),
                    F.coalesce("coverage", nothing).alias("coverage"), "gini", "popularity", "variety"))
