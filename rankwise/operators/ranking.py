"""Per-user ranking windows and the two shapes of supplied recommendations.

Rankings are ``row_number`` windows partitioned by user with a ``position <=
k`` filter, which Spark plans as a ``WindowGroupLimit``: each map task keeps
only its best k rows per user before the shuffle, so a user with millions of
rows sends at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def predicted_order() -> tuple[Column, ...]:
    """Highest prediction first, lower item id on ties, then higher rating."""
    return (F.desc("prediction"), F.asc("item_id"), F.desc("rating"))


def ideal_order() -> tuple[Column, ...]:
    """Highest true rating first; ties are free, broken by item id for stability."""
    return (F.desc("rating"), F.asc("item_id"), F.desc("prediction"))


def check_k(k: int) -> int:
    if int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    return int(k)


def k_range(k_min: int, k_max: int) -> tuple[int, int]:
    """Both bounds must be positive; reversed bounds are swapped."""
    lo, hi = check_k(k_min), check_k(k_max)
    return (lo, hi) if lo <= hi else (hi, lo)


def rank_within_user(df: DataFrame, order: tuple[Column, ...], k: int | None,
                     position: str = "position") -> DataFrame:
    """Number each user's rows 1, 2, ... in ``order``; keep positions up to ``k`` when given."""
    w = Window.partitionBy("user_id").orderBy(*order)
    ranked = df.withColumn(position, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(position) <= check_k(k))
    return ranked


def top_k_by_prediction(labelled: DataFrame, k: int) -> DataFrame:
    """Each user's k highest-predicted rows (all of them when fewer), with ``position``."""
    return rank_within_user(labelled, predicted_order(), k)


def ideal_top_k(labelled: DataFrame, k: int) -> DataFrame:
    """Each user's k highest-rated rows: the best possible ranking."""
    return rank_within_user(labelled, ideal_order(), k)


def flatten_supplied_lists(lists: DataFrame) -> DataFrame:
    """One row per usable list entry: user_id, item_id, prediction, list_position (1-based, as stored).

    Entries without an item or with a NULL/NaN prediction are dropped after
    their position is taken; NULL and empty lists give no rows.
    """
    entries = lists.select("user_id", F.posexplode("items").alias("_pos", "_entry"))
    p = F.col("_entry.prediction")
    return (entries.where(F.col("_entry.item_id").isNotNull() & p.isNotNull() & ~F.isnan(p))
            .select("user_id", F.col("_entry.item_id").alias("item_id"), p.alias("prediction"),
                    (F.col("_pos") + 1).cast("int").alias("list_position")))


def group_supplied_scores(scores: DataFrame) -> DataFrame:
    """One row per user: ``items`` ordered by prediction descending, then item id; repeats kept."""
    entry = F.struct(F.col("item_id").alias("item_id"), F.col("prediction").alias("prediction"))

    def before(a: Column, b: Column) -> Column:
        return (F.when(a.prediction > b.prediction, -1).when(a.prediction < b.prediction, 1)
                .when(a.item_id < b.item_id, -1).when(a.item_id > b.item_id, 1).otherwise(0))

    return (scores.groupBy("user_id")
            .agg(F.array_sort(F.collect_list(entry), before).alias("items")))
