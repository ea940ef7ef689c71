"""The three evaluation protocols, per user and as report rows.

| protocol  | candidates per user                   | relevant  | precision / | undefined NDCG user |
| --------- | ------------------------------------- | --------- | ----------- | ------------------- |
| held_out  | the user's scored test rows           | >= 4.0    | min(k, n)   | counts as 0         |
| catalog   | catalog items the user did not train  | >= 3.5    | k           | left out            |
| supplied  | the rows of an outside score table    | >= 3.5    | k           | counts as 0         |

Catalog ranking uses the blocked top-k of ``operators.topk``; its ideal DCG
needs no ranking of the catalog: the only non-zero gains are the user's test
items, positives rank first, unrated candidates (gain 0) next and negative
ratings last, after all ``n`` candidates' zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.operators.metrics import gain_lists, mean_report, sweep_batches, sweep_rows
from rankwise.operators.prepare import dedupe_ratings
from rankwise.operators.ranking import k_range, rank_within_user
from rankwise.operators.scoring import label_scores, usable_scores
from rankwise.operators.topk import recommend_top_k
from rankwise.session import ensure_checkpoint_dir

HELD_OUT = "held_out"
CATALOG = "catalog"
SUPPLIED = "supplied"

HELD_OUT_THRESHOLD = 4.0
CATALOG_THRESHOLD = 3.5
SUPPLIED_THRESHOLD = 3.5



# ---------------------------------------------------------------- held-out

def heldout_per_user(labelled: DataFrame, k_min: int = 1, k_max: int = 20,
                     threshold: float = HELD_OUT_THRESHOLD) -> DataFrame:
    """Per (user, k) values over each user's own scored test rows (repeats kept)."""
    lo, hi = k_range(k_min, k_max)
    lists = gain_lists(labelled, hi)
    return sweep_rows(lists, lo, hi, threshold, precision_over_k=False)


def heldout_report(labelled: DataFrame, k_min: int = 1, k_max: int = 20,
                   threshold: float = HELD_OUT_THRESHOLD) -> DataFrame:
    per_user = heldout_per_user(labelled, k_min, k_max, threshold)
    return mean_report(per_user, HELD_OUT, k_min, k_max, undefined_ndcg_counts_zero=True)


# ---------------------------------------------------------------- catalog

def catalog_users(train: DataFrame, test: DataFrame) -> DataFrame:
    """Users with at least one train and one test row."""
    return (train.select("user_id").distinct()
            .join(test.select("user_id").distinct(), "user_id", "left_semi"))


def _test_truth(users: DataFrame, test: DataFrame) -> DataFrame:
    """Each catalog user's test gains: one row per pair, latest then highest."""
    truth_cols = ["user_id", "item_id", "rating"] + (["rated_at"] if "rated_at" in test.columns else [])
    truth = dedupe_ratings(test.select(*truth_cols), "rated_at" if "rated_at" in test.columns else None)
    return truth.join(users, "user_id", "left_semi").select("user_id", "item_id", "rating")


def catalog_truth(users: DataFrame, catalog: DataFrame, train: DataFrame, test: DataFrame) -> DataFrame:
    """Each catalog user's test gains on their candidates."""
    return (_test_truth(users, test).join(catalog.select("item_id").distinct(), "item_id", "left_semi")
            .join(train.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
            .select("user_id", "item_id", "rating"))


def outside_truth(users: DataFrame, catalog: DataFrame, test: DataFrame) -> DataFrame:
    """Each catalog user's test gains on items that the catalog lacks."""
    return (_test_truth(users, test).join(catalog.select("item_id").distinct(), "item_id", "left_anti")
            .select("user_id", "item_id", "rating"))


def _sorted_desc(values: Column) -> Column:
    return F.reverse(F.sort_array(values))


def catalog_per_user(users: DataFrame, user_factors: DataFrame | None, catalog: DataFrame,
                     train: DataFrame, test: DataFrame, k_min: int = 1, k_max: int = 20,
                     threshold: float = CATALOG_THRESHOLD, recommendations: DataFrame | None = None,
                     outside: DataFrame | None = None) -> DataFrame:
    """Per (user, k) values when each user's unseen catalog is ranked by the model.

    ``users``: the catalog users; ``catalog``: (item_id, features), every row a
    candidate, unusable vectors scoring 0.0; ``train``: seen pairs; ``test``:
    truth rows.  ``recommendations`` may pass a precomputed top-``k_max``, for which no vectors are needed.  Rows of ``outside``
    (see ``outside_truth``) cannot be recommended but count in the ideal ranking.
    """
    lo, hi = k_range(k_min, k_max)
    # The user list feeds the ranking, the truth, the trained counts and the final join;
    # a reliable checkpoint derives it once (one id column, small next to the ratings).
    ensure_checkpoint_dir(users.sparkSession)
    users = users.select("user_id").distinct().checkpoint(eager=True)
    if recommendations is None:
        recommendations = recommend_top_k(users, user_factors, catalog, train, hi)
    truth = catalog_truth(users, catalog, train, test)

    pred = (recommendations.join(truth, ["user_id", "item_id"], "left")
            .select("user_id", "position", F.coalesce("rating", F.lit(0.0)).alias("gain")))
    pred_lists = pred.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "gain")))["gain"].alias("gains"))

    n_catalog = catalog.select("item_id").distinct().count()
    trained = (train.select("user_id", "item_id").distinct()
               .join(catalog.select("item_id").distinct(), "item_id", "left_semi")
               .join(users, "user_id", "left_semi")
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("_trained")))

    if outside is not None:
        extra = outside.groupBy("user_id").agg(F.count(F.lit(1)).alias("_extra"))
        truth = truth.unionByName(outside)
    # Only the best k_max positives and the k_max negatives nearest zero can reach the top k_max.
    pos = rank_within_user(truth.where(F.col("rating") > 0), (F.desc("rating"), F.asc("item_id")), hi, "_r")
    neg = rank_within_user(truth.where(F.col("rating") < 0), (F.desc("rating"), F.asc("item_id")), hi, "_r")
    counts = truth.groupBy("user_id").agg(F.count(F.when(F.col("rating") > 0, 1)).alias("_npos"),
                                          F.count(F.when(F.col("rating") < 0, 1)).alias("_nneg"))
    pos_lists = pos.groupBy("user_id").agg(_sorted_desc(F.collect_list("rating")).alias("_pos"))
    neg_lists = neg.groupBy("user_id").agg(_sorted_desc(F.collect_list("rating")).alias("_neg"))

    empty = F.array().cast("array<double>")
    lists = (users.join(pred_lists, "user_id", "left")
             .join(trained, "user_id", "left").join(counts, "user_id", "left")
             .join(pos_lists, "user_id", "left").join(neg_lists, "user_id", "left"))
    n = F.lit(n_catalog) - F.coalesce("_trained", F.lit(0))
    if outside is not None:
        lists = lists.join(extra, "user_id", "left")
        n = n + F.coalesce("_extra", F.lit(0))
    zeros = n - F.coalesce("_npos", F.lit(0)) - F.coalesce("_nneg", F.lit(0))
    ideal = F.slice(F.concat(F.coalesce("_pos", empty),
                             F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), F.least(zeros, F.lit(hi))).cast("int")),
                             F.coalesce("_neg", empty)), 1, hi)
    lists = lists.select("user_id", "gains", ideal.alias("ideal"))
    return sweep_batches(lists, lo, hi, threshold, precision_over_k=True)


def catalog_report(per_user: DataFrame, k_min: int = 1, k_max: int = 20) -> DataFrame:
    return mean_report(per_user, CATALOG, k_min, k_max, undefined_ndcg_counts_zero=False)


def whole_test_report(train: DataFrame, test: DataFrame, user_factors: DataFrame, catalog: DataFrame,
                      k_min: int = 1, k_max: int = 20) -> DataFrame:
    """``metric, k, value, outside_pairs``: the catalog report with test items outside the catalog in the ideal.

    A model that cannot recommend what users went on to rate thus loses NDCG; ``outside_pairs`` counts these pairs.
    """
    users = catalog_users(train, test)
    outside = outside_truth(users, catalog, test)
    per_user = catalog_per_user(users, user_factors, catalog, train, test, k_min, k_max, outside=outside)
    return catalog_report(per_user, k_min, k_max).select("metric", "k", "value", F.lit(outside.count()).alias("outside_pairs"))


# ---------------------------------------------------------------- supplied

def supplied_per_user(scores: DataFrame, truth: DataFrame, k_min: int = 1, k_max: int = 20,
                      threshold: float = SUPPLIED_THRESHOLD) -> DataFrame:
    """Per (user, k) values for an outside recommender's score rows against one-per-pair truth.

    ``scores`` is flat (user_id, item_id, prediction) or grouped (user_id,
    items array<struct<item_id, prediction>>).  Users are those with at least
    one usable score; seen items are not removed.
    """
    lo, hi = k_range(k_min, k_max)
    if "items" in scores.columns and "item_id" not in scores.columns:
        scores = supplied_lists_as_scores(scores)
    labelled = label_scores(usable_scores(scores).select("user_id", "item_id", "prediction"), truth)
    # Supplied ranking: prediction descending, item id ascending, then gain descending.
    lists = gain_lists(labelled, hi, "rating")
    return sweep_rows(lists, lo, hi, threshold, precision_over_k=True)


def supplied_report(scores: DataFrame, truth: DataFrame, k_min: int = 1, k_max: int = 20,
                    threshold: float = SUPPLIED_THRESHOLD) -> DataFrame:
    per_user = supplied_per_user(scores, truth, k_min, k_max, threshold)
    return mean_report(per_user, SUPPLIED, k_min, k_max, undefined_ndcg_counts_zero=True)


def supplied_lists_as_scores(grouped: DataFrame) -> DataFrame:
    """Grouped input (user_id, items array<struct<item_id, prediction>>) as flat score rows."""
    return (grouped.select("user_id", F.inline("items"))
            .select("user_id", "item_id", "prediction"))
