"""Scoring pairs with factor tables, and pairing scores with true ratings.

A score is the dot product of a user's and an item's vectors.  It is
undefined when either row is missing or its vector is NULL or empty.  Joins
use the optimizer's strategy: a small side (a fixed catalog, say) is
broadcast by Spark's own size threshold, larger ones sort-merge; AQE splits
skewed keys such as a hot item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.functions.vectors import dot, usable


def _usable(factors: DataFrame, id_col: str, alias: str) -> DataFrame:
    return factors.where(usable("features")).select(id_col, F.col("features").alias(alias))


def score_with_factors(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                       default: float | None = None) -> DataFrame:
    """Every input row with ``prediction``: the dot product, or ``default`` (NULL) when undefined.

    Row count is preserved (factor ids are unique).  Non-empty vectors of
    different lengths fail the job.
    """
    u = _usable(user_factors, "user_id", "_uf")
    i = _usable(item_factors, "item_id", "_if")
    joined = pairs.join(u, "user_id", "left").join(i, "item_id", "left")
    scored = F.when(F.col("_uf").isNotNull() & F.col("_if").isNotNull(), dot("_uf", "_if"))
    if default is not None:
        scored = F.coalesce(scored, F.lit(float(default)))
    cols = [c for c in pairs.columns]
    return joined.select(*cols, scored.alias("prediction"))


def predict_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """One row per distinct requested pair that both factor tables can score."""
    u = _usable(user_factors, "user_id", "_uf")
    i = _usable(item_factors, "item_id", "_if")
    return (pairs.select("user_id", "item_id").distinct()
            .join(u, "user_id").join(i, "item_id")
            .select("user_id", "item_id", dot("_uf", "_if").alias("prediction")))


def join_actual_predicted(test: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Each scorable test row with its rating and prediction; a pair repeated m times gives m rows."""
    u = _usable(user_factors, "user_id", "_uf")
    i = _usable(item_factors, "item_id", "_if")
    return (test.select("user_id", "item_id", "rating")
            .join(u, "user_id").join(i, "item_id")
            .select("user_id", "item_id", "rating", dot("_uf", "_if").alias("prediction")))


def usable_scores(scores: DataFrame) -> DataFrame:
    """Score rows whose prediction is neither NULL nor NaN (repeats kept)."""
    p = F.col("prediction")
    return scores.where(p.isNotNull() & ~F.isnan(p))


def label_scores(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Each score row with ``rating`` from one-per-pair ``truth``, 0.0 where the user never rated it."""
    t = truth.select("user_id", "item_id", F.col("rating").alias("_truth"))
    return (scores.join(t, ["user_id", "item_id"], "left")
            .select("user_id", "item_id", F.coalesce("_truth", F.lit(0.0)).alias("rating"),
                    "prediction"))


def predict_with_model(model, pairs: DataFrame) -> DataFrame:
    """Score distinct pairs with a fitted ``ALSModel`` via Spark ML; pairs it cannot score are dropped.

    The same values as ``predict_pairs`` on ``factor_tables(model)``, up to the
    model's single-precision arithmetic.
    """
    distinct = pairs.select("user_id", "item_id").distinct()
    scored = model.copy().setColdStartStrategy("drop").transform(distinct)
    return scored.select("user_id", "item_id", F.col("prediction").cast("double").alias("prediction"))
