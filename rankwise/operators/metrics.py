"""Error and ranking metrics, per user and averaged, for a whole range of k at once.

For one user, let g1, g2, ... be the gains of the candidates in ranked order.

* DCG@k = sum of g_i / log2(i + 1) for i = 1 .. min(k, n); the gain is the raw rating.
* The ideal DCG@k ranks the same candidates by gain, best first.
* NDCG@k = DCG@k / ideal DCG@k, undefined (NULL) when the ideal is 0.
* Precision@k counts gains at or above a threshold among the first min(k, n).

Each user's ranking is computed once at the largest k as a bounded array of
gains; its running sums hold the values of every smaller k.
The three protocols differ in the threshold, the precision denominator and
how undefined users enter the mean (see ``plans.evaluation``).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.operators.ranking import ideal_order, k_range, predicted_order, rank_within_user

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

REPORT_COLUMNS = ["metric", "protocol", "k", "value"]
REPORT_SCHEMA = "metric string, protocol string, k int, value double"


def _gains(positioned: Column) -> Column:
    """Gains of a sorted array of (position, gain) structs."""
    return F.sort_array(positioned)["gain"]


def gain_lists(df: DataFrame, k_max: int, gain: str = "rating",
               pred_order: tuple[Column, ...] | None = None,
               best_order: tuple[Column, ...] | None = None) -> DataFrame:
    """user_id, gains, ideal: each user's first ``k_max`` gains in predicted and in ideal order.

    The rows are computed and shuffled once, by user and item, and both rankings read them.  A heavy
    user's rows thus lie in many tasks, each of which passes on at most ``k_max`` of them.
    """
    df = df.repartition("user_id", "item_id")
    pred_order = pred_order or predicted_order()
    best_order = best_order or ideal_order()
    pred = (rank_within_user(df, pred_order, k_max, "_pos")
            .select("user_id", F.lit(0).alias("_kind"), "_pos", F.col(gain).alias("_gain")))
    ideal = (rank_within_user(df, best_order, k_max, "_pos")
             .select("user_id", F.lit(1).alias("_kind"), "_pos", F.col(gain).alias("_gain")))
    entry = F.struct(F.col("_pos").alias("position"), F.col("_gain").alias("gain"))
    return (pred.unionByName(ideal).groupBy("user_id")
            .agg(F.collect_list(F.when(F.col("_kind") == 0, entry)).alias("_p"),
                 F.collect_list(F.when(F.col("_kind") == 1, entry)).alias("_i"))
            .select("user_id", _gains(F.col("_p")).alias("gains"), _gains(F.col("_i")).alias("ideal")))


def _running_sums(values: Column, zero: Column) -> Column:
    """``zero``, then the sum of the first 1, 2, ... values."""
    return F.aggregate(values, F.array(zero),
                       lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + v)))


def _discounted(gains: Column) -> Column:
    return F.transform(gains, lambda g, i: g / F.log2(i + 2))


def sweep_rows(lists: DataFrame, k_min: int, k_max: int, threshold: float,
               precision_over_k: bool) -> DataFrame:
    """user_id, k, dcg, ideal_dcg, hits, shown, ndcg, precision for every k in the range.

    ``lists`` has ``gains`` and ``ideal`` arrays (NULL counts as empty).
    Precision divides by k when ``precision_over_k``, else by min(k, n).
    """
    lo, hi = k_range(k_min, k_max)
    gains = F.coalesce(F.col("gains"), F.array().cast("array<double>"))
    ideal = F.coalesce(F.col("ideal"), F.array().cast("array<double>"))
    hits = F.transform(gains, lambda g: F.when(g >= F.lit(float(threshold)), 1).otherwise(0))
    sums = lists.select("user_id", _running_sums(_discounted(gains), F.lit(0.0)).alias("_dcg"),
                        _running_sums(_discounted(ideal), F.lit(0.0)).alias("_ideal"),
                        _running_sums(hits, F.lit(0)).alias("_hits"))
    rows = sums.select("*", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("k"))

    def at_k(name: str) -> Column:
        return F.element_at(name, F.least(F.col("k") + 1, F.size(name)))

    out = rows.select("user_id", F.col("k").cast("int").alias("k"), at_k("_dcg").alias("dcg"),
                      at_k("_ideal").alias("ideal_dcg"), at_k("_hits").alias("hits"),
                      F.least(F.col("k"), F.size("_hits") - 1).alias("shown"))
    denominator = F.col("k") if precision_over_k else F.col("shown")
    return out.select(
        "*",
        F.when(F.col("ideal_dcg") != 0, F.col("dcg") / F.col("ideal_dcg")).alias("ndcg"),
        F.when(denominator > 0, F.col("hits") / denominator).otherwise(F.lit(0.0)).alias("precision"),
    )


def _padded(lists: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lists as rows of ``width`` numbers: the numbers (0.0 where there is none), which entries exist and which are NULL."""
    sizes, flat = lists.value_lengths().to_numpy(), lists.flatten()
    own = np.arange(width) < sizes[:, None]
    kept = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < width
    values, null = np.zeros(own.shape), np.zeros(own.shape, bool)
    values[own] = flat.fill_null(0.0).to_numpy()[kept]
    null[own] = flat.is_null().to_numpy(zero_copy_only=False)[kept]
    return values, own, null


def _batch_sweep(k_min: int, k_max: int, threshold: float, precision_over_k: bool):
    """The values of every k for a batch of users at a time, from running sums along each user's gains."""
    ks = np.arange(k_min, k_max + 1)
    discount = np.log2(np.arange(k_max) + 2)

    def sums(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values, axis=1)[:, k_min - 1:]

    def discounted(gains: np.ndarray, null: np.ndarray) -> np.ndarray:
        return np.where(sums(null) > 0, 0.0, sums(gains / discount) + 0.0)  # 0.0 from a NULL gain on

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gains, own, null = _padded(batch.column("gains"), k_max)
            best, _, best_null = _padded(batch.column("ideal"), k_max)
            dcg, ideal = discounted(gains, null), discounted(best, best_null)
            # NaN counts as larger than any number, as in Spark.
            hits, shown = sums(own & ~null & ~(gains < threshold)), sums(own)
            count = np.broadcast_to(ks, hits.shape) if precision_over_k else shown
            with np.errstate(divide="ignore", invalid="ignore"):
                ndcg = dcg / ideal
            yield pa.RecordBatch.from_arrays([
                batch.column("user_id").take(pa.array(np.repeat(np.arange(len(batch)), len(ks)))),
                pa.array(np.tile(ks, len(batch)), pa.int32()),
                pa.array(dcg.ravel()), pa.array(ideal.ravel()),
                pa.array(hits.ravel(), pa.int32()), pa.array(shown.ravel(), pa.int32()),
                pa.array(ndcg.ravel(), mask=(ideal == 0).ravel(), from_pandas=False),
                pa.array((hits / np.maximum(count, 1)).ravel())],
                ["user_id", "k", "dcg", "ideal_dcg", "hits", "shown", "ndcg", "precision"])
    return rows


def sweep_batches(lists: DataFrame, k_min: int, k_max: int, threshold: float,
                  precision_over_k: bool) -> DataFrame:
    """The rows of ``sweep_rows``, worked out in Python for a batch of users at a time.

    This takes a fraction of the time, and suits rankings that are made in Python anyway; the others stay within Spark's own expressions.
    """
    lo, hi = k_range(k_min, k_max)
    gains, ideal = (F.coalesce(F.col(c).cast("array<double>"), F.array().cast("array<double>")).alias(c) for c in ("gains", "ideal"))
    user_id = lists.schema["user_id"].dataType.simpleString()
    return lists.select("user_id", gains, ideal).mapInArrow(
        _batch_sweep(lo, hi, float(threshold), precision_over_k),
        f"user_id {user_id}, k int, dcg double, ideal_dcg double, hits int, shown int, ndcg double, precision double")


def k_frame(spark: SparkSession, k_min: int, k_max: int) -> DataFrame:
    lo, hi = k_range(k_min, k_max)
    return spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("k"))


def mean_report(per_user: DataFrame, protocol: str, k_min: int, k_max: int,
                undefined_ndcg_counts_zero: bool) -> DataFrame:
    """Report rows (ndcg and precision per k) from per-user values; NULL where no user exists."""
    ndcg = F.coalesce(F.col("ndcg"), F.lit(0.0)) if undefined_ndcg_counts_zero else F.col("ndcg")
    means = per_user.groupBy("k").agg(F.avg(ndcg).alias("ndcg"), F.avg("precision").alias("precision"))
    ks = k_frame(per_user.sparkSession, k_min, k_max)
    joined = ks.join(means, "k", "left")
    return (joined.select(
        F.explode(F.array(
            F.struct(F.lit("ndcg").alias("metric"), F.col("ndcg").alias("value")),
            F.struct(F.lit("precision").alias("metric"), F.col("precision").alias("value")),
        )).alias("_m"), "k")
        .select(F.col("_m.metric").alias("metric"), F.lit(protocol).alias("protocol"),
                F.col("k"), F.col("_m.value").cast("double").alias("value")))


def error_report(labelled: DataFrame) -> DataFrame:
    """Two rows, mse and mae, over (rating, prediction) rows; NULL values when there are none."""
    err = F.col("rating") - F.col("prediction")
    agg = labelled.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("mse").alias("metric"), F.col("mse").alias("value")),
        F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
    )).alias("_m")).select(F.col("_m.metric").alias("metric"), F.lit(None).cast("string").alias("protocol"),
                           F.lit(None).cast("int").alias("k"), F.col("_m.value").alias("value"))


def mse(labelled: DataFrame) -> DataFrame:
    return error_report(labelled).where(F.col("metric") == "mse")


def mae(labelled: DataFrame) -> DataFrame:
    return error_report(labelled).where(F.col("metric") == "mae")


def count_report(stats: DataFrame) -> DataFrame:
    """The three profile counts as report rows."""
    return stats.select(F.explode(F.array(
        F.struct(F.lit("n_users").alias("metric"), F.col("n_users").cast("double").alias("value")),
        F.struct(F.lit("n_items").alias("metric"), F.col("n_items").cast("double").alias("value")),
        F.struct(F.lit("n_ratings").alias("metric"), F.col("n_ratings").cast("double").alias("value")),
    )).alias("_m")).select(F.col("_m.metric").alias("metric"), F.lit(None).cast("string").alias("protocol"),
                           F.lit(None).cast("int").alias("k"), F.col("_m.value").alias("value"))
