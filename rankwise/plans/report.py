"""The explicit and implicit evaluation reports for a given pair of factor tables.

Report rows: ``metric, protocol, k, value``.  Counts, MSE and MAE have NULL
protocol and k; ranking metrics have protocol ``held_out`` or ``catalog`` and
one row per k.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.operators.metrics import count_report, error_report
from rankwise.operators.neighbours import item_likenesses, recommend_by_neighbours
from rankwise.operators.prepare import dataset_stats
from rankwise.operators.ranking import k_range
from rankwise.operators.scoring import join_actual_predicted
from rankwise.plans.evaluation import catalog_per_user, catalog_report, catalog_users, heldout_report
from rankwise.session import stored


@dataclass(frozen=True)
class ReportSpec:
    k_min: int = 1
    k_max: int = 20
    explicit: bool = True

    def check(self) -> "ReportSpec":
        k_range(self.k_min, self.k_max)
        return self


def quality_report(train: DataFrame, test: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                   spec: ReportSpec = ReportSpec()) -> DataFrame:
    """(Explicit) MSE, MAE and held-out sweeps, then catalog sweeps.

    The catalog is every row of ``item_factors``; catalog users have train and test rows.
    """
    spec.check()
    lo, hi = k_range(spec.k_min, spec.k_max)
    users = catalog_users(train, test)
    report = catalog_report(catalog_per_user(users, user_factors, item_factors, train, test, lo, hi), lo, hi)
    if spec.explicit:
        labelled = join_actual_predicted(test, user_factors, item_factors)
        report = error_report(labelled).unionByName(heldout_report(labelled, lo, hi)).unionByName(report)
    return report.select("metric", "protocol", F.col("k").cast("int").alias("k"),
                         F.col("value").cast("double").alias("value"))


def baseline_report(train: DataFrame, test: DataFrame, spec: ReportSpec = ReportSpec()) -> DataFrame:
    """``quality_report`` of two models that score an item alike for every user, with a ``baseline`` column.

    'popular' scores by the item's number of training users, 'mean' by its mean training rating;
    only the latter predicts ratings and so has errors.
    """
    users = train.select("user_id").distinct().withColumn("features", F.array(F.lit(1.0)))
    scores = train.groupBy("item_id").agg(F.count_distinct("user_id").cast("double").alias("popular"),
                                          F.avg("rating").alias("mean"))
    popular, mean = (quality_report(train, test, users, scores.select("item_id", F.array(name).alias("features")), spec)
                     .select(F.lit(name).alias("baseline"), "*") for name in ("popular", "mean"))
    return popular.where(F.col("protocol").isNotNull()).unionByName(mean)


def neighbour_report(train: DataFrame, test: DataFrame, path: str, spec: ReportSpec = ReportSpec()) -> DataFrame:
    """Catalog sweeps of recommendations by item likeness; the likenesses of the training rows are written to ``path``."""
    lo, hi = k_range(spec.k_min, spec.k_max)
    users, catalog = catalog_users(train, test), train.select("item_id").distinct()
    best = recommend_by_neighbours(users, train, stored(item_likenesses(train), path), hi)
    return catalog_report(catalog_per_user(users, None, catalog, train, test, lo, hi, recommendations=best), lo, hi)


def evaluation_report(ratings: DataFrame, train: DataFrame, test: DataFrame, user_factors: DataFrame,
                      item_factors: DataFrame, spec: ReportSpec = ReportSpec()) -> DataFrame:
    """Counts over ``ratings``, then the ``quality_report``."""
    return count_report(dataset_stats(ratings)).unionByName(
        quality_report(train, test, user_factors, item_factors, spec))


def compare_reports(reported: DataFrame, recomputed: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``metric, protocol, k, reported, recomputed, agrees`` for every row of either report.

    Values agree when both are null or differ by at most ``tolerance`` of the larger one; a row that one
    side lacks never does.
    """
    key = ("metric", "protocol", "k")
    sides = reported.select(*key, F.lit(0).alias("side"), "value").unionByName(
        recomputed.select(*key, F.lit(1).alias("side"), "value"))
    a, b = F.col("reported"), F.col("recomputed")
    near = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))
    return (sides.groupBy(*key).agg(F.max(F.when(F.col("side") == 0, F.col("value"))).alias("reported"),
                                    F.max(F.when(F.col("side") == 1, F.col("value"))).alias("recomputed"),
                                    F.count_distinct("side").alias("sides"))
            .select(*key, "reported", "recomputed",
                    ((F.col("sides") == 2) & F.coalesce(near, a.isNull() & b.isNull())).alias("agrees")))
