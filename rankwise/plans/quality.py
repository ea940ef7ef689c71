"""Model-quality checks: does ALS recover structure that is known to be there?

Both checks take ratings whose structure the caller planted and report how
well a freshly trained model finds it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.operators.als import AlsParams, train_factors
from rankwise.operators.prepare import sides, train_test_split
from rankwise.operators.scoring import join_actual_predicted
from rankwise.plans.evaluation import catalog_per_user, catalog_report, catalog_users


def explicit_recovery(rated: DataFrame, params: AlsParams = AlsParams(rank=4, iterations=10)) -> DataFrame:
    """One row: n_train, n_test, rating_variance, test_mse for explicit ALS on planted ratings.

    ``rated`` holds (user_id, item_id, rating).  test_mse is over test pairs
    whose user and item the model knows; with no pairs it and the variance are NULL.
    """
    split = train_test_split(rated.select("user_id", "item_id", "rating"), 0.8, params.seed, "hash")
    train, test = sides(split)
    counts = split.agg(F.count(F.when(F.col("side") == "train", 1)).alias("n_train"),
                       F.count(F.when(F.col("side") == "test", 1)).alias("n_test"),
                       F.var_pop("rating").alias("rating_variance")).first()
    test_mse = None
    if counts["n_train"]:
        users, items = train_factors(train, params)
        labelled = join_actual_predicted(test, users, items)
        err = F.col("rating") - F.col("prediction")
        test_mse = labelled.agg(F.avg(err * err)).first()[0]
    spark = rated.sparkSession
    return spark.createDataFrame(
        [(int(counts["n_train"]), int(counts["n_test"]), counts["rating_variance"], test_mse)],
        "n_train bigint, n_test bigint, rating_variance double, test_mse double")


def implicit_recovery(interactions: DataFrame,
                      params: AlsParams = AlsParams(rank=5, iterations=10, implicit=True)) -> DataFrame:
    """One row: n_train, n_test, catalog ndcg_10 and precision_1 of implicit ALS on planted interactions.

    The catalog is the model's items; catalog users have train and test rows.
    """
    split = train_test_split(interactions.select("user_id", "item_id", "rating"), 0.8, params.seed, "hash")
    train, test = sides(split)
    counts = split.agg(F.count(F.when(F.col("side") == "train", 1)).alias("n_train"),
                       F.count(F.when(F.col("side") == "test", 1)).alias("n_test")).first()
    users, items = train_factors(train, params)
    per_user = catalog_per_user(catalog_users(train, test), users, items, train, test, 1, 10)
    report = {(r["metric"], r["k"]): r["value"] for r in catalog_report(per_user, 1, 10).collect()}
    spark = interactions.sparkSession
    return spark.createDataFrame(
        [(int(counts["n_train"]), int(counts["n_test"]), report.get(("ndcg", 10)),
          report.get(("precision", 1)))],
        "n_train bigint, n_test bigint, ndcg_10 double, precision_1 double")
