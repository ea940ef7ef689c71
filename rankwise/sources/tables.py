"""Loading the typed tables a data folder holds.

A data folder keeps one Parquet dataset per table, named ``<table>.parquet``:

* ``ratings``          user_id, item_id, rating, rated_at, loaded_at
* ``rating_lines``     line (a raw tab-separated ratings export)
* ``user_vectors``     user_id, features (a stored factor model)
* ``item_vectors``     item_id, features
* ``external_scores``  user_id, item_id, prediction (an outside recommender)
* ``external_lists``   user_id, items array<struct<item_id, prediction>>
* ``qualifying_pairs`` user_id, item_id (pairs whose rating is requested)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def factors(vectors: DataFrame, id_col: str) -> DataFrame:
    """A factor table with a ``bigint`` id column and ``array<double>`` features."""
    return vectors.select(
        F.col(id_col).cast("bigint").alias(id_col),
        F.col("features").cast("array<double>").alias("features"),
    )


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return factors(read_table(spark, data_dir, "user_vectors"), "user_id")


def item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return factors(read_table(spark, data_dir, "item_vectors"), "item_id")
