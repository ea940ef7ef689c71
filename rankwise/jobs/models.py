"""Jobs that train, store and reload factor models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankwise.jobs import output_dir
from rankwise.jobs.prepare import hash_split
from rankwise.operators import prepare as prep
from rankwise.operators.als import AlsParams, factor_sides, train_factors
from rankwise.sources import models
from rankwise.sources.tables import item_factors, read_table, table_path, user_factors

EXPLICIT = AlsParams(rank=20, iterations=100, reg=0.01, seed=0)
IMPLICIT = AlsParams(rank=20, iterations=100, reg=0.01, seed=0, implicit=True, alpha=0.01)


def model_root(spark: SparkSession, data_dir: str) -> str:
    return f"{output_dir(spark, 'models', data_dir)}/{models.DEFAULT_ROOT}"


def save_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the given user and item vectors in a folder named from the dataset path."""
    return models.save_factor_model(user_factors(spark, data_dir), item_factors(spark, data_dir),
                                    table_path(data_dir, "ratings"), model_root(spark, data_dir))


def load_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the given vectors, then read the model folder back as (side, id, features)."""
    save_factor_model(spark, data_dir)
    folder = models.model_folder(table_path(data_dir, "ratings"), model_root(spark, data_dir))
    return models.load_factor_rows(spark, folder)


def _train_and_write(spark: SparkSession, train: DataFrame, params: AlsParams, out: str) -> DataFrame:
    users, items = train_factors(train, params)
    factor_sides(users, items).write.mode("overwrite").partitionBy("side").parquet(out)
    return spark.read.parquet(out).select("side", "id", "features")


def train_explicit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ALS (rank 20, 100 iterations, reg 0.01, seed 0) on the train side; factors written."""
    train, _ = prep.sides(hash_split(spark, data_dir))
    return _train_and_write(spark, train, EXPLICIT, output_dir(spark, "train_explicit_als", data_dir))


def train_implicit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit ALS (alpha 0.01) on the train side of the interactions; factors written."""
    rows = prep.to_implicit_ratings(read_table(spark, data_dir, "ratings"))
    train, _ = prep.sides(prep.train_test_split(rows, 0.8, 0, "hash"))
    return _train_and_write(spark, train, IMPLICIT, output_dir(spark, "train_implicit_als", data_dir))


LOAD_FACTOR_MODEL_SQL = """
select 'user' as side, user_id as id, features from user_vectors
union all select 'item', item_id, features from item_vectors
"""
