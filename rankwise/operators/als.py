"""Alternating-least-squares training and factor tables.

Training delegates to Spark ML's ``ALS`` (blocked, BLAS-backed normal
equations, checkpointed every ``checkpoint_interval`` iterations), or to
``spread_als`` where one user's ratings would overload a block or the
training must survive a stop.  Models are exposed as two factor tables ``(user_id | item_id, features
array<double>)`` so that scoring and evaluation accept trained and stored
models alike.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.operators.spread_als import catalog_fits, spread_als
from rankwise.session import default_parallelism, ensure_checkpoint_dir


# Spark ML sends each user's vector to every block with one of their ratings, in each iteration; from this many ratings on,
# that is more than the equations of a catalog that fits.
SPREAD_ROWS = 1_000_000
BLOCK_ROWS = 2_000_000


@dataclass(frozen=True)
class AlsParams:
    rank: int = 20
    iterations: int = 100
    reg: float = 0.01
    seed: int = 0
    implicit: bool = False
    alpha: float = 0.01
    blocks: int | None = None
    checkpoint_interval: int = 10
    save_every: int | None = None

    def check(self) -> "AlsParams":
        if int(self.rank) < 1:
            raise ValueError(f"rank must be at least 1, got {self.rank}")
        if int(self.iterations) < 1:
            raise ValueError(f"iterations must be at least 1, got {self.iterations}")
        if float(self.reg) < 0:
            raise ValueError(f"regularization must not be negative, got {self.reg}")
        if self.implicit and float(self.alpha) < 0:
            raise ValueError(f"alpha must not be negative, got {self.alpha}")
        if self.save_every is not None and int(self.save_every) < 1:
            raise ValueError(f"iterations between saves must be at least 1, got {self.save_every}")
        return self


def block_count(rows: int) -> int:
    """Blocks for a number of training rows: a power of two up to 64, from then on as many as keep them at 2 million rows.

    It depends on the data only, so that a model does not change with the cluster.
    """
    few = 2 ** max(1, round(log2(max(1, rows / 50_000))))
    return max(min(64, few), -(-rows // 2_000_000))


def _observations(train: DataFrame, implicit: bool) -> DataFrame:
    """user_id, item_id, rating as trained on: implicit strengths of a pair add up."""
    train = train.select("user_id", "item_id", F.col("rating").cast("double").alias("rating"))
    return train.groupBy("user_id", "item_id").agg(F.sum("rating").alias("rating")) if implicit else train


def train_factors(train: DataFrame, params: AlsParams, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(user_factors, item_factors) fitted to (user_id, item_id, rating) rows, by the trainer that suits them.

    ``spread_als`` takes over from ``SPREAD_ROWS`` ratings on, if a single user has more ratings than two blocks should hold, or if
    ``params.save_every`` asks for saves in ``folder``, from which a stopped training goes on.
    """
    params.check()
    rows = _observations(train, params.implicit)
    size = rows.groupBy("user_id").count().agg(F.sum("count").alias("rows"), F.max("count").alias("most")).first()
    blocks = int(params.blocks or block_count(size["rows"] or 0))
    part_rows = ceil((size["rows"] or 0) / blocks)
    saves = params.save_every and folder
    many = (size["rows"] or 0) >= SPREAD_ROWS
    if many:  # few large blocks, as many for each core
        cores = default_parallelism(train.sparkSession)
        part_rows = ceil(size["rows"] / (cores * ceil(size["rows"] / (cores * BLOCK_ROWS))))
    spread = many or (size["most"] or 0) > 2 * part_rows
    if saves or spread and catalog_fits(rows.select("item_id").distinct().count(), int(params.rank)):
        return spread_als(rows, int(params.rank), int(params.iterations), float(params.reg), int(params.seed), bool(params.implicit),
                          float(params.alpha), max(1, part_rows), folder if saves else None, int(params.save_every or 1))
    return factor_tables(fit_als(train, replace(params, blocks=blocks)))


def fit_als(train: DataFrame, params: AlsParams):
    """Fit ``pyspark.ml.recommendation.ALS`` on (user_id, item_id, rating) rows.

    Repeated pairs are all used: in explicit mode each is one observation, in
    implicit mode their strengths add up to one observation of preference 1.
    Regularization is scaled by each vector's number of ratings (ALS-WR).
    """
    from pyspark.ml.recommendation import ALS

    params.check()
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    train = _observations(train, params.implicit)
    b = int(params.blocks or block_count(train.count()))
    als = ALS(
        rank=int(params.rank), maxIter=int(params.iterations), regParam=float(params.reg),
        seed=int(params.seed), implicitPrefs=bool(params.implicit), alpha=float(params.alpha),
        userCol="user_id", itemCol="item_id", ratingCol="rating", nonnegative=False,
        numUserBlocks=b, numItemBlocks=b, checkpointInterval=int(params.checkpoint_interval),
        coldStartStrategy="drop",
    )
    return als.fit(train.select("user_id", "item_id", F.col("rating").cast("float").alias("rating")))


def train_explicit(train: DataFrame, rank: int = 20, iterations: int = 100, reg: float = 0.01,
                   seed: int = 0, blocks: int | None = None):
    return fit_als(train, AlsParams(rank, iterations, reg, seed, False, 0.01, blocks))


def train_implicit(train: DataFrame, rank: int = 20, iterations: int = 100, reg: float = 0.01,
                   seed: int = 0, alpha: float = 0.01, blocks: int | None = None):
    return fit_als(train, AlsParams(rank, iterations, reg, seed, True, alpha, blocks))


def factor_tables(model) -> tuple[DataFrame, DataFrame]:
    """(user_factors, item_factors) of a fitted model, features widened to double."""
    users = model.userFactors.select(F.col("id").cast("bigint").alias("user_id"),
                                     F.col("features").cast("array<double>").alias("features"))
    items = model.itemFactors.select(F.col("id").cast("bigint").alias("item_id"),
                                     F.col("features").cast("array<double>").alias("features"))
    return users, items


def factor_sides(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """side, id, features for both tables together."""
    return (user_factors.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
            .unionByName(item_factors.select(F.lit("item").alias("side"),
                                             F.col("item_id").alias("id"), "features")))


def validate_factor_tables(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """One row per unusable factor row: side, id, problem.

    The rank is the most common length among non-empty vectors of both tables
    (ties to the smaller).  Problems, first match wins: 'null', 'empty',
    'length' (not the rank), 'value' (a null, NaN or infinite element).
    """
    rows = factor_sides(user_factors, item_factors)
    lengths = (rows.where(F.size("features") > 0)
               .groupBy(F.size("features").alias("length")).count()
               .orderBy(F.desc("count"), F.asc("length")).first())
    rank = None if lengths is None else int(lengths["length"])
    bad_value = F.exists("features", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    wrong_length = F.lit(True) if rank is None else (F.size("features") != F.lit(rank))
    problem = (F.when(F.col("features").isNull(), "null")
               .when(F.size("features") == 0, "empty")
               .when(wrong_length, "length")
               .when(bad_value, "value"))
    return rows.select("side", "id", problem.alias("problem")).where(F.col("problem").isNotNull())
