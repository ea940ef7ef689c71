"""A table of the latest ratings that takes in new files without being rewritten as a whole.

The table is split by ranges of user ids into parts of some million rows, one Parquet folder each.  A merge reads only
the parts whose users the new rows name, and rewrites only those that change.

``<path>/ratings`` holds the parts, ``<path>/layout`` the ranges, and ``<path>/pending`` the parts that a merge is about to
put in place: if it is stopped while doing so, the next merge finishes its work first.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.operators.prepare import dedupe_ratings, merge_ratings
from rankwise.session import stored, written

ROWS_PER_PART = 5_000_000
_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]
_SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp, part bigint"


def create_ratings_table(ratings: DataFrame, path: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Write the latest rating of each pair as a new table and return it; replaces a table at ``path``."""
    spark = ratings.sparkSession
    latest = dedupe_ratings(ratings.select(*_COLUMNS))
    # Parts end at quantiles: ids need not be spread evenly, and a few far-off ones would leave all others in one part.
    parts = max(1, ceil(ratings.count() / rows_per_part))
    shares = [i / parts for i in range(1, parts)]
    ends = ratings.agg(F.percentile_approx("user_id", shares, 100 * parts)).first()[0] if shares else []
    ends = sorted(set(ends or []))
    stored(spark.createDataFrame([(ends,)], "ends array<bigint>"), f"{path}/layout")
    stored(spark.createDataFrame([], _SCHEMA), f"{path}/pending")
    _by_part(latest.withColumn("part", _part(ends))).write.mode("overwrite").partitionBy("part").parquet(f"{path}/ratings")
    return read_ratings_table(spark, path)


def read_ratings_table(spark: SparkSession, path: str) -> DataFrame:
    """user_id, item_id, rating, rated_at of every pair."""
    return _parts(spark, path).select(*_COLUMNS)


def merge_into_ratings_table(incoming: DataFrame, path: str) -> DataFrame:
    """Upsert rows with non-null ids into the table and return it.

    Per pair the latest ``rated_at`` wins (null counts as oldest), then the highest rating.  Rows that change nothing rewrite nothing.
    """
    spark = incoming.sparkSession
    _put_in_place(spark, path)
    ends = spark.read.parquet(f"{path}/layout").first()["ends"]
    new = dedupe_ratings(incoming.select(*_COLUMNS)).withColumn("part", _part(ends))
    known = _parts(spark, path).where(F.col("part").isin(_numbers(new)))
    both = new.alias("new").join(known.alias("old"), ["part", "user_id", "item_id"], "left")
    changed = _numbers(both.where(F.col("old.rating").isNull() | (_age("new") > _age("old"))))
    if changed:
        merged = merge_ratings(known.where(F.col("part").isin(changed)), new.where(F.col("part").isin(changed)))
        stored(merged.withColumn("part", _part(ends)), f"{path}/pending")
        _put_in_place(spark, path)
    return read_ratings_table(spark, path)


def _part(ends: list[int]) -> Column:
    """How many parts end before a user's id."""
    before = F.filter(F.lit(ends).cast("array<bigint>"), lambda end: end < F.col("user_id"))
    return F.when(F.col("user_id").isNotNull(), F.size(before).cast("bigint"))


def _age(side: str) -> Column:
    """What decides between two ratings of a pair: a known time, the later time, the higher rating."""
    time = F.col(f"{side}.rated_at")
    return F.struct(time.isNotNull().alias("known"), time.alias("time"), F.col(f"{side}.rating").alias("rating"))


def _numbers(rows: DataFrame) -> list[int]:
    """The parts that rows belong to; a table has few, as each holds some million rows."""
    return [r["part"] for r in rows.select("part").distinct().collect()]


def _by_part(rows: DataFrame) -> DataFrame:
    return rows.repartition("part").select(*_COLUMNS, "part")


def _parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{path}/ratings")


def _put_in_place(spark: SparkSession, path: str) -> None:
    """Replace the parts that ``pending`` holds, whole parts each, and empty it."""
    pending = spark.read.schema(_SCHEMA).parquet(f"{path}/pending") if written(spark, f"{path}/pending") else None
    if pending is not None and not pending.isEmpty():
        _by_part(pending).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(f"{path}/ratings")
        stored(spark.createDataFrame([], _SCHEMA), f"{path}/pending")
