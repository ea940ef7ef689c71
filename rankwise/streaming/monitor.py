"""Follow a serving model's error month by month as ratings arrive.

Each micro-batch is scored and reduced to one row of sums per month of arrival, written to
``batch=<id>``; a batch replayed after a restart replaces its own folder.  Reading the table adds up the
sums of all batches, so the stream itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankwise.operators.fold_in import finite_ratings
from rankwise.operators.scoring import score_with_factors
from rankwise.streaming import stream_path

_SUMS = ["n_ratings", "n_scored", "squared", "absolute", "difference"]


def _month_sums(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Sums per UTC month of ``loaded_at``; rows without an item or a finite rating do not count."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    rows = finite_ratings(ratings.where(F.col("item_id").isNotNull()), F.trunc(day, "month").alias("month"))
    off = F.col("prediction") - F.col("rating")
    return score_with_factors(rows, user_factors, item_factors).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count("prediction").alias("n_scored"), F.sum(off * off).alias("squared"),
        F.sum(F.abs(off)).alias("absolute"), F.sum(off).alias("difference"))


def start_monitor(spark: SparkSession, source: str, schema, user_factors: DataFrame, item_factors: DataFrame, out_dir: str,
                  checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start scoring the ratings that arrive as Parquet files at ``source`` into ``out_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sums = _month_sums(batch, user_factors, item_factors)
        sums.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={batch_id}")

    writer = (reader.parquet(stream_path(spark, source)).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_monitor(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per month: month, n_ratings, n_scored, mse, mae, bias (null where nothing could be scored)."""
    sums = spark.read.parquet(out_dir).groupBy("month").agg(*[F.sum(name).alias(name) for name in _SUMS])
    scored = F.nullif(F.col("n_scored"), F.lit(0))
    return sums.select("month", "n_ratings", "n_scored", (F.col("squared") / scored).alias("mse"),
                       (F.col("absolute") / scored).alias("mae"), (F.col("difference") / scored).alias("bias"))
