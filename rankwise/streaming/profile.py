"""Keep the dataset profile (distinct users, distinct items, rows) current as ratings stream in.

Each micro-batch is reduced to its distinct ids with their numbers of rows and written to
``batch=<id>``; a batch replayed after a restart replaces its own folder.  Reading the profile merges
the ids of all batches, so the stream itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankwise.operators.prepare import is_valid
from rankwise.streaming import stream_path


def _ids(ratings: DataFrame) -> DataFrame:
    """``kind, id, n``: distinct users and items of the valid rows and how many rows each has."""
    both = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").cast("bigint").alias("id"))
                     for kind in ("user", "item")])
    return ratings.where(is_valid()).select(F.inline(both)).groupBy("kind", "id").agg(F.count(F.lit(1)).alias("n"))


def start_profile(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the profile stream from Parquet files at ``source`` into ``out_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _ids(batch).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={batch_id}")

    writer = (reader.parquet(stream_path(spark, source)).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row: n_users, n_items, n_ratings as of the last finished batch."""
    ids = spark.read.parquet(out_dir).groupBy("kind", "id").agg(F.sum("n").alias("n"))
    user = F.col("kind") == "user"
    return ids.agg(F.count_if(user & F.col("id").isNotNull()).alias("n_users"), F.count_if(~user).alias("n_items"),
                   F.coalesce(F.sum(F.when(user, F.col("n"))), F.lit(0)).cast("bigint").alias("n_ratings"))
