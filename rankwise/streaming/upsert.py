"""Keep the latest rating per (user, item) as ratings stream in.

Each micro-batch is reduced to one row per pair, the maximum of (time known,
rated_at, rating), and written to ``changes/batch=<id>``.  A batch replayed
after a restart replaces its own folder.  Reading the table takes the maximum
over all batches, which does not depend on arrival order or batch boundaries,
so late rows win exactly when their rating time is later.  The stream itself
keeps no state.

``write_snapshot`` merges the batches so far.  Later reads start from the newest
snapshot and take only the batches after it; older folders may then be deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankwise.operators.prepare import is_valid
from rankwise.session import written_folders
from rankwise.streaming import stream_path

def _latest_key() -> Column:
    return F.struct(F.col("rated_at").isNotNull().alias("known"), F.col("rated_at").alias("t"),
                    F.col("rating").alias("r"))


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Valid rows reduced to user_id, item_id, best (known, t, r)."""
    return (ratings.where(is_valid())
            .groupBy("user_id", "item_id").agg(F.max(_latest_key()).alias("best")))


def start_upsert(spark: SparkSession, source: str, schema, table_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream from Parquet files at ``source`` into ``table_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(stream_path(spark, source))
    changes = f"{table_dir.rstrip('/')}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest_per_pair(batch).write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    writer = (stream.writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _merged(spark: SparkSession, table_dir: str) -> tuple[DataFrame, int | None]:
    """Best row per pair from the newest snapshot and the batches after it, and that snapshot's last batch."""
    table_dir = table_dir.rstrip("/")
    changes = spark.read.parquet(f"{table_dir}/changes")
    done = [int(path.rsplit("=", 1)[1]) for path in written_folders(spark, f"{table_dir}/snapshots/last_batch=*")]
    rows = changes.select("user_id", "item_id", "best")
    if done:
        rows = changes.where(F.col("batch") > max(done)).select("user_id", "item_id", "best").unionByName(
            spark.read.parquet(f"{table_dir}/snapshots/last_batch={max(done)}"))
    return rows.groupBy("user_id", "item_id").agg(F.max("best").alias("best")), max(done, default=None)


def write_snapshot(spark: SparkSession, table_dir: str) -> None:
    """Merge all batches so far into a new snapshot; call it while the stream is stopped."""
    merged, done = _merged(spark, table_dir)
    last = spark.read.parquet(f"{table_dir.rstrip('/')}/changes").agg(F.max("batch")).first()[0]
    if last is not None and last != done:
        merged.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/snapshots/last_batch={last}")


def read_upserted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: one row per pair, user_id, item_id, rating, rated_at."""
    return _merged(spark, table_dir)[0].select(
        "user_id", "item_id", F.col("best.r").alias("rating"), F.col("best.t").alias("rated_at"))
