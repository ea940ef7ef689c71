"""Streaming jobs: each reads a table of the data folder as a stream until it is exhausted.

Checkpoints and sinks live under the job's output folder, so running a job
again continues from its checkpoint: rows already processed are neither
lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankwise.jobs import output_dir
from rankwise.sources.tables import item_factors, read_table, table_path, user_factors
from rankwise.streaming.ingest import read_ingested, start_ingest
from rankwise.streaming.monitor import read_monitor, start_monitor
from rankwise.streaming.profile import read_profile, start_profile
from rankwise.streaming.upsert import read_upserted, start_upsert


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rating per pair after streaming the whole ratings table; equals dedupe_ratings."""
    out = output_dir(spark, "stream_ratings_upsert", data_dir)
    schema = read_table(spark, data_dir, "ratings").schema
    start_upsert(spark, table_path(data_dir, "ratings"), schema, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return read_upserted(spark, f"{out}/table")


def stream_rating_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line after streaming the file: good rows and quarantined lines, each once."""
    out = output_dir(spark, "stream_rating_lines_ingest", data_dir)
    start_ingest(spark, table_path(data_dir, "rating_lines"), f"{out}/lines", f"{out}/checkpoint").awaitTermination()
    return read_ingested(spark, f"{out}/lines")


def stream_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, distinct items and valid rows after streaming the whole ratings table."""
    out = output_dir(spark, "stream_dataset_stats", data_dir)
    schema = read_table(spark, data_dir, "ratings").schema
    start_profile(spark, table_path(data_dir, "ratings"), schema, f"{out}/profile", f"{out}/checkpoint").awaitTermination()
    return read_profile(spark, f"{out}/profile")


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's error on the ratings of each month of arrival, after streaming the whole ratings table."""
    out = output_dir(spark, "stream_model_monitor", data_dir)
    schema = read_table(spark, data_dir, "ratings").schema
    start_monitor(spark, table_path(data_dir, "ratings"), schema, user_factors(spark, data_dir), item_factors(spark, data_dir),
                  f"{out}/months", f"{out}/checkpoint").awaitTermination()
    return read_monitor(spark, f"{out}/months")


STREAM_MODEL_MONITOR_SQL = """
with uv as (select user_id, features as uf from user_vectors where len(features) > 0),
iv as (select item_id, features as itf from item_vectors where len(features) > 0),
scored as (
  select date_trunc('month', loaded_at)::date as month, rating, case when uf is not null and itf is not null then
         list_sum(list_transform(list_zip(uf, itf), lambda x: x[1] * x[2])) end as prediction
  from ratings left join uv using (user_id) left join iv using (item_id)
  where item_id is not null and rating is not null and not isnan(rating) and not isinf(rating))
select month, count(*) as n_ratings, count(prediction) as n_scored, avg((rating - prediction) ** 2) as mse,
       avg(abs(rating - prediction)) as mae, avg(prediction - rating) as bias
from scored group by month
"""
