"""Ingest raw rating lines as they arrive: good rows to a table, bad lines to a quarantine.

One streaming query parses each line once and writes it under ``status=ok`` or
``status=bad``.  The commit log of Spark's file sink makes each file count
exactly once even when a batch is retried after a failure.  Parsing is the
same ``quarantine_rating_lines`` the batch job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankwise.sources.lines import QUARANTINE_COLUMNS, quarantine_rating_lines
from rankwise.streaming import stream_path


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines from Parquet files (a ``line`` column) or, for other paths, text files."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = stream_path(spark, source)
    if ".parquet" in source:
        return reader.schema("line string").parquet(path)
    return reader.text(path).select(F.col("value").alias("line"))


def start_ingest(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream of lines at ``source`` into ``table_dir``, partitioned by ``status``."""
    parsed = quarantine_rating_lines(line_stream(spark, source, max_files_per_trigger))
    writer = (parsed.select(*QUARANTINE_COLUMNS).writeStream.format("parquet").outputMode("append")
              .partitionBy("status").option("path", table_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """Everything ingested so far; filter by ``status`` for the good rows ('ok') or the quarantine ('bad')."""
    schema = quarantine_rating_lines(spark.createDataFrame([], "line string")).schema
    return spark.read.schema(schema).parquet(table_dir).select(*QUARANTINE_COLUMNS)
