"""Structured Streaming jobs over ratings and raw rating lines.

Every query keeps its progress in a checkpoint folder and writes through a
sink that is idempotent per micro-batch, so a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rankwise.session import is_file


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source lists a folder; a single file is named by a glob pattern that
    matches only itself.
    """
    path = path.rstrip("/")
    if not is_file(spark, path):
        return path
    head, name = path.rsplit("/", 1)
    return f"{head}/{name[:-1]}[{name[-1]}]"
