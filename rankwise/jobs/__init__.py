"""Named jobs: each takes a SparkSession and a data folder and returns a DataFrame.

A data folder holds the tables described in ``sources.tables``.  Jobs that
must leave tables behind (clean ratings, quarantines, factor models,
reports, recommendations) write them under the session's workspace (see
``rankwise.session``), in ``<workspace>/rankwise/<job>/<data folder tag>/``, and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rankwise.session import workspace


def data_tag(data_dir: str) -> str:
    return data_dir.rstrip("/").replace("/", "-").lstrip("-") or "data"


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """``<workspace>/rankwise/<job>/<data folder tag>``: where a job's tables go."""
    return f"{workspace(spark)}/rankwise/{job}/{data_tag(data_dir)}"
