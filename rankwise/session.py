"""Session helpers: the shared work folder, checkpointing and existence checks.

Jobs that write tables put them under one *workspace* folder.  It is read
from the session, in this order:

1. ``rankwise.workspace`` (a runtime SQL conf the caller may set);
2. the cluster's ``spark.checkpoint.dir``.

When neither is set and Spark runs in local mode, a fresh folder is made under
the system temporary folder and registered as the checkpoint folder.  On a
cluster that fallback would be a machine-local folder, so an error is raised
instead.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "rankwise.workspace"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def workspace(spark: SparkSession) -> str:
    """Return the folder under which jobs write their tables and checkpoints."""
    path = spark.conf.get(WORKSPACE_CONF, None)
    if path:
        ensure_checkpoint_dir(spark)
        return path.rstrip("/")
    path = ensure_checkpoint_dir(spark)
    spark.conf.set(WORKSPACE_CONF, path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext has a checkpoint folder and return it.

    ALS needs one to cut the lineage of long runs (``checkpointInterval``),
    and streaming queries keep their offsets beside it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # setCheckpointDir adds a unique child folder; its parent is the shared one.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="rankwise-")
    sc.setCheckpointDir(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def written(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def written_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern to which a Spark write completed."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return [status.getPath().getParent().toString() for status in found or []]


def stored(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to ``path`` and return it read back; a table without rows keeps its columns."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries run within free their shuffle files as soon as they end, not when the driver happens to collect garbage."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(_FREE_SHUFFLES) if before is None else spark.conf.set(_FREE_SHUFFLES, before)


def default_parallelism(spark: SparkSession) -> int:
    return max(1, int(spark.sparkContext.defaultParallelism))
