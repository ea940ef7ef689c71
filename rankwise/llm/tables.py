"""Helpers for intermediate tables and for results beside a document's own columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.session import ensure_checkpoint_dir


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed now and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_results(docs: DataFrame, row: str, results: dict[str, Column]) -> list[Column]:
    """Columns packed in struct ``row``, followed by results, which replace columns of the same name.

    Names are compared as Spark does, without regard to case.
    """
    new = {name.lower() for name in results}
    kept = [F.col(row)[c].alias(c) for c in docs.columns if c.lower() not in new]
    return kept + [value.alias(name) for name, value in results.items()]
