"""Factor-vector expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(features: Column | str) -> Column:
    """A vector can score when it is present and not empty."""
    col = F.col(features) if isinstance(features, str) else features
    return col.isNotNull() & (F.size(col) > 0)


def dot(left: Column | str, right: Column | str) -> Column:
    """Dot product of two arrays; raises when both are non-empty and differ in length.

    Spark's ``zip_with`` would pad the shorter side with nulls, so the length
    test is explicit.  The caller decides what an unusable side means
    (``usable`` above).
    """
    a = F.col(left) if isinstance(left, str) else left
    b = F.col(right) if isinstance(right, str) else right
    product = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
    return F.when(
        F.size(a) != F.size(b),
        F.raise_error(F.concat(F.lit("factor vectors differ in length: "),
                               F.size(a).cast("string"), F.lit(" and "), F.size(b).cast("string"))),
    ).otherwise(product + F.lit(0.0))
