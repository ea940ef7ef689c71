"""Seeded, order-free hashing of key tuples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_text(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def md5_bucket(*values) -> Column:
    """The first 8 hex digits of the MD5 of the values' decimal texts joined by ':'.

    Read as an unsigned 32-bit number, returned as ``bigint``.  The value depends
    only on the key, never on row order or partitioning, which makes it a
    reproducible basis for splits and stand-in factors.
    """
    text = F.concat_ws(":", *[_as_text(v) for v in values])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
