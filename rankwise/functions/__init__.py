"""Column expressions shared by the operators. All are Spark built-ins, so they stay in codegen."""

from rankwise.functions.hashing import md5_bucket
from rankwise.functions.vectors import dot, usable

__all__ = ["md5_bucket", "dot", "usable"]
