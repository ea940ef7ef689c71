"""Compare a Spark query's rows with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["ratings", "rating_lines", "user_vectors", "item_vectors", "external_scores", "external_lists",
          "qualifying_pairs"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "timestamp"):
        ts = v if v.tzinfo is not None else v.replace(tzinfo=__import__("datetime").timezone.utc)
        return round(ts.timestamp())
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 5) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), cols


def duck_rows(con, sql: str, cols: list[str], digits: int = 5) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out[tuple(_norm(d[c], digits) for c in cols)] += 1
    return out


def compare(df, con, sql: str, digits: int = 5) -> tuple[bool, str]:
    got, cols = spark_rows(df, digits)
    want = duck_rows(con, sql, cols, digits)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = got - want
    missing = want - got
    return False, (f"spark {sum(got.values())} rows, duckdb {sum(want.values())}; "
                   f"only in spark {list(extra.items())[:3]}; only in duckdb {list(missing.items())[:3]}")
