"""Exact top-k by inner product, with whole blocks left out by what they can reach at most.

Rows are dealt into shards, and each shard into blocks of similar rows.  A block knows the largest
and smallest value of every component, and so a bound of its scores for any query.  Each query
takes the blocks in falling order of the bound and stops when no remaining block can enter its
first ``k``.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.sources.tables import read_table

BLOCK_ROWS = 64
SHARD_ROWS = 8192
QUERIES_AT_ONCE = 4096


def quantized(vector: Column, scale: float = 64.0) -> Column:
    """floor(scale * x) of each component as an array of doubles; null if any is null or not finite."""
    wide = vector.cast("array<double>")
    fine = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(wide, lambda x: F.floor(x * scale).cast("double")))


def _similar_order(rows: np.ndarray, size: int) -> np.ndarray:
    """Order rows so that runs of ``size`` are alike: halve along the most varied component, again and again."""
    order, parts = np.arange(len(rows)), [(0, len(rows))]
    while parts:
        first, last = parts.pop()
        if last - first > size and rows.shape[1]:
            own = order[first:last]
            middle = ceil((last - first) / size / 2) * size
            order[first:last] = own[np.argsort(rows[own, rows[own].var(axis=0).argmax()], kind="stable")]
            parts += [(first, first + middle), (first + middle, last)]
    return order


def _search(k: int):
    """Best ``k`` rows of one shard for each query of one cell."""
    def search(table: pa.Table) -> pa.Table:
        ids, query = table["vec_id"].to_numpy(), table["query"].to_numpy(zero_copy_only=False)
        vectors = np.array(table["vector"].combine_chunks().flatten()).reshape(len(ids), -1)
        asked, own = vectors[query], ids[query]
        rows, names = vectors[~query], ids[~query]
        order = _similar_order(rows, BLOCK_ROWS)
        rows, names = rows[order], names[order]
        starts = np.arange(0, len(rows), BLOCK_ROWS)
        top = np.full((len(own), k), -np.inf)
        found = np.full((len(own), k), np.iinfo(np.int64).max)
        if len(starts) and len(own):
            bounds = (np.maximum(asked, 0) @ np.maximum.reduceat(rows, starts).T
                      + np.minimum(asked, 0) @ np.minimum.reduceat(rows, starts).T)
            least_id = np.minimum.reduceat(names, starts)
            turns = np.argsort(-bounds, axis=1, kind="stable")
            active = np.arange(len(own))
            for turn in range(len(starts)):
                block = turns[active, turn]
                active = active[bounds[active, block] >= top[active, -1]]
                if not len(active):
                    break
                block = turns[active, turn]
                useful = (bounds[active, block] > top[active, -1]) | (least_id[block] < found[active, -1])
                for b in np.unique(block[useful]):
                    who = active[useful & (block == b)]
                    part = slice(starts[b], starts[b] + BLOCK_ROWS)
                    scores = asked[who] @ rows[part].T
                    scores[own[who][:, None] == names[part]] = -np.inf
                    better = (scores >= top[who, -1:]).any(axis=1)
                    who = who[better]
                    scores = np.concatenate([top[who], scores[better]], axis=1)
                    near = np.concatenate([found[who], np.broadcast_to(names[part], (len(who), len(names[part])))], axis=1)
                    best = np.lexsort((near, -scores), axis=1)[:, :k]
                    top[who], found[who] = np.take_along_axis(scores, best, 1), np.take_along_axis(near, best, 1)
        which, place = np.nonzero(top > -np.inf)
        return pa.table({"query_id": own[which], "vec_id": found[which, place], "score": top[which, place].astype(np.int64)})
    return search


def _dealt(n: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n).cast("long"))


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1)))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, shard_rows: int = SHARD_ROWS,
                    queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers as array<double>; exact up to 2^53) and
    ``queries`` says which of its rows are queries.  All other rows with as many components are candidates.
    Ties go to the smaller id.  Rows with a null id or vector take no part and repeated rows count once.
    Vectors without components are all alike, with score 0.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", F.coalesce(queries, F.lit(False)).alias("asks")).where(
        "vec_id is not null and vector is not null").dropDuplicates(["vec_id", "vector"])
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    shards, turns = (max(1, ceil(n / most)) for n, most in ((size["rows"], shard_rows), (size["queries"], queries_at_once)))
    asked = rows.where("asks").select("vec_id", "vector", F.lit(True).alias("query"), _dealt(turns, 1).alias("turn"),
                                      _each(shards).alias("shard"))
    given = rows.select("vec_id", "vector", F.lit(False).alias("query"),
                        _each(turns).alias("turn"), _dealt(shards, 2).alias("shard"))
    cells = asked.unionByName(given).withColumn("width", F.size("vector")).groupBy("turn", "shard", "width")
    best = cells.applyInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return nearest_vectors(rows, F.col("vec_id") % 20 == 0)
