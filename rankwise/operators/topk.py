"""Blocked top-k over users x catalog, without materialising the pairs.

Ranking the whole catalog for every user is the dominant cost of catalog
evaluation and of batch recommendation.  A cross join would emit
users x items rows; here users and items are hashed into blocks instead:

1. each user row is copied once per item block, each item row once per user
   block, and each seen (user, item) pair goes to exactly one block pair;
2. ``cogroup(...).applyInArrow`` keeps each user's best k unseen items of one
   item block, breaking ties by lower item id.  Items are taken in falling
   order of vector length, a few thousand at a time: a score is at most the
   product of both lengths, so a user whose k-th score is above that is done,
   and of the others only scores that reach their k-th are looked at;
3. a ``row_number`` window (planned as a ``WindowGroupLimit``) merges the
   item blocks, leaving each user's best k overall.

Task memory is bounded by the block sizes, chosen from the row counts, and
the shuffled volume is the factors times the number of blocks on the other
side plus (item blocks x k) rows per user.  Seen pairs are de-duplicated
with a partial aggregate first, so a user who rates the same items again
and again adds each pair once.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.vectors import usable
from rankwise.session import default_parallelism

# The block kernels run in Python workers; ship them with each task by value so
# executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per block: they set how often factors are copied (items once per user
# block, users once per item block), not task memory, which the chunk bounds.
USER_BLOCK_ROWS = 16384
ITEM_BLOCK_ROWS = 65536
# Score cells held at once inside a task: about 2 MB of doubles, so that they stay in a core's cache.
CHUNK_CELLS = 256 * 1024
# Items scored together: few at first, to learn each user's k-th score, then more.
FIRST_ITEMS, MORE_ITEMS = 1024, 2048
# Each block pair has a task of its own up to this many; beyond it, up to 16 share one.
SINGLE_BLOCK_TASKS = 4096
# The pair generator emits every cell of a block, so its blocks stay small.
CANDIDATE_USER_ROWS = 256
CANDIDATE_ITEM_ROWS = 4096

_RESULT_SCHEMA = "user_id bigint, item_id bigint, prediction double"
_PAIR_SCHEMA = "user_id bigint, item_id bigint"


def _with_long_ids(table: DataFrame) -> DataFrame:
    """Ids as bigint: blocks are dealt by hash, and equal numbers of other types hash differently."""
    return table.withColumns({c: F.col(c).cast("bigint") for c in ("user_id", "item_id") if c in table.columns})


def block_of(col: str, n: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def _profile(user_rows: DataFrame, item_rows: DataFrame) -> tuple[int, int, int]:
    """(users, items, rank) in one pass; usable vectors of different lengths fail."""
    n = F.when(usable("features"), F.size("features"))
    stats = (user_rows.select(F.lit(0).alias("side"), n.alias("n"))
             .unionByName(item_rows.select(F.lit(1).alias("side"), n.alias("n")))
             .groupBy("side").agg(F.count(F.lit(1)).alias("rows"), F.min("n").alias("lo"),
                                  F.max("n").alias("hi"))
             .collect())
    by_side = {r["side"]: r for r in stats}
    rows = [by_side[s]["rows"] if s in by_side else 0 for s in (0, 1)]
    bounds = [(r["lo"], r["hi"]) for r in stats if r["lo"] is not None]
    lo = min((b[0] for b in bounds), default=None)
    hi = max((b[1] for b in bounds), default=None)
    if lo is not None and lo != hi:
        raise ValueError(f"factor vectors differ in length: {lo} and {hi}")
    return int(rows[0]), int(rows[1]), int(lo or 0)


def block_counts(spark, n_users: int, n_items: int, user_rows: int, item_rows: int) -> tuple[int, int]:
    n_ub = max(1, math.ceil(n_users / user_rows))
    n_ib = max(1, math.ceil(n_items / item_rows))
    # Give every core at least two blocks when the problem is small.
    while n_ub * n_ib < 2 * default_parallelism(spark) and n_ub < max(1, n_users // 64):
        n_ub *= 2
    return n_ub, n_ib


def _matrix(features: pa.ChunkedArray, n: int, rank: int) -> np.ndarray:
    """Rows of an Arrow list column as an (n, rank) matrix; NULL or empty lists become zeros."""
    out = np.zeros((n, rank), dtype=np.float64)
    if n == 0 or rank == 0:
        return out
    arr = features.combine_chunks() if isinstance(features, pa.ChunkedArray) else features
    lengths = arr.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    full = np.flatnonzero(lengths == rank)
    if len(full):
        values = arr.take(pa.array(full)).flatten().to_numpy(zero_copy_only=False)
        out[full] = np.asarray(values, dtype=np.float64).reshape(len(full), rank)
    return out


def _seen_cells(seen: pa.Table, user_ids: np.ndarray, item_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each seen pair that falls in this block pair, ordered by row."""
    if seen.num_rows == 0 or len(user_ids) == 0 or len(item_ids) == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty
    seen_u = np.asarray(seen.column("seen_user").to_numpy(), dtype=np.int64)
    seen_i = np.asarray(seen.column("seen_item").to_numpy(), dtype=np.int64)
    r = np.minimum(np.searchsorted(user_ids, seen_u), len(user_ids) - 1)
    c = np.minimum(np.searchsorted(item_ids, seen_i), len(item_ids) - 1)
    ok = (user_ids[r] == seen_u) & (item_ids[c] == seen_i)
    r, c = r[ok], c[ok]
    order = np.argsort(r, kind="stable")
    return r[order], c[order]


def _chunk_mask(cells: tuple[np.ndarray, np.ndarray], start: int, stop: int, n_cols: int) -> np.ndarray:
    rows, cols = cells
    lo, hi = np.searchsorted(rows, start), np.searchsorted(rows, stop)
    mask = np.zeros((stop - start, n_cols), dtype=bool)
    mask[rows[lo:hi] - start, cols[lo:hi]] = True
    return mask


def _split_left(left: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_user = pc.is_null(left.column("seen_item"))
    users = left.filter(is_user)
    seen = left.filter(pc.invert(is_user))
    return users, seen


def _sorted_ids(table: pa.Table, col: str) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column(col).to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.argsort(ids, kind="stable")
    return ids[order], order


def top_k_rows(scores: np.ndarray, excluded_rows: np.ndarray, excluded_cols: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's best ``k`` columns by score, ties to the lower column.

    Columns must be in ascending id order; the (row, column) cells listed in
    ``excluded_*`` are never chosen.  NaN ranks above every number, as in
    Spark's descending sort.  Returns (row, column, position) ordered by row,
    then position.
    """
    n_rows, n_cols = scores.shape
    empty = np.zeros(0, dtype=np.int64)
    if n_rows == 0 or n_cols == 0 or k <= 0:
        return empty, empty, empty
    neg = -scores
    nan = np.isnan(scores)
    if nan.any():
        neg[nan] = -np.inf
    blocked = np.zeros(0, dtype=np.int64)
    if len(excluded_rows):
        neg[excluded_rows, excluded_cols] = np.inf
        blocked = np.unique(excluded_rows.astype(np.int64) * n_cols + excluded_cols)
    kk = min(k, n_cols)
    threshold = np.partition(neg, kk - 1, axis=1)[:, kk - 1]
    # Candidates at or above each row's k-th value, in row-major (so ascending column) order.
    rows, cols = np.nonzero(neg <= threshold[:, None])
    values = neg[rows, cols]
    tie = values == threshold[rows]
    better = np.bincount(rows[~tie], minlength=n_rows)
    tie_seen = np.cumsum(tie)
    # Ties met in earlier rows, so that tie_seen - earlier is the rank of a tie within its row.
    earlier = np.concatenate(([0], tie_seen))[np.searchsorted(rows, np.arange(n_rows))]
    keep = ~tie | (tie_seen - earlier[rows] <= kk - better[rows])
    rows, cols, values = rows[keep], cols[keep], values[keep]
    if len(blocked):
        allowed = ~np.isin(rows.astype(np.int64) * n_cols + cols, blocked, assume_unique=False)
        rows, cols, values = rows[allowed], cols[allowed], values[allowed]
    order = np.lexsort((cols, values, rows))
    rows, cols = rows[order], cols[order]
    positions = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") + 1
    return rows, cols, positions


class _Best:
    """The best ``k`` items of some users so far: higher scores first, ties to the lower id."""

    def __init__(self, users: int, k: int):
        self.k = k
        self.scores = np.full((users, k), -np.inf)
        self.items = np.full((users, k), np.iinfo(np.int64).max)

    def add(self, users: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        """Take in scored items; ``users`` says, in rising order, whose each is."""
        some = np.unique(users)
        owner = np.concatenate([users, np.repeat(some, self.k)])
        scores = np.concatenate([scores, self.scores[some].ravel()])
        items = np.concatenate([items, self.items[some].ravel()])
        order = np.lexsort((items, -scores, owner))
        owner = owner[order]
        best = order[np.arange(len(owner)) - np.searchsorted(owner, owner) < self.k].reshape(len(some), self.k)
        self.scores[some], self.items[some] = scores[best], items[best]


def pruned_top_k(users: np.ndarray, items: np.ndarray, item_ids: np.ndarray, seen: tuple[np.ndarray, np.ndarray], k: int,
                 chunk_cells: int = CHUNK_CELLS, decimals: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Each row's best ``k`` unseen items by inner product, found without scoring items that cannot be among them.

    ``seen`` lists (user row, item row) cells to leave out, by user row.  Values must be finite.
    Returns user rows, item ids and scores in ranked order, and the share of all cells that were never scored.
    """
    reach, length = np.linalg.norm(users, axis=1), np.linalg.norm(items, axis=1)
    order = np.argsort(-length, kind="stable")
    place = np.argsort(order)
    items, item_ids, length = items[order], item_ids[order], length[order]
    seen_rows, seen_places = seen[0], place[seen[1]]
    edges = [0, *range(min(FIRST_ITEMS, len(items)), len(items), MORE_ITEMS), len(items)]
    slack = 1e-9 + (0.0 if decimals is None else 10.0 ** -decimals)  # rounding can lift a score above its bound
    size = max(1, chunk_cells // min(MORE_ITEMS, len(items)))
    found, scored = [], 0
    for start in range(0, len(users), size):
        chunk = users[start:start + size]
        best, active = _Best(len(chunk), k), np.arange(len(chunk))
        cells = slice(*np.searchsorted(seen_rows, [start, start + len(chunk)]))
        chunk_rows, chunk_places = seen_rows[cells] - start, seen_places[cells]
        for first, last in zip(edges, edges[1:]):
            bound = np.nan_to_num(reach[start + active] * length[first], nan=np.inf)
            active = active[bound * (1 + 1e-9) + slack >= best.scores[active, -1]]
            if not len(active):
                break
            scores = chunk[active] @ items[first:last].T
            if decimals is not None:
                scores = np.round(scores, decimals)
            scored += scores.size
            row = np.full(len(chunk), -1)
            row[active] = np.arange(len(active))
            here = (chunk_places >= first) & (chunk_places < last) & (row[chunk_rows] >= 0)
            scores[row[chunk_rows[here]], chunk_places[here] - first] = -np.inf
            least = best.scores[active, -1]
            if first == 0 and last > k:
                least = np.partition(scores, last - k, axis=1)[:, last - k]
            # Few cells are left, and numpy finds them many times faster in a flat array.
            rows, columns = np.divmod(np.flatnonzero(scores >= least[:, None]), last - first)
            values, ids = scores[rows, columns] + 0.0, item_ids[first + columns]
            better = (values > -np.inf) & ((values > least[rows]) | (ids < best.items[active[rows], -1]))
            if better.any():
                best.add(active[rows[better]], ids[better], values[better])
        rows, places = np.nonzero(best.scores > -np.inf)
        found.append((start + rows, best.items[rows, places], best.scores[rows, places]))
    return *map(np.concatenate, zip(*found)), 1 - scored / (len(users) * len(items))


def _dense_top_k(users: np.ndarray, items: np.ndarray, item_ids: np.ndarray, seen: tuple[np.ndarray, np.ndarray], k: int,
                 chunk_cells: int, decimals: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for vectors with NaN or infinite values: every score is worked out and ranked."""
    found, size = [], max(1, chunk_cells // len(items))
    for start in range(0, len(users), size):
        scores = users[start:start + size] @ items.T
        scores = (scores if decimals is None else np.round(scores, decimals)) + 0.0
        cells = slice(*np.searchsorted(seen[0], [start, start + len(scores)]))
        rows, columns, _ = top_k_rows(scores, seen[0][cells] - start, seen[1][cells], k)
        found.append((start + rows, item_ids[columns], scores[rows, columns]))
    return tuple(map(np.concatenate, zip(*found)))


def _block_top_k(k: int, rank: int, chunk_cells: int = CHUNK_CELLS, decimals: int | None = None):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        users, seen = _split_left(left)
        user_ids, u_order = _sorted_ids(users, "user_id")
        item_ids, i_order = _sorted_ids(right, "item_id")
        rows, items, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if len(user_ids) and len(item_ids):
            U = _matrix(users.column("features"), users.num_rows, rank)[u_order]
            V = _matrix(right.column("features"), right.num_rows, rank)[i_order]
            search = pruned_top_k if np.isfinite(U).all() and np.isfinite(V).all() else _dense_top_k
            rows, items, scores = search(U, V, item_ids, _seen_cells(seen, user_ids, item_ids), k, chunk_cells, decimals)[:3]
        return pa.table({"user_id": pa.array(user_ids[rows], pa.int64()), "item_id": pa.array(items, pa.int64()),
                         "prediction": pa.array(scores, pa.float64())})
    return run


def _block_pairs():
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        users, seen = _split_left(left)
        user_ids, _ = _sorted_ids(users, "user_id")
        item_ids, _ = _sorted_ids(right, "item_id")
        excluded = _chunk_mask(_seen_cells(seen, user_ids, item_ids), 0, len(user_ids), len(item_ids))
        r, c = np.nonzero(~excluded)
        return pa.table({"user_id": pa.array(user_ids[r], pa.int64()),
                         "item_id": pa.array(item_ids[c], pa.int64())})
    return run


def _left_side(users: DataFrame, seen: DataFrame, n_ub: int, n_ib: int, with_features: bool) -> DataFrame:
    """User rows copied to every item block, plus each distinct seen pair in its own block pair.

    Missing vectors are empty, not null: handing a row to Python takes longer the more null arrays stand before it.
    """
    none = F.array().cast("array<double>")
    feats = [F.coalesce("features", none).alias("features")] if with_features else []
    no_feats = [none.alias("features")] if with_features else []
    user_rows = users.select(
        block_of("user_id", n_ub).alias("ub"), F.explode(F.sequence(F.lit(0), F.lit(n_ib - 1))).alias("ib"),
        "user_id", *feats,
        F.lit(None).cast("bigint").alias("seen_user"), F.lit(None).cast("bigint").alias("seen_item"))
    seen_rows = (seen.select("user_id", "item_id").distinct()
                 .select(block_of("user_id", n_ub).alias("ub"), block_of("item_id", n_ib).alias("ib"),
                         F.col("user_id"), *no_feats,
                         F.col("user_id").alias("seen_user"), F.col("item_id").alias("seen_item")))
    return user_rows.unionByName(seen_rows)


def _right_side(items: DataFrame, n_ub: int, n_ib: int, with_features: bool) -> DataFrame:
    feats = [F.col("features")] if with_features else []
    return items.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_ub - 1))).alias("ub"), block_of("item_id", n_ib).alias("ib"),
        "item_id", *feats)


def co_partition(left: DataFrame, right: DataFrame, n_blocks: int) -> tuple[DataFrame, DataFrame]:
    """Hash both sides by block pair into a fixed partition count.

    The block inputs are small in bytes but heavy in compute, so AQE would
    coalesce them into a few tasks; an explicit count keeps about one task per
    block pair, or per 16 in a huge problem, and the cogroup reuses this
    partitioning without another shuffle.
    """
    n = max(1, min(n_blocks, SINGLE_BLOCK_TASKS), math.ceil(n_blocks / 16))
    return left.repartition(n, "ub", "ib"), right.repartition(n, "ub", "ib")


def recommend_top_k(users: DataFrame, user_factors: DataFrame, items: DataFrame, seen: DataFrame,
                    k: int, user_rows: int = USER_BLOCK_ROWS, item_rows: int = ITEM_BLOCK_ROWS,
                    chunk_cells: int = CHUNK_CELLS, decimals: int | None = None) -> DataFrame:
    """Each user's best ``k`` items not in ``seen``: user_id, item_id, prediction, position.

    ``users`` lists whom to rank for (distinct user_id); ``user_factors`` gives
    their vectors, and a user without a usable one scores 0.0 everywhere.
    ``items`` (item_id, features) is the candidate catalog; an item without a
    usable vector scores 0.0.  Ties go to the lower item id; scores are first
    rounded to ``decimals``, if given.
    """
    if int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    spark = users.sparkSession
    users, user_factors, items, seen = (_with_long_ids(t) for t in (users, user_factors, items, seen))
    item_rows_df = items.select("item_id", F.col("features").cast("array<double>").alias("features"))
    user_rows_df = (users.select("user_id").distinct()
                    .join(user_factors.select("user_id", F.col("features").cast("array<double>")
                                              .alias("features")), "user_id", "left"))
    n_users, n_items, rank = _profile(user_rows_df, item_rows_df)
    n_ub, n_ib = block_counts(spark, n_users, n_items, user_rows, item_rows)
    left, right = co_partition(_left_side(user_rows_df, seen, n_ub, n_ib, True),
                                _right_side(item_rows_df, n_ub, n_ib, True), n_ub * n_ib)
    per_block = (left.groupBy("ub", "ib").cogroup(right.groupBy("ub", "ib"))
                 .applyInArrow(_block_top_k(int(k), rank, int(chunk_cells), decimals), _RESULT_SCHEMA))
    w = Window.partitionBy("user_id").orderBy(F.desc("prediction"), F.asc("item_id"))
    return (per_block.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= int(k)))


def unseen_pairs(users: DataFrame, items: DataFrame, seen: DataFrame,
                 user_rows: int = CANDIDATE_USER_ROWS, item_rows: int = CANDIDATE_ITEM_ROWS) -> DataFrame:
    """Every (user, catalog item) pair not in ``seen``, generated block by block.

    The output is users x items minus seen by definition; no larger
    intermediate is built and each task emits one bounded block.
    """
    spark = users.sparkSession
    users, items, seen = (_with_long_ids(t) for t in (users, items, seen))
    u = users.select("user_id").distinct()
    i = items.select("item_id").distinct()
    n_ub, n_ib = block_counts(spark, u.count(), i.count(), user_rows, item_rows)
    left, right = co_partition(_left_side(u, seen, n_ub, n_ib, False),
                                _right_side(i, n_ub, n_ib, False), n_ub * n_ib)
    return (left.groupBy("ub", "ib").cogroup(right.groupBy("ub", "ib"))
            .applyInArrow(_block_pairs(), _PAIR_SCHEMA))
