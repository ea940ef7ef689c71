"""Alternating least squares for ratings of which one user or item may hold any share.

Spark ML's ``ALS`` solves a user from all of their ratings in one block.  Here the sums that make up a
vector's equations (the *normal equations*) are added up in parts:

* Ratings are dealt into blocks of whole users; those of a heavy user are cut into parts by item.
* One pass over the blocks solves each user from the item vectors and at once adds the user's share to
  the equations of the rated items.  The shares are added up and solved in groups of items.
* A heavy user's parts are added up first, and their vector goes along with the item vectors.

With implicit ratings all vectors of a side share one matrix (the sum over all vectors of the other side), to which
each adds corrections for its own ratings only.

The item vectors go through Spark's driver, so the catalog must be of bounded size (``catalog_fits``); users are not
limited.  After every few iterations the item vectors can be saved; a run that was stopped goes on from there.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.session import default_parallelism, ensure_checkpoint_dir, shuffles_freed, stored, written_folders

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CATALOG_BYTES = 256 << 20  # equations of all items, held by a task
ITEMS_AT_ONCE = 512
TASK_ROWS = 20_000_000  # ratings that one task holds
_ROWS_AT_ONCE = 8192
_OWNERS_AT_ONCE = 2048
_LONG_RUN = 64  # ratings from which on a vector's share is summed up by itself
_SIDE_BY_SIDE = 12  # unknowns
_BLOCK = "user_ids array<long>, starts array<int>, items array<int>, ratings array<double>, by_item array<int>, heavy boolean, first boolean, task int"


def _width(rank: int) -> int:
    """Numbers per vector: half of a symmetric matrix, the right-hand side and the number of ratings."""
    return rank * (rank + 1) // 2 + rank + 1


def catalog_fits(n_items: int, rank: int) -> bool:
    return n_items * _width(rank) * 8 <= CATALOG_BYTES


def _alike(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of similar size, up to ``_LONG_RUN``, as matrices: which runs, the place of each of their entries, and 1.0 for entries, 0.0 for filling.

    Runs are filled up by at most half of their size.
    """
    below, width = 0, 1
    while below < _LONG_RUN:
        width = min(width, _LONG_RUN)
        group = np.flatnonzero((sizes > below) & (sizes <= width))
        for first in range(0, len(group), max(1, _ROWS_AT_ONCE // width)):
            some = group[first:first + max(1, _ROWS_AT_ONCE // width)]
            own = np.arange(width) < sizes[some][:, None]
            yield some, starts[some][:, None] + np.arange(width) * own, own * 1.0
        below, width = width, width + max(1, width // 2)


def _solved(systems: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve many positive definite systems; small ones are worked out side by side, one step for all at a time."""
    size = targets.shape[1]
    if size > _SIDE_BY_SIDE:
        return np.linalg.solve(systems, targets[:, :, None])[:, :, 0]
    a, b = np.ascontiguousarray(systems.transpose(1, 2, 0)), np.ascontiguousarray(targets.T)
    for i in range(size):
        for j in range(i + 1, size):
            factor = a[i, j] / a[i, i]
            a[j, j:] -= factor * a[i, j:]
            b[j] -= factor * b[i]
    for i in reversed(range(size)):
        b[i] = (b[i] - (a[i, i + 1:] * b[i + 1:]).sum(axis=0)) / a[i, i]
    return b.T


class Equations:
    """Adds up and solves normal equations with fixed options."""

    def __init__(self, rank: int, reg: float, implicit: bool, alpha: float):
        self.rank, self.reg, self.implicit, self.alpha = rank, reg, implicit, alpha
        self.half = np.triu_indices(rank)

    def _parts(self, ratings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each rating its weight in the matrix, its share of the right-hand side and whether it counts as a rating."""
        if not self.implicit:
            return np.ones_like(ratings), ratings, np.ones_like(ratings)
        weight, liked = self.alpha * np.abs(ratings), (ratings > 0) * 1.0
        return weight, (1 + weight) * liked, liked

    def _totals(self, starts: np.ndarray, sizes: np.ndarray, vectors: np.ndarray, rows: np.ndarray,
                ratings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matrix, right-hand side and number of ratings of each run of ratings, in the precision of ``vectors``."""
        matrices, targets = (np.zeros((len(starts), *shape), vectors.dtype) for shape in ((self.rank, self.rank), (self.rank,)))
        counts = np.zeros(len(starts))
        for some, at, own in _alike(starts, sizes):
            v = vectors.take(rows[at].ravel(), axis=0).reshape(*at.shape, self.rank)
            weight, target, liked = (part * own for part in self._parts(ratings[at]))
            matrices[some] = v.transpose(0, 2, 1) @ (v * weight[:, :, None].astype(v.dtype))
            targets[some] = (target[:, None, :].astype(v.dtype) @ v)[:, 0]
            counts[some] = liked.sum(axis=1)
        for run in np.flatnonzero(sizes > _LONG_RUN).tolist():
            end = starts[run] + sizes[run]
            for first in range(starts[run], end, _ROWS_AT_ONCE):
                part = slice(first, min(first + _ROWS_AT_ONCE, end))
                v = vectors.take(rows[part], axis=0)
                if self.implicit:
                    weight, target, liked = self._parts(ratings[part])
                    matrices[run] += v.T @ (v * weight[:, None].astype(v.dtype))
                    counts[run] += liked.sum()
                else:
                    target = ratings[part]
                    matrices[run] += v.T @ v
                    counts[run] += len(v)
                targets[run] += target.astype(v.dtype) @ v
        return matrices, targets, counts

    def add(self, sums: np.ndarray, owners: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ratings: np.ndarray) -> None:
        """Add each rating of ``owners`` (in rising order), with the vector of the other side in ``vectors[rows]``."""
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        sizes = np.diff(np.append(starts, len(owners)))
        n = len(self.half[0])
        for first in range(0, len(starts), _OWNERS_AT_ONCE):
            some = slice(first, first + _OWNERS_AT_ONCE)
            matrices, targets, counts = self._totals(starts[some], sizes[some], vectors, rows, ratings)
            owner = owners[starts[some]]
            sums[owner, :n] += matrices[:, self.half[0], self.half[1]]
            sums[owner, n:-1] += targets
            sums[owner, -1] += counts

    def fit(self, starts: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        """The vectors of owners whose ratings begin at ``starts`` (which ends with the number of ratings).

        Owners with fewer ratings than a vector has numbers are solved by a system of the size of their ratings: with A for the shared
        matrix and the regularization, V for the vectors, W for the weights and t for the targets, ``(A + V'WV)^-1 V't`` equals
        ``A^-1 V' (W^-1 + V A^-1 V')^-1 W^-1 t``.
        """
        out, sizes, shared = np.zeros((len(starts) - 1, self.rank)), np.diff(starts), self.shared(vectors)
        small = self.reg >= 1e-6 and (not self.implicit or (self.alpha > 0 and (ratings > 0).all()))
        few = sizes < (self.rank if small else 0)
        for size in np.unique(sizes[few]):
            root = np.linalg.cholesky(np.linalg.inv(shared + self.reg * size * np.eye(self.rank)))
            turned, same = vectors @ root, np.flatnonzero(sizes == size)
            for first in range(0, len(same), max(1, _ROWS_AT_ONCE // size)):
                some = same[first:first + max(1, _ROWS_AT_ONCE // size)]
                at = starts[some][:, None] + np.arange(size)
                weight, target, _ = self._parts(ratings[at])
                v = turned.take(rows[at].ravel(), axis=0).reshape(len(some), size, self.rank)
                system = v @ v.transpose(0, 2, 1)
                system[:, range(size), range(size)] += 1 / weight
                out[some] = (_solved(system, target / weight)[:, None, :] @ v)[:, 0] @ root.T
        many = np.flatnonzero(~few)
        many = many[np.argsort(sizes[many], kind="stable")]  # alike ones together
        for first in range(0, len(many), _OWNERS_AT_ONCE):
            some = many[first:first + _OWNERS_AT_ONCE]
            out[some] = self._vectors(*self._totals(starts[some], sizes[some], vectors, rows, ratings), shared)
        return out

    def _vectors(self, matrices: np.ndarray, targets: np.ndarray, counts: np.ndarray, shared: np.ndarray) -> np.ndarray:
        matrices += shared
        matrices[:, range(self.rank), range(self.rank)] += np.maximum(self.reg * counts[:, None], 1e-9)
        return np.linalg.solve(matrices, targets[:, :, None])[:, :, 0]

    def solve(self, sums: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """The vectors that ``sums`` describe; ``shared`` is the matrix common to all (zero for explicit ratings)."""
        out = np.zeros((len(sums), self.rank))
        n = len(self.half[0])
        for at in range(0, len(sums), _ROWS_AT_ONCE):
            part = sums[at:at + _ROWS_AT_ONCE].astype(np.float64)
            matrix = np.zeros((len(part), self.rank, self.rank))
            matrix[:, self.half[0], self.half[1]] = matrix[:, self.half[1], self.half[0]] = part[:, :n]
            out[at:at + _ROWS_AT_ONCE] = self._vectors(matrix, part[:, n:-1], part[:, -1], shared)
        return out

    def shared(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.T @ vectors if self.implicit else np.zeros((self.rank, self.rank))


def _lists(table: pa.RecordBatch, row: int) -> list[np.ndarray]:
    return [table.column(c)[row].values.to_numpy() for c in ("user_ids", "starts", "items", "ratings", "by_item")]


def _block(item_ids: np.ndarray):
    """One block of ratings as compressed sparse rows; items become their places in ``item_ids``."""
    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("user_id", "ascending"), ("item_id", "ascending"), ("rating", "ascending")])
        users, starts = np.unique(rows["user_id"].to_numpy(), return_index=True)
        items = np.searchsorted(item_ids, rows["item_id"].to_numpy()).astype(np.int32)
        return pa.table({"user_ids": [users], "starts": [np.append(starts, len(rows)).astype(np.int32)],
                         "items": [items], "ratings": [rows["rating"].to_numpy()],
                         "by_item": [np.argsort(items, kind="stable").astype(np.int32)],
                         "heavy": [rows["parts"][0].as_py() > 1], "first": [rows["parts"][0].as_py() == 1 or rows["part"][0].as_py() == 0],
                         "task": rows["task"][:1]})
    return pack


def rating_blocks(train: DataFrame, item_ids: np.ndarray, part_rows: int) -> DataFrame:
    """Deal ratings into blocks of about ``part_rows``: whole users, or parts of one user with more than that."""
    counts = train.groupBy("user_id").count()
    heavy = counts.where(F.col("count") > part_rows).select("user_id", F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    rows = train.count()
    blocks = max(1, ceil(rows / part_rows))
    # At most one user in part_rows ratings is heavy, so the table of them is small.
    dealt = train.join(F.broadcast(heavy), "user_id", "left").fillna(1, ["parts"])
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("item_id"), F.col("parts"))).otherwise(F.pmod(F.xxhash64("user_id"), F.lit(blocks)))
    owner = F.when(F.col("parts") > 1, F.col("user_id"))
    # Each task brings equations for the whole catalog, so there are no more tasks than run at once or hold TASK_ROWS each.
    tasks = min(2 * blocks, max(default_parallelism(train.sparkSession), ceil(rows / TASK_ROWS)))
    task = F.pmod(F.col("part") + F.coalesce("owner", F.lit(0)), F.lit(tasks)).cast("int")
    packed = dealt.withColumns({"part": part, "owner": owner}).withColumn("task", task).groupBy("owner", "part").applyInArrow(_block(item_ids), _BLOCK)
    # The blocks are few bytes but much work: they are dealt out one by one, so that every task gets as many.
    return packed.repartitionById(tasks, "task")


def _owners(starts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def _user_vectors(eq: Equations, items: np.ndarray, known: dict[int, np.ndarray], block: list[np.ndarray]) -> np.ndarray:
    """The vectors of a block's users: solved here, or ``known`` for a heavy user."""
    users, starts, rated, ratings, _ = block
    if int(users[0]) in known:
        return known[int(users[0])][None, :]
    return eq.fit(starts, items, rated, ratings)


def _heavy_sums(eq: Equations, items: np.ndarray):
    """The sums of each part of a heavy user."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                users, starts, rated, ratings, _ = _lists(batch, row)
                sums = np.zeros((1, _width(eq.rank)))
                eq.add(sums, _owners(starts), items, rated, ratings)
                yield pa.RecordBatch.from_pydict({"user_id": users[:1], "sums": [sums[0]]})
    return add


def _item_shares(eq: Equations, items: np.ndarray, known: dict[int, np.ndarray]):
    """Solve the users of each block and add up what they bring to the equations of items: one row per group of items."""
    schema = pa.schema([("group", pa.int32()), ("task", pa.int32()), ("items", pa.list_(pa.int32())),
                        ("sums", pa.binary()), ("shared", pa.list_(pa.float64()))])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, shared = np.zeros((len(items), _width(eq.rank)), np.float32), np.zeros((eq.rank, eq.rank))
        for batch in batches:
            for row in range(len(batch)):
                block = _lists(batch, row)
                vectors = _user_vectors(eq, items, known, block)
                order = block[4]
                # The sums are sent in single precision, so they are worked out in it.
                eq.add(sums, block[2][order], vectors.astype(np.float32), _owners(block[1])[order], block[3][order])
                if batch.column("first")[row].as_py():
                    shared += eq.shared(vectors)
        touched = sums.any(axis=1)
        for group in range(ceil(len(items) / ITEMS_AT_ONCE)):
            own = np.flatnonzero(touched[group * ITEMS_AT_ONCE:(group + 1) * ITEMS_AT_ONCE])
            yield pa.RecordBatch.from_pydict({
                "group": [group], "task": [TaskContext.get().partitionId()], "items": [own.astype(np.int32)],
                "sums": [sums[group * ITEMS_AT_ONCE + own].tobytes()], "shared": [shared.ravel()]}, schema)
    return share


def _solved_items(eq: Equations, n_items: int):
    """Add up the shares of all tasks for one group of items, always in the same order, and solve them."""
    def solve(shares: pa.Table) -> pa.Table:
        shares = shares.sort_by("task")
        group = shares["group"][0].as_py()
        sums = np.zeros((min(ITEMS_AT_ONCE, n_items - group * ITEMS_AT_ONCE), _width(eq.rank)))
        shared = np.zeros(eq.rank * eq.rank)
        for items, part, more in zip(shares["items"], shares["sums"], shares["shared"]):
            sums[items.values.to_numpy()] += np.frombuffer(part.as_py(), np.float32).reshape(-1, sums.shape[1])
            shared += more.values.to_numpy()
        vectors = eq.solve(sums, shared.reshape(eq.rank, eq.rank))
        return pa.table({"group": pa.array([group], pa.int32()), "vectors": [vectors.ravel()]})
    return solve


def _user_rows(eq: Equations, items: np.ndarray, known: dict[int, np.ndarray]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                if batch.column("first")[row].as_py():
                    block = _lists(batch, row)
                    vectors = _user_vectors(eq, items, known, block)
                    ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * eq.rank)
                    yield pa.RecordBatch.from_pydict({"user_id": block[0], "features": pa.ListArray.from_arrays(ends, vectors.ravel())})
    return rows


def _saved(spark: SparkSession, folder: str, item_ids: np.ndarray) -> tuple[int, np.ndarray | None]:
    """The last saved iteration and its item vectors."""
    done = max((int(path.rsplit("-", 1)[1]) for path in written_folders(spark, f"{folder}/iteration-*")), default=0)
    if not done:
        return 0, None
    rows = spark.read.parquet(f"{folder}/iteration-{done}").toArrow().sort_by("item_id")
    if not np.array_equal(rows["item_id"].to_numpy(), item_ids):
        raise ValueError(f"{folder} holds vectors of other items")
    return done, rows["features"].combine_chunks().flatten().to_numpy().reshape(len(item_ids), -1)


def spread_als(train: DataFrame, rank: int = 20, iterations: int = 100, reg: float = 0.01, seed: int = 0, implicit: bool = False,
               alpha: float = 0.01, part_rows: int = 1_000_000, folder: str | None = None, save_every: int = 10) -> tuple[DataFrame, DataFrame]:
    """Return user and item factors of ``user_id, item_id, rating`` rows, none of them null.

    The model is that of Spark ML's ``ALS`` with the same options: regularization grows with a vector's number of ratings;
    in implicit mode each pair must occur once.  With ``folder``, item vectors are saved there after every ``save_every`` iterations,
    and a later call with the same ratings and options goes on from the last ones.
    """
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    train = train.select(F.col("user_id").cast("long").alias("user_id"), F.col("item_id").cast("long").alias("item_id"),
                         F.col("rating").cast("double").alias("rating"))
    items = train.select("item_id").distinct()
    n_items = items.count()
    if not catalog_fits(n_items, rank):
        raise ValueError(f"{n_items} items of rank {rank} are too many for a catalog held by each task")
    item_ids = np.sort(items.toArrow()["item_id"].to_numpy())
    eq = Equations(rank, reg, implicit, alpha)
    done, vectors = _saved(spark, folder, item_ids) if folder else (0, None)
    if vectors is None:
        # Ratings are mostly positive: vectors that start on one side of zero need fewer iterations.
        vectors = np.abs(np.random.default_rng(seed).normal(size=(n_items, rank)))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    blocks = rating_blocks(train, item_ids, part_rows).checkpoint()
    heavy = blocks.where("heavy")
    any_heavy = not heavy.isEmpty()

    def heavy_users() -> dict[int, np.ndarray]:
        """Vectors of the users that have more than ``part_rows`` ratings, so few that the driver can solve them."""
        sums = {}
        for r in heavy.mapInArrow(_heavy_sums(eq, vectors), "user_id long, sums array<double>").collect() if any_heavy else []:
            sums[r.user_id] = sums.get(r.user_id, 0) + np.array(r.sums)
        return dict(zip(sums, eq.solve(np.array(list(sums.values())), eq.shared(vectors)))) if sums else {}

    for iteration in range(done + 1, iterations + 1 if n_items else 0):
        shares = blocks.mapInArrow(_item_shares(eq, vectors, heavy_users()), "group int, task int, items array<int>, sums binary, shared array<double>")
        with shuffles_freed(spark):
            solved = shares.groupBy("group").applyInArrow(_solved_items(eq, n_items), "group int, vectors array<double>").toArrow().sort_by("group")
        vectors = solved["vectors"].combine_chunks().flatten().to_numpy().reshape(n_items, rank)
        if folder and iteration % save_every == 0:
            stored(_item_table(spark, item_ids, vectors), f"{folder}/iteration-{iteration}")
    users = blocks.mapInArrow(_user_rows(eq, vectors, heavy_users()), "user_id long, features array<double>")
    return users, _item_table(spark, item_ids, vectors)


def _item_table(spark: SparkSession, item_ids: np.ndarray, vectors: np.ndarray) -> DataFrame:
    features = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), max(1, vectors.shape[1])).cast(pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"item_id": pa.array(item_ids, pa.int64()), "features": features}))
