"""Say which of a user's own ratings speak most for what is recommended to them.

With the item vectors fixed, the vector fitted to a user's ratings is a weighted sum over the items
they rated.  Its score for a recommended item therefore splits into one contribution per rated item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.operators.fold_in import finite_ratings, usable_items
from rankwise.operators.ranking import check_k

_COLUMNS = ("user_id bigint, item_id bigint, position int, reason int, rated_id bigint, "
            "contribution double, explained double")


def _reasons(rank: int, reg: float, reasons: int):
    """Explain the ``list`` of each user, one per row, by the items that they ``rated``."""
    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries(lists: pa.ListArray, *names: str) -> list[np.ndarray]:
            """Where the entries of each row begin and end, their vectors and other fields."""
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            fields = dict(zip((f.name for f in lists.type.value_type), lists.flatten().flatten()))
            vectors = pc.fill_null(fields["features"].flatten(), 0.0).to_numpy(zero_copy_only=False).reshape(-1, rank)
            return [ends, vectors, *(fields[name].to_numpy(zero_copy_only=False) for name in names)]

        for batch in batches:
            starts, vectors, rated_ids, ratings, counts = entries(batch.column("rated"), "item_id", "rating", "n")
            firsts, wanted, item_ids, positions = entries(batch.column("list"), "item_id", "position")
            found = []
            for row, user_id in enumerate(batch.column("user_id").to_numpy()):
                own, to = slice(*starts[row:row + 2]), slice(*firsts[row:row + 2])
                v, n = vectors[own], counts[own]
                # What a rating of 1 for each direction adds to the score of every recommended item.
                weights = np.linalg.solve(v.T @ (v * n[:, None]) + reg * n.sum() * np.eye(rank), wanted[to].T)
                parts = np.round(ratings[own][:, None] * (v @ weights), 9).T + 0.0
                best = np.argsort(-parts, axis=1, kind="stable")[:, :reasons]
                each = np.repeat(np.arange(len(best)), best.shape[1])
                found.append((np.full(len(each), user_id), item_ids[to][each], positions[to][each], np.tile(np.arange(best.shape[1]) + 1, len(best)),
                              rated_ids[own][best.ravel()], parts[each, best.ravel()], (ratings[own] @ v @ weights)[each]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column), kind) for column, kind in zip(zip(*found), (
                        pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.float64(), pa.float64()))],
                    ["user_id", "item_id", "position", "reason", "rated_id", "contribution", "explained"])
    return explain


def explain_recommendations(recommendations: DataFrame, ratings: DataFrame, item_factors: DataFrame,
                            reasons: int = 3, reg: float = 0.01) -> DataFrame:
    """Each recommendation's ``reasons`` rated items with the highest contribution, ties to the lower id.

    ``recommendations`` has a bounded list per user: user_id, item_id, position.  Ratings count when they are finite
    and their item has a vector; repeats add up.  Contributions are rounded to 9 decimals.  ``explained`` is the sum over
    all rated items: the score of the vector that ``fold_in.fit_users`` gives the user.  Users without ratings get no rows.
    """
    check_k(reasons)
    if not reg > 0:
        raise ValueError(f"regularization must be above 0, got {reg}")
    items, rank = usable_items(item_factors)
    if rank is None:
        return recommendations.sparkSession.createDataFrame([], _COLUMNS)
    lists = recommendations.join(items, "item_id").groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "item_id", "features"))).alias("list"))
    # One row per user and item, so that no user has more entries than the catalog has items.
    rated = finite_ratings(ratings).groupBy("user_id", "item_id").agg(F.sum("rating").alias("rating"), F.count(F.lit(1)).alias("n"))
    # Ratings are brought together before they get their vectors, which are many times as long.
    rated = rated.repartition("user_id").join(items, "item_id").groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "rating", "n", "features"))).alias("rated"))
    return rated.join(lists, "user_id").mapInArrow(_reasons(rank, reg, reasons), _COLUMNS)
