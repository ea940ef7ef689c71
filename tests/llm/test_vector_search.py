"""Exact top-k against a full comparison."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankwise.llm.vector_search import nearest_vectors, quantized


@pytest.mark.parametrize("shard_rows,queries_at_once", [(8192, 4096), (300, 20)])
def test_matches_a_full_comparison(spark, shard_rows, queries_at_once):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    data = centres[rng.integers(0, 6, 1500)] + rng.normal(size=(1500, 8)) * 0.3
    data[100:400] = data[100]  # one very common vector
    whole = np.floor(data.astype(np.float32).astype(float) * 64)
    rows = [(i, [float(x) for x in v.astype(np.float32)]) for i, v in enumerate(data)]
    odd = [(1500, None), (1520, [1.0, None] + [0.0] * 6), (1540, [float("nan")] * 8), (1560, [float("inf")] * 8), (1580, [1.0, 2.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>")
    table = table.select("vec_id", quantized(F.col("embedding")).alias("vector"))
    got = defaultdict(list)
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, 20, shard_rows, queries_at_once).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    scores = whole @ whole.T
    want = {}
    for q in range(0, 1500, 20):
        order = [i for i in np.lexsort((np.arange(1500), -scores[q])) if i != q][:20]
        want[q] = [(n + 1, i, int(scores[q, i])) for n, i in enumerate(order)]
    assert got == want


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id long, vector array<double>")
    rows = nearest_vectors(table, F.col("vec_id") == 0).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in sorted(rows)] == [(0, 1, 1, 2), (0, 2, 2, 2)]
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_vectors_without_components_are_all_alike(spark):
    table = spark.createDataFrame([(i, []) for i in range(200)] + [(200, [1.0])], "vec_id long, vector array<double>")
    rows = nearest_vectors(table, F.col("vec_id") == 3, 5).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(rows)] == [(1, 0, 0), (2, 1, 0), (3, 2, 0), (4, 4, 0), (5, 5, 0)]
