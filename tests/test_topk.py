"""The blocked top-k against brute force, on random factors with many ties."""

from __future__ import annotations

import numpy as np
import pytest

from rankwise.operators import topk
from rankwise.operators.topk import pruned_top_k, recommend_top_k, top_k_rows, unseen_pairs
from rankwise.plans.recommend import similar_items


def _brute(users, ufac, items, ifac, seen, k):
    out = {}
    for u in users:
        cands = []
        for i in items:
            if (u, i) in seen:
                continue
            uv, iv = ufac.get(u), ifac.get(i)
            score = float(np.dot(uv, iv)) if uv and iv else 0.0
            cands.append((-score, i))
        cands.sort()
        out[u] = [(i, -s) for s, i in cands[:k]]
    return out


@pytest.mark.parametrize("seed,chunk_cells", [(0, 4 * 1024 * 1024), (1, 50)])
def test_blocked_equals_brute_force(spark, seed, chunk_cells):
    rng = np.random.default_rng(seed)
    users = list(range(1, 120))
    items = list(range(1000, 1090))
    # Eighths make the sums exact, and few distinct values make ties common.
    ufac = {u: [float(x) for x in rng.integers(-2, 3, 3) / 8.0] for u in users if u % 7}
    ifac = {i: [float(x) for x in rng.integers(-2, 3, 3) / 8.0] for i in items if i % 11}
    ifac.update({i: [] for i in items if i % 11 == 0})
    seen = {(u, i) for u in users for i in items if rng.random() < 0.3}
    seen |= {(5, i) for i in items}          # a user who saw everything
    seen |= {(6, i) for i in items[:-3]}     # fewer unseen items than k
    k = 7
    uf = spark.createDataFrame([(u, v) for u, v in ufac.items()], "user_id bigint, features array<double>")
    itf = spark.createDataFrame([(i, v) for i, v in ifac.items()], "item_id bigint, features array<double>")
    sdf = spark.createDataFrame(sorted(seen) + sorted(seen)[:50], "user_id bigint, item_id bigint")
    udf = spark.createDataFrame([(u,) for u in users], "user_id bigint")
    got = recommend_top_k(udf, uf, itf, sdf, k, user_rows=16, item_rows=32, chunk_cells=chunk_cells).collect()
    by_user = {}
    for r in sorted(got, key=lambda r: (r["user_id"], r["position"])):
        by_user.setdefault(r["user_id"], []).append((r["item_id"], r["prediction"]))
    want = _brute(users, ufac, items, {i: v for i, v in ifac.items() if v}, seen, k)
    for u in users:
        assert by_user.get(u, []) == want[u], u
    assert 5 not in by_user and 0 < len(by_user[6]) <= 3


def test_unseen_pairs_equal_difference(spark):
    users = [(u,) for u in range(1, 40)]
    items = [(i, [1.0]) for i in range(100, 170)]
    seen = [(u, i) for u in range(1, 40) for i in range(100, 170) if (u * i) % 5 == 0]
    got = unseen_pairs(spark.createDataFrame(users, "user_id bigint"),
                       spark.createDataFrame(items, "item_id bigint, features array<double>"),
                       spark.createDataFrame(seen, "user_id bigint, item_id bigint"), user_rows=8,
                       item_rows=16).collect()
    want = {(u, i) for (u,) in users for i, _ in items} - set(seen)
    assert len(got) == len(want) and {(r["user_id"], r["item_id"]) for r in got} == want


def test_kernel_ties_and_exclusions():
    scores = np.array([[1.0, 2.0, 2.0, 2.0, 0.5], [0.0, 0.0, 0.0, 0.0, 0.0], [0.0, 1.0, 1.0, 1.0, 1.0]])
    excluded_rows, excluded_cols = np.array([0, 1, 1, 1, 1]), np.array([2, 0, 1, 2, 3])
    rows, cols, pos = top_k_rows(scores, excluded_rows, excluded_cols, 3)
    assert list(zip(rows, cols, pos)) == [(0, 1, 1), (0, 3, 2), (0, 0, 3), (1, 4, 1),
                                          (2, 1, 1), (2, 2, 2), (2, 3, 3)]


def test_kernel_matches_full_sort():
    rng = np.random.default_rng(3)
    scores = rng.integers(-3, 4, (60, 40)) / 8.0
    scores[5] = 0.0
    scores[7, 3] = np.nan
    cells = [(r, c) for r in range(60) for c in range(40) if rng.random() < 0.2]
    er, ec = np.array([r for r, _ in cells]), np.array([c for _, c in cells])
    rows, cols, pos = top_k_rows(scores, er, ec, 6)
    blocked = set(cells)
    for r in range(60):
        key = lambda c: (-np.inf if np.isnan(scores[r, c]) else -scores[r, c], c)
        want = sorted((c for c in range(40) if (r, c) not in blocked), key=key)[:6]
        assert list(cols[rows == r]) == want, r
        assert list(pos[rows == r]) == list(range(1, len(want) + 1))


@pytest.mark.parametrize("chunk_cells", [100_000, 300])
def test_pruning_loses_nothing(monkeypatch, chunk_cells):
    monkeypatch.setattr(topk, "FIRST_ITEMS", 16)
    monkeypatch.setattr(topk, "MORE_ITEMS", 40)
    rng = np.random.default_rng(4)
    for case in range(60):
        users = rng.integers(-3, 4, (50, 4)) / 8.0
        items = rng.integers(-3, 4, (300, 4)) * (2.0 ** -rng.integers(0, 6, 300))[:, None]
        users[::9] = 0.0  # unknown users tie everywhere
        items[::11] = 0.0
        if case % 3 == 0:
            users, items = np.abs(users), -np.abs(items)  # no score above zero
        ids = np.sort(rng.choice(5000, 300, replace=False))
        cells = rng.random((50, 300)) < 0.3
        cells[3], cells[4, 5:] = True, True  # nothing left, and less than k left
        k, decimals = int(rng.integers(1, 30)), None if case % 2 else 1
        rows, found, scores, skipped = pruned_top_k(users, items, ids, np.nonzero(cells), k, chunk_cells, decimals)
        whole = users @ items.T
        whole = whole if decimals is None else np.round(whole, decimals)
        for u in range(50):
            best = sorted((-whole[u, i], ids[i]) for i in range(300) if not cells[u, i])[:k]
            assert [(-s, i) for s, i in zip(scores[rows == u], found[rows == u])] == best
        assert 0 <= skipped < 1


def test_short_items_are_never_scored():
    rng = np.random.default_rng(5)
    items = rng.normal(size=(20_000, 8)) / np.arange(1, 20_001)[:, None]
    none = np.zeros(0, np.int64)
    *_, skipped = pruned_top_k(rng.normal(size=(100, 8)), items, np.arange(20_000), (none, none), 10)
    assert skipped > 0.9


def test_different_lengths_fail(spark):
    uf = spark.createDataFrame([(1, [1.0, 2.0])], "user_id bigint, features array<double>")
    itf = spark.createDataFrame([(9, [1.0, 2.0, 3.0])], "item_id bigint, features array<double>")
    with pytest.raises(ValueError):
        recommend_top_k(uf.select("user_id"), uf, itf, uf.selectExpr("user_id", "9L as item_id").limit(0), 3)


def test_similar_items_ignore_length_and_unusable_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1e200, 0.0]), (3, [3.0, 3.0]), (4, [0.0, 5e-200]), (5, [0.0, 0.0]), (6, []), (7, None),
            (8, [1.0, None]), (9, [float("nan"), 1.0]), (10, [float("inf"), 1.0])]
    got = similar_items(spark.createDataFrame(rows, "item_id bigint, features array<double>"), 2).collect()
    half = round(0.5 ** 0.5, 9)
    assert sorted(map(tuple, got)) == [
        (1, 1, 2, 1.0), (1, 2, 3, half), (2, 1, 1, 1.0), (2, 2, 3, half),
        (3, 1, 1, half), (3, 2, 2, half), (4, 1, 3, half), (4, 2, 1, 0.0)]


def test_no_null_vectors_are_handed_to_the_blocks(spark):
    users = spark.createDataFrame([(1, [1.0]), (2, None)], "user_id long, features array<double>")
    seen = spark.createDataFrame([(1, 5), (2, 6)], "user_id long, item_id long")
    left = topk._left_side(users, seen, 2, 2, True)
    assert left.count() == 6 and left.where("features is null").count() == 0
