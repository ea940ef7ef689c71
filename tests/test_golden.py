"""A case small enough to check by hand: six users, five catalog items, all three protocols."""

from __future__ import annotations

import pytest

from rankwise.operators.metrics import error_report
from rankwise.operators.prepare import dedupe_ratings
from rankwise.operators.scoring import join_actual_predicted, score_with_factors
from rankwise.operators.topk import unseen_pairs
from rankwise.plans.evaluation import (catalog_per_user, catalog_report, catalog_users, heldout_per_user,
                                       heldout_report, supplied_per_user, supplied_report)

USERS = [(1, [2.0, 1.0]), (2, [1.0, 3.0]), (3, [1.0, 4.0]), (4, [3.0, 1.0]), (6, [2.0, 3.0])]
ITEMS = [(10, [1.0, 0.0]), (20, [0.0, 1.0]), (30, [1.0, 1.0]), (40, [0.5, 0.25]), (50, [0.25, 1.5])]
TRAIN = [(1, 10, 5.0), (2, 20, 4.0), (2, 30, 2.0), (2, 40, 3.0), (3, 50, 3.0), (4, 10, 2.0), (6, 30, 4.0)]
TEST = [(1, 20, 4.0), (1, 30, 3.5), (1, 40, 1.0), (1, 99, 5.0), (2, 10, 5.0), (3, 10, 0.0), (5, 10, 4.0),
        (6, 99, 4.0)]

EXPECTED = {  # k: ndcg/precision for held-out, catalog, supplied
    1: (0.625000, 0.333333, 0.437500, 0.250000, 0.175000, 0.200000),
    2: (0.555131, 0.333333, 0.597348, 0.250000, 0.238939, 0.200000),
    3: (0.637979, 0.444444, 0.613605, 0.166667, 0.245442, 0.133333),
}


@pytest.fixture(scope="module")
def case(spark):
    uf = spark.createDataFrame(USERS, "user_id bigint, features array<double>")
    itf = spark.createDataFrame(ITEMS, "item_id bigint, features array<double>")
    train = spark.createDataFrame(TRAIN, "user_id bigint, item_id bigint, rating double")
    test = spark.createDataFrame(TEST, "user_id bigint, item_id bigint, rating double")
    return uf, itf, train, test


def _values(report):
    return {(r["metric"], r["k"]): r["value"] for r in report.collect()}


def test_errors(case):
    uf, itf, _, test = case
    labelled = join_actual_predicted(test, uf, itf)
    assert labelled.count() == 5
    errors = {r["metric"]: r["value"] for r in error_report(labelled).collect()}
    assert errors["mse"] == pytest.approx(5.2625)
    assert errors["mae"] == pytest.approx(1.75)


def test_three_protocols(case):
    uf, itf, train, test = case
    held = _values(heldout_report(join_actual_predicted(test, uf, itf), 1, 3))
    cat = _values(catalog_report(catalog_per_user(catalog_users(train, test), uf, itf, train, test, 1, 3), 1, 3))
    users = uf.select("user_id")
    scores = score_with_factors(unseen_pairs(users, itf, train), uf, itf)
    sup = _values(supplied_report(scores, dedupe_ratings(test, None), 1, 3))
    for k, want in EXPECTED.items():
        got = (held[("ndcg", k)], held[("precision", k)], cat[("ndcg", k)], cat[("precision", k)],
               sup[("ndcg", k)], sup[("precision", k)])
        assert got == pytest.approx(want, abs=1e-6), k


def test_per_user_at_three(case):
    uf, itf, train, test = case
    held = {r["user_id"]: (r["ndcg"], r["precision"])
            for r in heldout_per_user(join_actual_predicted(test, uf, itf), 3, 3).collect()}
    assert held[1] == pytest.approx((0.913938, 0.333333), abs=1e-6)
    assert held[2] == pytest.approx((1.0, 1.0))
    assert held[3][0] is None and held[3][1] == 0.0
    assert set(held) == {1, 2, 3}
    cat = {r["user_id"]: (r["ndcg"], r["precision"])
           for r in catalog_per_user(catalog_users(train, test), uf, itf, train, test, 3, 3).collect()}
    assert set(cat) == {1, 2, 3, 6}
    assert cat[1] == pytest.approx((0.596280, 0.333333), abs=1e-6)
    assert cat[2] == pytest.approx((0.630930, 0.333333), abs=1e-6)
    assert cat[3][0] is None and cat[6][0] is None and cat[3][1] == 0.0 and cat[6][1] == 0.0
    scores = score_with_factors(unseen_pairs(uf.select("user_id"), itf, train), uf, itf)
    sup = {r["user_id"]: (r["ndcg"], r["precision"])
           for r in supplied_per_user(scores, dedupe_ratings(test, None), 3, 3).collect()}
    assert set(sup) == {1, 2, 3, 4, 6}
    assert sup[1] == pytest.approx((0.596280, 0.333333), abs=1e-6)
    assert sup[4][0] is None and sup[4][1] == 0.0


def test_unseen_candidates_exclude_train(case):
    uf, itf, train, test = case
    pairs = {(r["user_id"], r["item_id"]) for r in unseen_pairs(catalog_users(train, test), itf, train).collect()}
    trained = {(u, i) for u, i, _ in TRAIN}
    assert not pairs & trained
    assert len(pairs) == 4 * 5 - 1 - 3 - 1 - 1
    assert all(i != 99 for _, i in pairs)
