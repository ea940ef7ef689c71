"""Edge cases of the metric and scoring definitions."""

from __future__ import annotations

import pytest

from rankwise.operators.prepare import dedupe_ratings
from rankwise.operators.ranking import top_k_by_prediction
from rankwise.operators.scoring import join_actual_predicted, predict_pairs, score_with_factors
from rankwise.operators.ranking import group_supplied_scores
from rankwise.plans.evaluation import catalog_per_user, catalog_users, heldout_report, supplied_report

FACTORS = "user_id bigint, features array<double>"
ITEMS = "item_id bigint, features array<double>"
RATINGS = "user_id bigint, item_id bigint, rating double"


def test_ties_go_to_lower_item(spark):
    df = spark.createDataFrame([(1, 7, 1.0, 0.5), (1, 3, 2.0, 0.5)],
                               "user_id bigint, item_id bigint, rating double, prediction double")
    rows = top_k_by_prediction(df, 2).orderBy("position").collect()
    assert [r["item_id"] for r in rows] == [3, 7]


def test_dedupe_without_order_keeps_highest(spark):
    df = spark.createDataFrame([(1, 10, 2.0), (1, 10, 5.0)], RATINGS)
    assert [r["rating"] for r in dedupe_ratings(df, None).collect()] == [5.0]


def test_dedupe_latest_then_highest(spark):
    df = spark.createDataFrame(
        [(1, 10, 5.0, None), (1, 10, 2.0, "2020-01-02"), (1, 10, 3.0, "2020-01-01"),
         (2, 10, 1.0, None), (2, 10, 4.0, None)],
        "user_id bigint, item_id bigint, rating double, rated_at string").selectExpr(
        "user_id", "item_id", "rating", "cast(rated_at as timestamp) as rated_at")
    got = {r["user_id"]: r["rating"] for r in dedupe_ratings(df).collect()}
    assert got == {1: 2.0, 2: 4.0}
    again = dedupe_ratings(dedupe_ratings(df))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dedupe_ratings(df).collect()))


def test_repeated_test_pair_gives_m_rows(spark):
    uf = spark.createDataFrame([(1, [1.0])], FACTORS)
    itf = spark.createDataFrame([(10, [2.0])], ITEMS)
    test = spark.createDataFrame([(1, 10, 3.0), (1, 10, 3.0)], RATINGS)
    assert join_actual_predicted(test, uf, itf).count() == 2


def test_unknown_and_empty_vectors(spark):
    uf = spark.createDataFrame([(1, [1.0, 1.0]), (2, []), (3, None)], FACTORS)
    itf = spark.createDataFrame([(10, [2.0, 0.5])], ITEMS)
    pairs = spark.createDataFrame([(1, 10), (1, 99), (2, 10), (3, 10), (4, 10), (1, 10)],
                                  "user_id bigint, item_id bigint")
    assert [(r["user_id"], r["prediction"]) for r in predict_pairs(pairs, uf, itf).collect()] == [(1, 2.5)]
    scored = score_with_factors(pairs, uf, itf).collect()
    assert len(scored) == 6
    assert sorted((r["user_id"], r["item_id"], r["prediction"]) for r in scored if r["prediction"] is not None) \
        == [(1, 10, 2.5), (1, 10, 2.5)]
    with_default = score_with_factors(pairs, uf, itf, default=0.0).collect()
    assert sum(1 for r in with_default if r["prediction"] == 0.0) == 4


def test_unequal_lengths_raise(spark):
    uf = spark.createDataFrame([(1, [1.0, 1.0])], FACTORS)
    itf = spark.createDataFrame([(10, [2.0, 0.5, 1.0])], ITEMS)
    pairs = spark.createDataFrame([(1, 10)], "user_id bigint, item_id bigint")
    with pytest.raises(Exception):
        score_with_factors(pairs, uf, itf).collect()


def test_user_who_trained_on_everything(spark):
    uf = spark.createDataFrame([(1, [1.0]), (2, [1.0])], FACTORS)
    itf = spark.createDataFrame([(10, [1.0]), (20, [2.0])], ITEMS)
    train = spark.createDataFrame([(1, 10, 4.0), (1, 20, 4.0), (2, 10, 4.0)], RATINGS)
    test = spark.createDataFrame([(1, 10, 5.0), (2, 20, 4.0)], RATINGS)
    rows = {r["user_id"]: r for r in catalog_per_user(catalog_users(train, test), uf, itf, train, test,
                                                      10, 10).collect()}
    assert rows[1]["precision"] == 0.0 and rows[1]["ndcg"] is None
    assert rows[2]["ndcg"] == pytest.approx(1.0) and rows[2]["precision"] == pytest.approx(0.1)


def test_negative_ratings_rank_after_unrated_zeros(spark):
    # Three candidates: one unrated (gain 0) and a negative test rating, ranked last in the ideal.
    uf = spark.createDataFrame([(1, [1.0])], FACTORS)
    itf = spark.createDataFrame([(10, [3.0]), (20, [2.0]), (30, [1.0]), (40, [0.0])], ITEMS)
    train = spark.createDataFrame([(1, 40, 1.0)], RATINGS)
    test = spark.createDataFrame([(1, 10, -1.0), (1, 30, 2.0)], RATINGS)
    row = catalog_per_user(catalog_users(train, test), uf, itf, train, test, 3, 3).collect()[0]
    import math
    dcg = -1.0 / math.log2(2) + 0.0 + 2.0 / math.log2(4)
    ideal = 2.0 / math.log2(2) + 0.0 - 1.0 / math.log2(4)
    assert row["dcg"] == pytest.approx(dcg) and row["ideal_dcg"] == pytest.approx(ideal)


def test_empty_test_gives_null_values(spark):
    uf = spark.createDataFrame([(1, [1.0])], FACTORS)
    itf = spark.createDataFrame([(10, [1.0])], ITEMS)
    empty = spark.createDataFrame([], RATINGS)
    report = heldout_report(join_actual_predicted(empty, uf, itf), 1, 3).collect()
    assert len(report) == 6 and all(r["value"] is None for r in report)


def test_grouped_and_flat_scores_agree(spark):
    scores = spark.createDataFrame([(1, 10, 0.9), (1, 20, 0.8), (1, 20, 0.8), (2, 10, float("nan")), (2, 30, 0.1)],
                                   "user_id bigint, item_id bigint, prediction double")
    truth = spark.createDataFrame([(1, 20, 4.0), (2, 30, 5.0)], RATINGS)
    flat = sorted(map(tuple, supplied_report(scores, truth, 1, 3).collect()))
    grouped = sorted(map(tuple, supplied_report(group_supplied_scores(scores), truth, 1, 3).collect()))
    assert flat == grouped


def test_empty_test_gives_null_catalog_values(spark):
    from rankwise.plans.evaluation import catalog_report

    uf = spark.createDataFrame([(1, [1.0])], FACTORS)
    itf = spark.createDataFrame([(10, [1.0]), (20, [2.0])], ITEMS)
    train = spark.createDataFrame([(1, 10, 4.0)], RATINGS)
    empty = spark.createDataFrame([], RATINGS)
    per_user = catalog_per_user(catalog_users(train, empty), uf, itf, train, empty, 1, 3)
    report = catalog_report(per_user, 1, 3).collect()
    assert len(report) == 6 and all(r["value"] is None for r in report)
