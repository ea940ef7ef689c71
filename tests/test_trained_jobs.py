"""Jobs that train a model and then recommend, predict or compare options."""

from __future__ import annotations

from rankwise.jobs import recommend
from rankwise.sources.tables import read_table


def test_trained_recommendations_are_new_to_their_users(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = recommend.trained_recommendations(spark, folder)
    ratings = read_table(spark, folder, "ratings").where("item_id is not null")
    assert got.join(ratings, ["user_id", "item_id"], "left_semi").count() == 0
    assert got.select("user_id").distinct().count() == ratings.select("user_id").distinct().count()
    assert {r.position for r in got.select("position").distinct().collect()} == set(range(1, 11))
    assert got.groupBy("user_id", "position").count().where("count > 1").count() == 0


def test_trained_predictions_cover_the_known_pairs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    valid = read_table(spark, folder, "ratings").where("item_id is not null and rating is not null and not isnan(rating)")
    known = (read_table(spark, folder, "qualifying_pairs").select("user_id", "item_id").distinct()
             .join(valid, "user_id", "left_semi").join(valid, "item_id", "left_semi"))
    got = {(r.user_id, r.item_id) for r in recommend.trained_pair_predictions(spark, folder).where("prediction is not null").collect()}
    assert got == {(r.user_id, r.item_id) for r in known.collect()}
