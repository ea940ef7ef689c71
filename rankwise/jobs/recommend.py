"""Recommendation jobs: nightly batches, request subsets, trained models, pair predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.jobs import output_dir
from rankwise.jobs.prepare import valid_ratings
from rankwise.operators import prepare as prep
from rankwise.operators.als import AlsParams, factor_sides
from rankwise.operators.explain import explain_recommendations as _explain
from rankwise.operators.fold_in import predict_with_new_users
from rankwise.plans import recommend as rec
from rankwise.plans.audit import audit_recommendations, best_supplied
from rankwise.session import stored
from rankwise.sources.tables import item_factors, read_table, user_factors

IMPLICIT = AlsParams(rank=20, iterations=100, reg=0.01, seed=0, implicit=True, alpha=0.01)
EXPLICIT = AlsParams(rank=20, iterations=100, reg=0.01, seed=0)


def _write(df: DataFrame, path: str) -> DataFrame:
    return stored(df, path)


def _positions(df: DataFrame) -> DataFrame:
    return df.select("user_id", "item_id", "prediction", F.col("position").cast("int"))


def batch_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 unrated items for every user with a usable stored vector; replaces the previous table."""
    recs = rec.batch_recommendations(read_table(spark, data_dir, "ratings"), user_factors(spark, data_dir),
                                     item_factors(spark, data_dir), 10)
    return _positions(_write(recs, output_dir(spark, "batch_recommendations", data_dir)))


def recommend_for_user_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 unrated items for the distinct users of the request table that have a usable vector."""
    recs = rec.recommend_for_users(read_table(spark, data_dir, "qualifying_pairs"),
                                   read_table(spark, data_dir, "ratings"), user_factors(spark, data_dir),
                                   item_factors(spark, data_dir), 10)
    return _positions(recs)


_REC_CTES = """
uv as (select user_id, features as uf from user_vectors where features is not null and len(features) > 0),
iv as (select item_id, features as itf from item_vectors where features is not null and len(features) > 0),
rated as (select distinct user_id, item_id from ratings where item_id is not null),
cand as (select uv.user_id, iv.item_id, list_sum(list_transform(list_zip(uv.uf, iv.itf), lambda x: x[1] * x[2])) as prediction
         from {users} u join uv using (user_id) cross join iv
         left join rated r on r.user_id = uv.user_id and r.item_id = iv.item_id
         where r.user_id is null)
"""

_REC_SELECT = """
select user_id, item_id, prediction, position::int as position from (
  select *, row_number() over (partition by user_id order by prediction desc, item_id asc) as position
  from cand) where position <= 10
"""

BATCH_RECOMMENDATIONS_SQL = ("with all_users as (select distinct user_id from user_vectors), "
                             + _REC_CTES.format(users="all_users") + _REC_SELECT)
RECOMMEND_FOR_USER_SUBSET_SQL = ("with req as (select distinct user_id from qualifying_pairs), "
                                 + _REC_CTES.format(users="req") + _REC_SELECT)


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items nearest to each item by the angle between their stored vectors."""
    return rec.similar_items(item_factors(spark, data_dir), 10)


SIMILAR_ITEMS_SQL = """
with items as (
  select item_id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) as length from item_vectors
  where len(features) > 0 and len(list_filter(features, lambda x: x is null or isnan(x) or isinf(x))) = 0),
pairs as (
  select a.item_id, b.item_id as similar_id,
         round(list_sum(list_transform(list_zip(a.features, b.features), lambda x: x[1] * x[2]))
               / (a.length * b.length), 9) as similarity
  from items a join items b on a.item_id <> b.item_id where a.length > 0 and b.length > 0)
select item_id, position::int as position, similar_id, similarity from (
  select *, row_number() over (partition by item_id order by similarity desc, similar_id) as position from pairs)
where position <= 10
"""


def trained_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit ALS on all interactions, then each user's top 10 items not yet interacted with."""
    out = output_dir(spark, "trained_recommendations", data_dir)
    interactions = prep.to_implicit_ratings(read_table(spark, data_dir, "ratings"))
    users, items = rec.train_factors(interactions, IMPLICIT)
    factors = stored(factor_sides(users, items), f"{out}/factors", "side")
    users = factors.where(F.col("side") == "user").select(F.col("id").alias("user_id"), "features")
    items = factors.where(F.col("side") == "item").select(F.col("id").alias("item_id"), "features")
    recs = rec.recommend_with_model(interactions, users, items, 10)
    return _positions(_write(recs, f"{out}/recommendations"))


def trained_pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ALS on all valid ratings, then a prediction for every requested row (NULL if unknown)."""
    out = output_dir(spark, "trained_pair_predictions", data_dir)
    users, items = rec.train_factors(valid_ratings(spark, data_dir), EXPLICIT)
    factors = stored(factor_sides(users, items), f"{out}/factors", "side")
    users = factors.where(F.col("side") == "user").select(F.col("id").alias("user_id"), "features")
    items = factors.where(F.col("side") == "item").select(F.col("id").alias("item_id"), "features")
    preds = rec.predict_requested(read_table(spark, data_dir, "qualifying_pairs"), users, items)
    return _write(preds, f"{out}/predictions")


def fold_in_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all requested pairs; users who joined after training get a vector fitted to their own ratings."""
    return predict_with_new_users(read_table(spark, data_dir, "qualifying_pairs"), read_table(spark, data_dir, "ratings"),
                                  user_factors(spark, data_dir), item_factors(spark, data_dir))


def _nightly_lists(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    recs = rec.batch_recommendations(read_table(spark, data_dir, "ratings"), user_factors(spark, data_dir),
                                     item_factors(spark, data_dir), 10)
    return _write(recs, f"{output_dir(spark, job, data_dir)}/lists")


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every nightly recommendation, the three of the user's own ratings that speak most for it."""
    lists = _nightly_lists(spark, data_dir, "explain_recommendations")
    return _explain(lists, read_table(spark, data_dir, "ratings"), item_factors(spark, data_dir))


def recommendation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, concentration, popularity and variety of the stored model's lists and an outside recommender's."""
    items = item_factors(spark, data_dir)
    outside = best_supplied(read_table(spark, data_dir, "external_lists"), items, 10)
    lists = {"stored": _nightly_lists(spark, data_dir, "recommendation_audit"),
             "outside": _write(outside, f"{output_dir(spark, 'recommendation_audit', data_dir)}/outside")}
    return audit_recommendations(lists, read_table(spark, data_dir, "ratings"), items)


RECOMMENDATION_AUDIT_SQL = f"""
with nightly as ({BATCH_RECOMMENDATIONS_SQL}),
entries as (select user_id, unnest(items) as entry from external_lists),
best as (select user_id, entry.item_id as item_id, max(entry.prediction) as prediction from entries
         where entry.item_id in (select item_id from item_vectors) and not isnan(entry.prediction) group by all),
lists as (
  select 'stored' as source, user_id, item_id from nightly
  union all
  select 'outside', user_id, item_id from best
  qualify row_number() over (partition by user_id order by prediction desc, item_id) <= 10),
sources as (select unnest(['stored', 'outside']) as source),
catalog as (select distinct item_id from item_vectors),
uses as (select s.source, c.item_id, count(l.user_id) as x from sources s cross join catalog c
         left join lists l on l.source = s.source and l.item_id = c.item_id group by all),
ranked as (select *, row_number() over (partition by source order by x) as i, count(*) over (partition by source) as n from uses),
spread as (select source, count_if(x > 0) / count(*) as coverage,
                  sum((2 * i - n - 1) * x) / nullif(any_value(n) * sum(x), 0) as gini from ranked group by source),
raters as (select item_id, count(distinct user_id) as users from ratings group by item_id),
seen as (select source, count(distinct user_id) as n_lists, avg(coalesce(users, 0)) as popularity
         from lists left join raters using (item_id) group by source),
vectors as (
  select item_id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) as length from item_vectors
  where len(features) > 0 and len(list_filter(features, lambda x: x is null or isnan(x) or isinf(x))) = 0),
listed as (select l.*, v.features, v.length from lists l join vectors v using (item_id) where v.length > 0),
apart as (
  select a.source, a.user_id, avg(1 - round(list_sum(list_transform(list_zip(a.features, b.features), lambda x: x[1] * x[2]))
                                            / (a.length * b.length), 9)) as variety
  from listed a join listed b on a.source = b.source and a.user_id = b.user_id and a.item_id < b.item_id group by all)
select source, coalesce(n_lists, 0) as n_lists, coverage, gini, popularity,
       (select avg(variety) from apart where apart.source = sources.source) as variety
from sources left join spread using (source) left join seen using (source)
"""
