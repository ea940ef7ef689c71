"""Jobs that judge outside recommenders (flat scores or per-user lists) against known ratings.

Truth is every valid rating reduced to one per pair (latest rated_at, NULL
oldest, then highest rating).  Seen items are not removed from supplied
candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.jobs import output_dir
from rankwise.jobs.catalog import _sides
from rankwise.jobs.heldout import labelled_test
from rankwise.jobs.prepare import valid_ratings
from rankwise.jobs.sql import (DEDUPED, HELDOUT_CTES, JAP_CTES, SUPPLIED_REPORT, VALID, catalog_ctes,
                               supplied_ctes, with_ks)
from rankwise.operators import prepare as prep
from rankwise.operators import scoring
from rankwise.operators.ranking import flatten_supplied_lists as _flatten
from rankwise.operators.ranking import group_supplied_scores as _group
from rankwise.plans.evaluation import (CATALOG, HELD_OUT, SUPPLIED, catalog_per_user, catalog_users,
                                       heldout_per_user, supplied_per_user, supplied_report)
from rankwise.session import stored
from rankwise.sources.tables import item_factors, read_table, user_factors


def truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.dedupe_ratings(valid_ratings(spark, data_dir).select("user_id", "item_id", "rating", "rated_at"))


def flat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.usable_scores(read_table(spark, data_dir, "external_scores")).select(
        "user_id", "item_id", "prediction")


def list_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flatten(read_table(spark, data_dir, "external_lists")).select("user_id", "item_id", "prediction")


def stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outside candidates re-scored by the stored vectors; unscorable rows dropped."""
    rescored = scoring.score_with_factors(flat_scores(spark, data_dir).select("user_id", "item_id"),
                                          user_factors(spark, data_dir), item_factors(spark, data_dir))
    return rescored.where(F.col("prediction").isNotNull())


def flatten_supplied_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable list entry, with its 1-based stored position."""
    return _flatten(read_table(spark, data_dir, "external_lists"))


FLATTEN_SUPPLIED_LISTS_SQL = """
with e as (select user_id, unnest(items) as entry, generate_subscripts(items, 1) as list_position
           from external_lists)
select user_id, entry.item_id as item_id, entry.prediction as prediction, list_position::int as list_position
from e where entry.item_id is not null and entry.prediction is not null and not isnan(entry.prediction)
"""


def group_supplied_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranked list of usable scores per user (prediction descending, then item id)."""
    return _group(flat_scores(spark, data_dir))


GROUP_SUPPLIED_SCORES_SQL = """
select user_id, list({'item_id': item_id, 'prediction': prediction} order by prediction desc, item_id asc)
       as items
from external_scores where prediction is not null and not isnan(prediction)
group by user_id
"""


def label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable score row with the true rating of its pair, 0.0 when unrated."""
    return scoring.label_scores(flat_scores(spark, data_dir), truth(spark, data_dir))


LABEL_SCORES_SQL = f"""
with valid as ({VALID}), truth as ({DEDUPED.format(src="valid")})
select s.user_id, s.item_id, coalesce(t.rating, 0.0) as rating, s.prediction
from external_scores s left join truth t using (user_id, item_id)
where s.prediction is not null and not isnan(s.prediction)
"""


def supplied_sweep(spark: SparkSession, data_dir: str, scores: DataFrame, k_min: int = 1,
                   k_max: int = 20) -> DataFrame:
    return supplied_report(scores, truth(spark, data_dir), k_min, k_max)


def supplied_scores_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied NDCG and precision of the flat outside scores for k 1-20; the report is written."""
    report = supplied_sweep(spark, data_dir, flat_scores(spark, data_dir))
    return stored(report, output_dir(spark, "supplied_scores_evaluation", data_dir))


def _supplied_sql(scores: str, lo: int, hi: int, metric: str | None = None) -> str:
    body = f"with {with_ks(lo, hi)}, {supplied_ctes(scores)}\n"
    report = SUPPLIED_REPORT if metric is None else f"select * from ({SUPPLIED_REPORT}) where metric = '{metric}'"
    return body + report


SUPPLIED_SCORES_EVALUATION_SQL = _supplied_sql("external_scores", 1, 20)


def supplied_lists_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied NDCG and precision of the per-user outside lists for k 1-20; the report is written."""
    report = supplied_sweep(spark, data_dir, list_scores(spark, data_dir))
    return stored(report, output_dir(spark, "supplied_lists_evaluation", data_dir))


SUPPLIED_LISTS_EVALUATION_SQL = (
    "with flat as (" + FLATTEN_SUPPLIED_LISTS_SQL + "), "
    + _supplied_sql("flat", 1, 20)[len("with "):])


def ndcg_supplied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean supplied NDCG@10 of the flat outside scores; users without truth count 0."""
    return supplied_sweep(spark, data_dir, flat_scores(spark, data_dir), 10, 10).where(F.col("metric") == "ndcg")


NDCG_SUPPLIED_SQL = _supplied_sql("external_scores", 10, 10, "ndcg")


def precision_supplied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean supplied Precision@10 of the flat outside scores (relevant: 3.5 or more)."""
    return (supplied_sweep(spark, data_dir, flat_scores(spark, data_dir), 10, 10)
            .where(F.col("metric") == "precision"))


PRECISION_SUPPLIED_SQL = _supplied_sql("external_scores", 10, 10, "precision")


def supplied_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG@10 and Precision@10 of the flat scores, the lists and the stored model on the same candidates."""
    sources = (("flat", flat_scores(spark, data_dir)), ("lists", list_scores(spark, data_dir)),
               ("stored", stored_scores(spark, data_dir)))
    out = None
    for name, scores in sources:
        rows = supplied_sweep(spark, data_dir, scores, 10, 10).select(
            F.lit(name).alias("source"), "metric", "k", "value")
        out = rows if out is None else out.unionByName(rows)
    return out


SUPPLIED_MODEL_COMPARISON_SQL = (
    "with flat_lists as (" + FLATTEN_SUPPLIED_LISTS_SQL + "), "
    "uvs as (select user_id, features as uf from user_vectors where features is not null and len(features) > 0), "
    "ivs as (select item_id, features as itf from item_vectors where features is not null and len(features) > 0), "
    "stored as (select s.user_id, s.item_id, list_sum(list_transform(list_zip(uvs.uf, ivs.itf), lambda x: x[1] * x[2])) as prediction "
    "from external_scores s join uvs using (user_id) join ivs using (item_id) "
    "where s.prediction is not null and not isnan(s.prediction)) "
    + " union all ".join(
        f"select '{name}' as source, metric, k, value from ({_supplied_sql(src, 10, 10)})"
        for name, src in (("flat", "external_scores"), ("lists", "flat_lists"), ("stored", "stored"))))


def per_user_metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user NDCG@10 and Precision@10 under all three protocols; written, then read back."""
    out = output_dir(spark, "per_user_metric_table", data_dir)
    held = heldout_per_user(labelled_test(spark, data_dir), 10, 10).select(
        "user_id", F.lit(HELD_OUT).alias("protocol"), "k", "ndcg", "precision")
    train, test = _sides(spark, data_dir)
    cat = catalog_per_user(catalog_users(train, test), user_factors(spark, data_dir),
                           item_factors(spark, data_dir), train, test, 10, 10).select(
        "user_id", F.lit(CATALOG).alias("protocol"), "k", "ndcg", "precision")
    sup = supplied_per_user(flat_scores(spark, data_dir), truth(spark, data_dir), 10, 10).select(
        "user_id", F.lit(SUPPLIED).alias("protocol"), "k", "ndcg", "precision")
    table = held.unionByName(cat).unionByName(sup)
    return stored(table, out, "protocol").select("user_id", "protocol", F.col("k").cast("int"), "ndcg", "precision")


PER_USER_METRIC_TABLE_SQL = f"""
with {JAP_CTES}, {with_ks(10, 10)}, {HELDOUT_CTES}, {catalog_ctes(10)}, {supplied_ctes(with_valid=False)}
select user_id, 'held_out' as protocol, k, ndcg, precision from hpv
union all select user_id, 'catalog', k, ndcg, precision from cpv
union all select user_id, 'supplied', k, ndcg, precision from spv
"""
