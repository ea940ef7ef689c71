"""Jobs that score pairs with the stored vectors and measure held-out ranking.

The stored model is ``user_vectors`` and ``item_vectors``; test rows come
from the seeded hash split of the valid ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.jobs.prepare import hash_split
from rankwise.jobs.sql import (HELDOUT_CTES, HELDOUT_REPORT, JAP_CTES, USABLE_ITEMS,
                               USABLE_USERS, with_ks)
from rankwise.operators import prepare as prep
from rankwise.operators import scoring
from rankwise.operators.metrics import error_report
from rankwise.operators.ranking import ideal_top_k as _ideal_top_k
from rankwise.operators.ranking import top_k_by_prediction as _top_k
from rankwise.plans.evaluation import heldout_per_user, heldout_report
from rankwise.sources.tables import item_factors, read_table, user_factors


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test = prep.sides(hash_split(spark, data_dir))
    return test


def labelled_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scorable test row with its rating and the stored model's prediction."""
    return scoring.join_actual_predicted(test_rows(spark, data_dir), user_factors(spark, data_dir),
                                         item_factors(spark, data_dir))


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requested pairs the stored model can score, with their prediction."""
    return scoring.predict_pairs(read_table(spark, data_dir, "qualifying_pairs"),
                                 user_factors(spark, data_dir), item_factors(spark, data_dir))


PREDICT_PAIRS_SQL = f"""
with uv as ({USABLE_USERS}), iv as ({USABLE_ITEMS}),
p as (select distinct user_id, item_id from qualifying_pairs)
select p.user_id, p.item_id, list_sum(list_transform(list_zip(uv.uf, iv.itf), lambda x: x[1] * x[2])) as prediction
from p join uv using (user_id) join iv using (item_id)
"""


def score_with_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested row (repeats kept) with its prediction, NULL where the model cannot score."""
    return scoring.score_with_factors(read_table(spark, data_dir, "qualifying_pairs").select("user_id", "item_id"),
                                      user_factors(spark, data_dir), item_factors(spark, data_dir))


SCORE_WITH_FACTORS_SQL = f"""
with uv as ({USABLE_USERS}), iv as ({USABLE_ITEMS})
select p.user_id, p.item_id,
       case when uv.uf is not null and iv.itf is not null
            then list_sum(list_transform(list_zip(uv.uf, iv.itf), lambda x: x[1] * x[2])) end as prediction
from qualifying_pairs p left join uv using (user_id) left join iv using (item_id)
"""


def join_actual_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with rating and prediction; a test pair present m times gives m rows."""
    return labelled_test(spark, data_dir)


JOIN_ACTUAL_PREDICTED_SQL = f"""
with {JAP_CTES}
select user_id, item_id, rating, prediction from jap
"""


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the stored model on scorable test rows."""
    report = error_report(labelled_test(spark, data_dir)).where(F.col("metric") == "mse")
    return report


MSE_SQL = f"""
with {JAP_CTES}
select 'mse' as metric, null::varchar as protocol, null::int as k,
       avg((rating - prediction) * (rating - prediction)) as value from jap
"""


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of the stored model on scorable test rows."""
    report = error_report(labelled_test(spark, data_dir)).where(F.col("metric") == "mae")
    return report


MAE_SQL = f"""
with {JAP_CTES}
select 'mae' as metric, null::varchar as protocol, null::int as k,
       avg(abs(rating - prediction)) as value from jap
"""


def _per_user(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    per_user = heldout_per_user(labelled_test(spark, data_dir), 1, 20)
    return per_user.select("user_id", "k", F.col(column).alias("value"))


def dcg_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """DCG@k of each user's predicted ranking of their test rows, k 1-20."""
    return _per_user(spark, data_dir, "dcg")


DCG_BY_USER_SQL = f"""
with {JAP_CTES}, {with_ks()}, {HELDOUT_CTES}
select user_id, k, dcg as value from hpv
"""


def ndcg_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG@k per user over their own test rows, k 1-20; NULL when the ideal DCG is 0."""
    return _per_user(spark, data_dir, "ndcg")


NDCG_BY_USER_SQL = f"""
with {JAP_CTES}, {with_ks()}, {HELDOUT_CTES}
select user_id, k, ndcg as value from hpv
"""


def precision_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the first min(k, n) test rows rated 4.0 or more, per user, k 1-20."""
    return _per_user(spark, data_dir, "precision")


PRECISION_BY_USER_SQL = f"""
with {JAP_CTES}, {with_ks()}, {HELDOUT_CTES}
select user_id, k, precision as value from hpv
"""


def sweep_heldout(spark: SparkSession, data_dir: str, k_min: int = 1, k_max: int = 20) -> DataFrame:
    """Held-out NDCG and precision for every k in the range, from one ranking pass."""
    return heldout_report(labelled_test(spark, data_dir), k_min, k_max)


SWEEP_HELDOUT_SQL = f"""
with {JAP_CTES}, {with_ks()}, {HELDOUT_CTES}
{HELDOUT_REPORT}
"""


def ndcg_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out NDCG@10, undefined users counting as 0."""
    return sweep_heldout(spark, data_dir, 10, 10).where(F.col("metric") == "ndcg")


NDCG_HELDOUT_SQL = f"""
with {JAP_CTES}, {with_ks(10, 10)}, {HELDOUT_CTES}
select * from ({HELDOUT_REPORT}) where metric = 'ndcg'
"""


def precision_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out Precision@10 (relevant: 4.0 or more; divided by min(10, n))."""
    return sweep_heldout(spark, data_dir, 10, 10).where(F.col("metric") == "precision")


PRECISION_HELDOUT_SQL = f"""
with {JAP_CTES}, {with_ks(10, 10)}, {HELDOUT_CTES}
select * from ({HELDOUT_REPORT}) where metric = 'precision'
"""


def top_k_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 10 highest-predicted test rows with their position."""
    return _top_k(labelled_test(spark, data_dir), 10).select(
        "user_id", "item_id", "rating", "prediction", F.col("position").cast("int"))


TOP_K_BY_PREDICTION_SQL = f"""
with {JAP_CTES}
select user_id, item_id, rating, prediction, position::int as position from (
  select *, row_number() over (partition by user_id order by prediction desc, item_id asc, rating desc)
            as position from jap) where position <= 10
"""


def ideal_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 10 best test rows by true rating, with their position."""
    return _ideal_top_k(labelled_test(spark, data_dir), 10).select(
        "user_id", "item_id", "rating", "prediction", F.col("position").cast("int"))


# Ties among equal ratings are free; this states the tie-break the job uses (item id, then prediction).
IDEAL_TOP_K_SQL = f"""
with {JAP_CTES}
select user_id, item_id, rating, prediction, position::int as position from (
  select *, row_number() over (partition by user_id order by rating desc, item_id asc, prediction desc)
            as position from jap) where position <= 10
"""
