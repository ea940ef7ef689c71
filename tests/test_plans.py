"""Plan shape: pruned scans, pushed filters, bounded ranking windows, no row-at-a-time Python."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rankwise.jobs import heldout, prepare, supplied
from rankwise.operators.metrics import sweep_batches, sweep_rows
from rankwise.plans.evaluation import catalog_per_user


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_reads_only_needed_columns(spark, data_root):
    plan = _plan(prepare.dataset_stats(spark, os.path.join(data_root, "sf0.001")))
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(item_id), IsNotNull(rating)" in plan


def test_heldout_sweep_is_bounded_and_jvm_only(spark, data_root):
    plan = _plan(heldout.sweep_heldout(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_heavy_users_are_spread_before_ranking(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(heldout.sweep_heldout(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    ranking = plan[plan.index("WindowGroupLimit"):]
    assert "REPARTITION_BY_COL" in ranking[:ranking.index("SortMergeJoin")]
    assert ranking.index("Exchange hashpartitioning(user_id") < ranking.index("REPARTITION_BY_COL")


def test_supplied_sweep_has_no_python(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(supplied.supplied_sweep(spark, sf_dir, supplied.flat_scores(spark, sf_dir)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_catalog_metrics_of_every_k_are_worked_out_for_many_users_at_a_time(spark):
    nan = float("nan")
    lists = spark.createDataFrame([(1, [4.0, nan, 0.0, 5.0], [5.0, 4.0]), (2, None, []), (3, [3.0, None, 4.0], [-1.0]), (4, [-0.0, 5.0], [5.0, 0.0])],
                                  "user_id int, gains array<double>, ideal array<double>")
    for over_k in (True, False):
        plain, batches = (sweep(lists, 2, 4, 4.0, over_k) for sweep in (sweep_rows, sweep_batches))
        assert batches.dtypes == plain.dtypes
        assert sorted(map(str, batches.collect())) == sorted(map(str, plain.collect()))
    users, ratings = spark.createDataFrame([(1,)], "user_id long"), spark.createDataFrame([(1, 2, 4.0)], "user_id long, item_id long, rating double")
    best = ratings.select("user_id", "item_id", F.lit(1).alias("position"))
    assert "MapInArrow" in _plan(catalog_per_user(users, None, ratings.select("item_id"), ratings, ratings, recommendations=best))
