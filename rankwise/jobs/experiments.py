"""Experiment jobs: the explicit and implicit runs, their variants, and the stored-model report.

Each run has a new folder, ``<workspace>/rankwise/<job>/<data tag>/<random id>``.
"""

from __future__ import annotations

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.jobs import output_dir
from rankwise.jobs.lines import quarantine_lines, rating_lines
from rankwise.jobs.models import model_root, save_factor_model
from rankwise.jobs.prepare import valid_ratings, written_sides
from rankwise.jobs.sql import (CATALOG_REPORT, COUNTS_AND_ERRORS, HELDOUT_CTES, HELDOUT_REPORT, JAP_CTES,
                               SCORE_CTES, SPLIT, SPLIT_CTES, catalog_ctes, scored_catalog_ctes, with_ks)
from rankwise.operators import prepare as prep
from rankwise.plans.backtest import yearly_backtest as _yearly_backtest
from rankwise.plans.evaluation import whole_test_report
from rankwise.plans.experiment import ExperimentConfig, interactions, parameter_grid, read_run, run_experiment
from rankwise.plans.publish import retrain_and_publish as _retrain_and_publish
from rankwise.plans.report import ReportSpec, baseline_report, compare_reports, evaluation_report, neighbour_report
from rankwise.session import stored
from rankwise.sources import lines as raw
from rankwise.sources import models
from rankwise.sources.tables import item_factors, read_table, table_path, user_factors

EXPLICIT = ExperimentConfig()
IMPLICIT = ExperimentConfig(implicit=True)


def _new_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    return f"{output_dir(spark, job, data_dir)}/{uuid4().hex}"


def _run(spark: SparkSession, data_dir: str, job: str, ratings: DataFrame, config: ExperimentConfig) -> DataFrame:
    return run_experiment(spark, ratings, config, _new_folder(spark, job, data_dir))


def explicit_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, hash split, explicit ALS (rank 20, 100 iterations), MSE, MAE, held-out and catalog sweeps."""
    return _run(spark, data_dir, "explicit_experiment", read_table(spark, data_dir, "ratings"), EXPLICIT)


def implicit_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of strength 5.0, hash split, implicit ALS (alpha 0.01), catalog sweep."""
    return _run(spark, data_dir, "implicit_experiment", read_table(spark, data_dir, "ratings"), IMPLICIT)


def explicit_experiment_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The explicit experiment on a seeded row-by-row random split (written with the run)."""
    return _run(spark, data_dir, "explicit_experiment_random_split", read_table(spark, data_dir, "ratings"),
                replace(EXPLICIT, split="random"))


def explicit_experiment_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The explicit experiment fed by the raw file; bad lines are set aside in a quarantine."""
    parsed, _ = quarantine_lines(spark, data_dir, "explicit_experiment_from_lines")
    ratings = parsed.where(F.col("status") == "ok").select("user_id", "item_id", "rating", "rated_at")
    return _run(spark, data_dir, "explicit_experiment_from_lines", ratings, EXPLICIT)


def implicit_experiment_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main implicit run at scale: raw lines as interactions of strength 5.0, bad lines set aside."""
    out = output_dir(spark, "implicit_experiment_from_lines", data_dir)
    labelled = raw.implicit_lines(rating_lines(spark, data_dir))
    # One write; the status=bad folder is the quarantine.
    interactions = (stored(labelled, f"{out}/lines", "status").where(F.col("status") == "ok")
                    .select("user_id", "item_id", "rating"))
    return _run(spark, data_dir, "implicit_experiment_from_lines", interactions, IMPLICIT)


def experiment_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the explicit experiment, stop it after training, then resume it from its run folder.

    The resumed run reads the written factors back instead of retraining, so
    its report equals an uninterrupted run's.
    """
    run_dir = _new_folder(spark, "experiment_restart", data_dir)
    ratings = read_table(spark, data_dir, "ratings")
    run_experiment(spark, ratings, EXPLICIT, run_dir, stop_after="factors")
    return run_experiment(spark, ratings, EXPLICIT, run_dir, resume=True)


def parameter_grid_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The explicit report for rank in {10, 20, 40} x reg in {0.01, 0.1}, 10 iterations, one split."""
    run_dir = _new_folder(spark, "parameter_grid_experiment", data_dir)
    report = parameter_grid(spark, read_table(spark, data_dir, "ratings"), run_dir)
    return report.select(
        F.col("rank").cast("int"), F.col("reg").cast("double"), "metric", "protocol", "k", "value")


def given_model_report(spark: SparkSession, ratings: DataFrame, users: DataFrame, items: DataFrame,
                       spec: ReportSpec = ReportSpec()) -> DataFrame:
    """The explicit report on valid ratings with a given pair of factor tables."""
    valid = prep.valid_ratings(ratings).select("user_id", "item_id", "rating", "rated_at")
    train, test = written_sides(spark, valid)
    return evaluation_report(valid, train, test, users, items, spec)


def given_model_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The explicit report computed with the stored vectors: every value exact; report written."""
    out = output_dir(spark, "given_model_experiment", data_dir)
    report = given_model_report(spark, read_table(spark, data_dir, "ratings"), user_factors(spark, data_dir),
                                item_factors(spark, data_dir))
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


GIVEN_MODEL_EXPERIMENT_SQL = f"""
with {JAP_CTES}, {with_ks()}, {HELDOUT_CTES}, {catalog_ctes()}
{COUNTS_AND_ERRORS}
union all {HELDOUT_REPORT}
union all {CATALOG_REPORT}
"""


def baseline_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item popularity and item mean ratings under the explicit protocols: the bar for a trained model."""
    rows = valid_ratings(spark, data_dir).select("user_id", "item_id", "rating", "rated_at")
    report = baseline_report(*written_sides(spark, rows))
    return stored(report, output_dir(spark, "baseline_experiment", data_dir))


def _baseline_sql(baseline: str, score: str, metrics: str) -> str:
    """The explicit report with vectors of length 1: 1.0 for each user, the score for each item."""
    return f"""
select '{baseline}' as baseline, * from (
  with {SPLIT_CTES},
  user_vectors as (select distinct user_id, [1.0::double] as features from train),
  item_vectors as (select item_id, [{score}::double] as features from train group by item_id),
  {SCORE_CTES}, {with_ks()}, {HELDOUT_CTES}, {catalog_ctes()}
  select * from ({COUNTS_AND_ERRORS} union all {HELDOUT_REPORT} union all {CATALOG_REPORT})
  where metric in ({metrics}))
"""


BASELINE_EXPERIMENT_SQL = (_baseline_sql("popular", "count(distinct user_id)", "'ndcg', 'precision'") + " union all "
                           + _baseline_sql("mean", "avg(rating)", "'ndcg', 'precision', 'mse', 'mae'"))


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored vectors as a model folder, load it back and report on it as given_model_experiment."""
    save_factor_model(spark, data_dir)
    folder = models.model_folder(table_path(data_dir, "ratings"), model_root(spark, data_dir))
    users, items = models.load_factor_model(spark, folder)
    out = output_dir(spark, "saved_model_evaluation", data_dir)
    report = given_model_report(spark, read_table(spark, data_dir, "ratings"), users, items)
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


SAVED_MODEL_EVALUATION_SQL = GIVEN_MODEL_EXPERIMENT_SQL


def stored_whole_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ranking by the stored vectors, with test items that they lack in the ideal."""
    rows = valid_ratings(spark, data_dir).select("user_id", "item_id", "rating", "rated_at")
    return whole_test_report(*written_sides(spark, rows), user_factors(spark, data_dir), item_factors(spark, data_dir))


_WHOLE_TEST_IDEAL = """(select user_id, gain from lab union all
  select user_id, rating from tt where user_id in (select user_id from cu) and item_id not in (select item_id from cat))"""

STORED_WHOLE_TEST_REPORT_SQL = f"""
with {JAP_CTES}, {with_ks()}, {catalog_ctes(ideal=_WHOLE_TEST_IDEAL)}
select metric, k, value, (select count(*) from tt where user_id in (select user_id from cu)
                          and item_id not in (select item_id from cat)) as outside_pairs
from ({CATALOG_REPORT})
"""


def catalog_evaluation_with_trained_model_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """A freshly trained model beside the stored one, each charged for test items that it cannot recommend."""
    run_dir = _new_folder(spark, "catalog_evaluation_with_trained_model_items", data_dir)
    run_experiment(spark, read_table(spark, data_dir, "ratings"), EXPLICIT, run_dir, stop_after="factors")
    trained = whole_test_report(*read_run(spark, run_dir))
    return trained.select(F.lit("trained").alias("source"), "*").unionByName(
        stored_whole_test_report(spark, data_dir).select(F.lit("stored").alias("source"), "*"))


def check_run(spark: SparkSession, ratings: DataFrame, config: ExperimentConfig, run_dir: str) -> DataFrame:
    """Compare a finished run's written report with the values that its written factors give on ``ratings``."""
    rows = interactions(ratings, config.implicit)
    _, _, users, items = read_run(spark, run_dir)
    recomputed = evaluation_report(rows, *written_sides(spark, rows), users, items,
                                   ReportSpec(config.k_min, config.k_max, explicit=not config.implicit))
    return compare_reports(spark.read.parquet(f"{run_dir}/report"), recomputed)


def experiment_report_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both experiments, then flag every reported value that their factors do not bear out."""
    ratings = read_table(spark, data_dir, "ratings")
    checks = []
    for mode, config in (("explicit", EXPLICIT), ("implicit", IMPLICIT)):
        run_dir = _new_folder(spark, f"experiment_report_check/{mode}", data_dir)
        run_experiment(spark, ratings, config, run_dir)
        checks.append(check_run(spark, ratings, config, run_dir).select(F.lit(mode).alias("mode"), "*"))
    return stored(checks[0].unionByName(checks[1]), _new_folder(spark, "experiment_report_check/checked", data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, the explicit model trained on everything before it and judged on that year's ratings."""
    return _yearly_backtest(spark, read_table(spark, data_dir, "ratings"), _new_folder(spark, "yearly_backtest", data_dir))


def item_neighbour_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well 'users who took this also took that' recommends under the implicit experiment's protocol."""
    out = output_dir(spark, "item_neighbour_experiment", data_dir)
    train, test = written_sides(spark, interactions(read_table(spark, data_dir, "ratings"), implicit=True))
    return stored(neighbour_report(train, test, f"{out}/likenesses"), f"{out}/report")


ITEM_NEIGHBOUR_EXPERIMENT_SQL = f"""
with taken as (select user_id, item_id, 5.0::double as rating, rated_at from ratings where item_id is not null),
split as ({SPLIT.format(src="taken")}),
train as (select * from split where side = 'train'), test as (select * from split where side = 'test'),
seen as (select distinct user_id, item_id from train),
sizes as (select item_id, count(*) as n from seen group by item_id),
likeness as (
  select a.item_id, b.item_id as other_id, count(*) / sqrt(any_value(x.n)::double * any_value(y.n)) as likeness
  from seen a join seen b on a.user_id = b.user_id and a.item_id <> b.item_id
  join sizes x on x.item_id = a.item_id join sizes y on y.item_id = b.item_id group by a.item_id, b.item_id),
scores as (select user_id, other_id as item_id, round(sum(likeness), 9) as prediction
           from seen join likeness using (item_id) group by user_id, other_id),
cu as (select distinct user_id from train where user_id in (select user_id from test)),
cand as (select cu.user_id, sizes.item_id, coalesce(scores.prediction, 0) as prediction
         from cu cross join sizes left join scores using (user_id, item_id) anti join seen using (user_id, item_id)),
{with_ks()}, {scored_catalog_ctes()}
{CATALOG_REPORT}
"""


def retrain_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the explicit model and let it replace the given, serving one if it ranks the catalog better."""
    run_dir = _new_folder(spark, "retrain_and_publish", data_dir)
    dataset, root = table_path(data_dir, "ratings"), f"{output_dir(spark, 'retrain_and_publish', data_dir)}/{models.DEFAULT_ROOT}"
    models.save_factor_model(user_factors(spark, data_dir), item_factors(spark, data_dir), dataset, root)
    return _retrain_and_publish(spark, read_table(spark, data_dir, "ratings"), EXPLICIT, run_dir, dataset, root)
