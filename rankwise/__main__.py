"""Run one experiment from the command line.

    spark-submit --py-files rankwise.zip rankwise/__main__.py --input hdfs:///data/u.data --implicit \\
        --k-min 1 --k-max 10 --run-dir hdfs:///runs/u-implicit

The input is a raw tab-separated ratings file (or folder), a Parquet table
of ratings, or a Parquet table with a ``line`` column.  Raw lines that do not
parse are set aside (``--strict`` fails the job instead).  The report is
written to ``<run-dir>/report`` and printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.plans.experiment import ExperimentConfig, run_experiment
from rankwise.sources import lines as raw


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rankwise", description=__doc__.split("\n\n")[0])
    p.add_argument("--input", required=True, help="ratings file, folder or Parquet table")
    p.add_argument("--run-dir", required=True, help="folder for the split, factors and report")
    p.add_argument("--implicit", action="store_true", help="treat every rating as an interaction of 5.0")
    p.add_argument("--rank", type=int, default=20)
    p.add_argument("--iterations", type=int, default=100)
    p.add_argument("--seed", type=int, default=0)
    p.add_argument("--ratio", type=float, default=0.8, help="share of rows in train")
    p.add_argument("--k-min", type=int, default=1)
    p.add_argument("--k-max", type=int, default=20)
    p.add_argument("--reg", type=float, default=0.01, help="regularization (lambda)")
    p.add_argument("--alpha", type=float, default=0.01, help="implicit confidence scale")
    p.add_argument("--split", choices=("hash", "random"), default="hash")
    p.add_argument("--partitions", type=int, default=None, help="repartition the input to this many parts")
    p.add_argument("--checkpoint-dir", default=None, help="checkpoint folder when the session has none")
    p.add_argument("--resume", action="store_true", help="go on with a stopped run in the run folder")
    p.add_argument("--save-every", type=int, default=None, help="save the training every so many iterations, to go on from there after a stop")
    p.add_argument("--strict", action="store_true", help="fail on the first unparseable line")
    return p


def load_ratings(spark: SparkSession, path: str, implicit: bool, strict: bool,
                 partitions: int | None) -> DataFrame:
    """Ratings (user_id, item_id, rating[, rated_at]) from any of the accepted inputs."""
    if path.rstrip("/").endswith(".parquet"):
        table = spark.read.parquet(path)
        if "line" not in table.columns:
            return table.repartition(partitions) if partitions else table
    lines = raw.read_lines(spark, path, partitions)
    if strict:
        return raw.read_implicit_ratings(lines) if implicit else raw.read_explicit_ratings(lines)
    labelled = raw.implicit_lines(lines) if implicit else raw.quarantine_rating_lines(lines)
    cols = ["user_id", "item_id", "rating"] + ([] if implicit else ["rated_at"])
    return labelled.where(F.col("status") == "ok").select(*cols)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    config = ExperimentConfig(implicit=args.implicit, rank=args.rank, iterations=args.iterations,
                              seed=args.seed, ratio=args.ratio, k_min=args.k_min, k_max=args.k_max,
                              reg=args.reg, alpha=args.alpha, split=args.split,
                              checkpoint_dir=args.checkpoint_dir, save_every=args.save_every).check()
    spark = SparkSession.builder.appName("rankwise-experiment").getOrCreate()
    ratings = load_ratings(spark, args.input, args.implicit, args.strict, args.partitions)
    report = run_experiment(spark, ratings, config, args.run_dir, resume=args.resume)
    report.orderBy(F.col("protocol").asc_nulls_first(), "metric", "k").show(200, truncate=False)


if __name__ == "__main__":
    main()
