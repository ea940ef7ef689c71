"""The command-line experiment on a small raw ratings file."""

from __future__ import annotations

import os

from rankwise.__main__ import load_ratings, main


def _write_lines(path: str) -> None:
    # Made-up ratings: 30 users x 12 items with a readable pattern, plus one broken line.
    with open(path, "w") as f:
        for u in range(1, 31):
            for i in range(1, 13):
                if (u + i) % 3:
                    f.write(f"{u}\t{100 + i}\t{1 + (u * i) % 5}\t{1600000000 + u * i}\n")
        f.write("not\ta line\n")


def test_experiment_from_raw_file(spark, scratch):
    path = os.path.join(scratch, "u.data")
    _write_lines(path)
    run_dir = os.path.join(scratch, "run")
    main(["--input", path, "--run-dir", run_dir, "--rank", "3", "--iterations", "3", "--k-max", "3"])
    report = spark.read.parquet(os.path.join(run_dir, "report"))
    values = {(r["metric"], r["protocol"], r["k"]): r["value"] for r in report.collect()}
    assert values[("n_ratings", None, None)] == 240.0
    assert ("ndcg", "held_out", 3) in values and ("precision", "catalog", 1) in values


def test_implicit_and_strict_inputs(spark, scratch):
    path = os.path.join(scratch, "u.data")
    _write_lines(path)
    implicit = load_ratings(spark, path, implicit=True, strict=False, partitions=2)
    assert implicit.count() == 240 and {r["rating"] for r in implicit.collect()} == {5.0}
    strict = load_ratings(spark, path, implicit=False, strict=True, partitions=None)
    try:
        strict.count()
        failed = False
    except Exception:
        failed = True
    assert failed
