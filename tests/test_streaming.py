"""Streaming jobs across restarts: files arrive in two parts, then nothing new arrives."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from rankwise.operators import prepare as prep
from rankwise.sources.tables import read_table
from rankwise.streaming.monitor import read_monitor, start_monitor
from rankwise.streaming.profile import read_profile, start_profile
from rankwise.streaming.upsert import read_upserted, start_upsert, write_snapshot


def _arrivals(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` Parquet files in arrival order, one sub-folder each."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)) - 1)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(paths, source):
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(source, os.path.basename(p) + "-" + name))


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_survives_restarts(spark, data_root, scratch):
    ratings = read_table(spark, os.path.join(data_root, "sf0.001"), "ratings")
    paths = _arrivals(ratings, "loaded_at", 4, os.path.join(scratch, "staged"))
    source, table, ckpt = (os.path.join(scratch, n) for n in ("source", "table", "ckpt"))
    _publish(paths[:2], source)
    start_upsert(spark, source, ratings.schema, table, ckpt, max_files_per_trigger=1).awaitTermination()
    write_snapshot(spark, table)
    _publish(paths[2:], source)
    start_upsert(spark, source, ratings.schema, table, ckpt, max_files_per_trigger=1).awaitTermination()
    start_upsert(spark, source, ratings.schema, table, ckpt).awaitTermination()
    want = prep.dedupe_ratings(prep.valid_ratings(ratings).select("user_id", "item_id", "rating", "rated_at"))
    assert _sorted(read_upserted(spark, table)) == _sorted(want)
    write_snapshot(spark, table)
    assert _sorted(read_upserted(spark, table)) == _sorted(want)
    assert sorted(os.listdir(os.path.join(table, "snapshots"))) == ["last_batch=1", "last_batch=3"]


def test_profile_does_not_double_count(spark, data_root, scratch):
    ratings = read_table(spark, os.path.join(data_root, "sf0.001"), "ratings")
    paths = _arrivals(ratings, "loaded_at", 3, os.path.join(scratch, "staged"))
    source, out, ckpt = (os.path.join(scratch, n) for n in ("source", "profile", "ckpt"))
    _publish(paths[:2], source)
    start_profile(spark, source, ratings.schema, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _publish(paths[2:], source)
    for _ in range(2):
        start_profile(spark, source, ratings.schema, out, ckpt).awaitTermination()
    want = prep.dataset_stats(prep.valid_ratings(ratings)).first()
    got = read_profile(spark, out).first()
    assert (got["n_users"], got["n_items"], got["n_ratings"]) == tuple(want)


def test_monitor_does_not_depend_on_batches_or_restarts(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    ratings, users, items = (read_table(spark, folder, t) for t in ("ratings", "user_vectors", "item_vectors"))
    paths = _arrivals(ratings, "loaded_at", 3, os.path.join(scratch, "staged"))

    def run(name, *steps):
        source, out, ckpt = (os.path.join(scratch, name, n) for n in ("source", "out", "ckpt"))
        for new in steps:
            _publish(new, source)
            start_monitor(spark, source, ratings.schema, users, items, out, ckpt, max_files_per_trigger=1).awaitTermination()
        return [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in _sorted(read_monitor(spark, out))]

    parts = run("parts", paths[:1], paths[1:], [])
    assert parts == run("whole", paths) and len(parts) > 1
