"""Merging into a ratings table: right values, untouched parts, repeats and stops."""

from __future__ import annotations

import os
from datetime import datetime
from glob import glob

import pytest

from rankwise.operators.prepare import merge_ratings
from rankwise.sources import ratings_table as table

RATINGS = "user_id bigint, item_id bigint, rating double, rated_at timestamp"


def day(n):
    return None if n is None else datetime(2024, 1, n)


def files(path):
    return {name: os.path.getmtime(name) for name in glob(f"{path}/ratings/part=*/*.parquet")}


def values(rows):
    return sorted(map(tuple, rows.collect()), key=repr)


@pytest.fixture()
def given(spark, scratch):
    rows = [(u, i, float(i % 5 + 1), day(1 + i % 3)) for u in range(0, 100, 5) for i in range(4)] + [(0, 0, 4.0, None)]
    ratings = spark.createDataFrame(rows, RATINGS)
    table.create_ratings_table(ratings, f"{scratch}/table", rows_per_part=20)
    return ratings, f"{scratch}/table"


def test_small_merge_rewrites_its_part_only(spark, given):
    ratings, path = given
    before = files(path)
    assert len(before) == 5
    # A newer rating, an older one, a new item, an unknown time and a user below all known ones.
    new = spark.createDataFrame([(10, 0, 2.5, day(9)), (10, 1, 9.0, day(1)), (15, 99, 1.0, None), (15, 0, 5.0, None), (-40, 1, 3.0, day(2))], RATINGS)
    want = values(merge_ratings(ratings, new))
    assert values(table.merge_into_ratings_table(new, path)) == want
    after = files(path)
    assert len(before.items() & after.items()) == 4
    assert values(table.merge_into_ratings_table(new, path)) == want
    assert files(path) == after


def test_stopped_merge_is_finished_by_the_next(spark, given, monkeypatch):
    ratings, path = given
    first = spark.createDataFrame([(u, 7, 3.5, day(5)) for u in range(0, 100, 10)], RATINGS)
    second = spark.createDataFrame([(3, 3, 1.5, day(6))], RATINGS)
    want = values(merge_ratings(merge_ratings(ratings, first), second))
    put = table._put_in_place
    calls = []

    def stops(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        put(*args)

    monkeypatch.setattr(table, "_put_in_place", stops)
    with pytest.raises(RuntimeError):
        table.merge_into_ratings_table(first, path)
    assert values(table.merge_into_ratings_table(second, path)) == want


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], RATINGS)
    assert table.create_ratings_table(none, scratch).count() == 0
    one = spark.createDataFrame([(1, 2, 3.0, None)], RATINGS)
    assert table.merge_into_ratings_table(none, scratch).count() == 0
    assert values(table.merge_into_ratings_table(one, scratch)) == values(one)


def test_a_far_off_id_leaves_the_parts_even(spark, scratch):
    rows = [(u, i, 3.0, day(1)) for u in [*range(99), 2_100_000_001] for i in range(4)]
    made = table.create_ratings_table(spark.createDataFrame(rows, RATINGS), f"{scratch}/table", rows_per_part=100)
    assert values(made) == sorted(rows, key=repr)
    sizes = [r["count"] for r in spark.read.parquet(f"{scratch}/table/ratings").groupBy("part").count().collect()]
    assert len(sizes) == 4 and max(sizes) <= 110
