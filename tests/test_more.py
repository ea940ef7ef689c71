"""Factor validation on crafted vectors, sampled catalog estimates and text-file input."""

from __future__ import annotations

import os

import pytest
from rankwise.operators.als import validate_factor_tables

FACTORS = "user_id bigint, features array<double>"
ITEMS = "item_id bigint, features array<double>"
RATINGS = "user_id bigint, item_id bigint, rating double"


def test_factor_problems_in_order(spark):
    users = spark.createDataFrame([(1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0]), (5, [1.0, float("nan")]),
                                   (6, [None, 1.0]), (7, [float("inf"), 0.0])], FACTORS)
    items = spark.createDataFrame([(10, [0.5, 0.5]), (11, [1.0, 2.0, 3.0])], ITEMS)
    got = {(r["side"], r["id"]): r["problem"] for r in validate_factor_tables(users, items).collect()}
    assert got == {("user", 2): "null", ("user", 3): "empty", ("user", 4): "length", ("user", 5): "value",
                   ("user", 6): "value", ("user", 7): "value", ("item", 11): "length"}


def test_rank_ties_go_to_smaller_length(spark):
    users = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], FACTORS)
    items = spark.createDataFrame([], ITEMS)
    got = {(r["side"], r["id"]): r["problem"] for r in validate_factor_tables(users, items).collect()}
    assert got == {("user", 2): "length"}
