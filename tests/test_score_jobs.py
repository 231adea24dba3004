"""Scoring, request, store and line jobs against their reference SQL."""

from __future__ import annotations

import io
import re

import pytest

from feedrank.operators import products, scoring


def test_vectors_in_blocks_score_as_joined_ones(spark):
    vectors = [[1.0, 2.0], [0.1, 0.3], [float("nan"), 1.0], [None, 1.0], [], None, [1.0, 2.0, 3.0], [1e308, 1e308]]
    users = spark.createDataFrame(list(enumerate(vectors)), "user_id long, features array<double>")
    items = spark.createDataFrame([(n + 20, v) for n, v in enumerate(vectors)], "item_id long, features array<double>")
    pairs = spark.range(10).selectExpr("id AS user_id").crossJoin(spark.range(19, 30).selectExpr("id AS item_id"))
    want = scoring.score_pairs(pairs, users, items)
    got = products.score_given_pairs(pairs, users, items, users_per_block=3, items_per_block=2)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_repeated_pairs_are_scored_once(spark):
    # Made-up vectors: 0.1 and 1e300 do not fit single precision, the others do.
    users = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.1, 1e300])], "user_id long, features array<double>")
    items = spark.createDataFrame([(7, [4.0, 0.25]), (8, [0.1, 0.0])], "item_id long, features array<double>")
    pairs = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, 7), (2, 8), (2, 8), (3, 7)], "user_id long, item_id long")
    got = sorted(map(tuple, products.score_given_pairs(pairs, users, items).collect()))
    assert got == [(1, 7, 2.5), (1, 8, 0.05), (2, 7, 0.4 + 1e300 * 0.25), (2, 8, 0.1 * 0.1)]


def check_written_in_blocks(scores, users, items):
    files = {}
    for r in scores.selectExpr("*", "input_file_name() file").collect():
        files.setdefault(r.file, []).append((r.user_id, r.item_id))
        assert r.score == (r.user_id + 0.5) * (r.item_id + 0.5)
    assert sorted(sum(files.values(), [])) == [(u, i) for u in range(users) for i in range(items)]
    assert all(x == sorted(x) for x in files.values())
    assert sum(any(u == 1 for u, _ in x) for x in files.values()) > 1
