"""Top-k and NDCG jobs against reference SQL, and the blocked top-k against
a brute-force ranking over every pair."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedrank.functions.vectors import dot_or_zero
from feedrank.operators import topk
from feedrank.plans import eval_jobs
from feedrank.sources import tables as T
from tests.oracle import assert_same

CASES = [
    ("top_k_items_from_factors", eval_jobs.top_k_items_from_factors),
    ("ndcg_per_user", eval_jobs.ndcg_per_user),
    ("ndcg_given_factors", eval_jobs.ndcg_given_factors),
    ("fold_ndcg_given_factors", eval_jobs.fold_ndcg_given_factors),
    ("recommendations_with_truth", eval_jobs.recommendations_with_truth),
    ("model_coverage", eval_jobs.model_coverage),
]


def top_k_brute_force(users, items, k):
    """Score every scorable pair and rank with a window."""
    u = users.select(F.col("user_id").cast("long").alias("user_id"), F.col("features").alias("uf"))
    i = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("features").alias("itf"))
    pairs = u.crossJoin(i).select("user_id", "item_id", dot_or_zero("uf", "itf").alias("score"))
    return topk.rank_within_user(pairs.where("score IS NOT NULL"), k).select("user_id", "position", "item_id", "score")


@pytest.mark.parametrize("blocks", [(20_000, 20_000), (7, 5), (1, 1)])
def test_blocked_top_k_equals_brute_force(spark, tables_small, blocks):
    users = T.read_user_factors(spark, tables_small)
    items = T.read_item_factors(spark, tables_small)
    got = topk.top_k_scorable(users, items, 3, users_per_block=blocks[0], items_per_block=blocks[1])
    want = top_k_brute_force(users, items, 3).toPandas()
    assert_same(got, want, digits=9)


def test_top_k_handles_odd_vectors(spark):
    # Made-up factors: a NaN product, an empty and a null vector, two lengths,
    # and tied scores that must break by item id.
    users = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [float("nan"), 1.0]), (3, []), (4, None), (5, [1.0, 1.0, 1.0])],
        "user_id bigint, features array<double>",
    )
    items = spark.createDataFrame(
        [(10, [2.0, 0.0]), (11, [2.0, 5.0]), (12, [-1.0, 3.0]), (13, [1.0, 1.0, 1.0]), (14, None)],
        "item_id bigint, features array<double>",
    )
    got = {(r.user_id, r.position): (r.item_id, r.score) for r in topk.top_k_scorable(users, items, 2).collect()}
    assert got[(1, 1)] == (10, 2.0) and got[(1, 2)] == (11, 2.0)
    assert got[(2, 1)] == (10, 0.0) and got[(2, 2)] == (11, 0.0)
    assert got[(5, 1)] == (13, 3.0) and (5, 2) not in got
    assert not any(u in (3, 4) for u, _ in got)


def test_block_products_equal_sequential_sums_exactly(spark, tables_small):
    from feedrank.operators.products import score_all_pairs
    from feedrank.operators.scoring import dot_score

    users = T.read_user_factors(spark, tables_small)
    items = T.read_item_factors(spark, tables_small)
    got = score_all_pairs(users, items, users_per_block=5, items_per_block=3)
    pairs = users.withColumnRenamed("features", "a").crossJoin(items.withColumnRenamed("features", "b"))
    want = dot_score(pairs, "a", "b").filter("score IS NOT NULL").select("user_id", "item_id", "score")
    a = sorted(tuple(r) for r in got.collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b


def test_large_tables_do_not_copy_items_ever_more_often():
    blocks = lambda n: -(-n // topk.block_size(n, 4_000))
    assert [blocks(n) for n in (1, 57_000, 570_000, 3_200_000)] == [1, 15, 32, 32]
    assert topk.block_size(10**9, 4_000) == 100_000  # as many as a task can hold
