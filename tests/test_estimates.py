"""Estimating jobs against their exact counterparts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from feedrank.plans import eval_jobs
from feedrank.sources import tables as T


def test_cluster_probing_recalls_the_exact_top_k(spark, tables_medium):
    exact = eval_jobs.top_k_items_from_factors(spark, tables_medium).select("user_id", "item_id")
    approx = eval_jobs.approx_top_k_recommendations(spark, tables_medium)
    hits = exact.join(approx.select("user_id", "item_id"), ["user_id", "item_id"]).groupBy("user_id").count()
    recall = (
        exact.groupBy("user_id").agg(F.count("*").alias("m"))
        .join(hits, "user_id", "left")
        .agg(F.avg(F.coalesce("count", F.lit(0)) / F.col("m")))
        .first()[0]
    )
    assert recall >= 0.9
    sizes = approx.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("item_id").alias("d"))
    assert sizes.filter(F.col("n") != F.col("d")).count() == 0
    assert approx.filter(F.col("position") > 10).count() == 0


def test_recall_report_counts_exact_lists_and_is_full_without_a_budget(spark, tables_small):
    exact = eval_jobs.top_k_items_from_factors(spark, tables_small)
    report = eval_jobs.approx_top_k_recall_report(spark, tables_small, probe_fraction=1.0).collect()
    assert sum(r.users for r in report) == exact.select("user_id").distinct().count()
    assert sum(r.expected for r in report) == sum(r.found for r in report) == exact.count()
    assert {r.recall for r in report} == {1.0}


def test_sampled_ndcg_is_close_to_the_exact_mean(spark, tables_medium):
    exact = eval_jobs.ndcg_given_factors(spark, tables_medium).first()
    estimate = eval_jobs.sampled_ndcg_estimate(spark, tables_medium).first()
    assert abs(estimate["ndcg"] - exact["ndcg"]) <= 0.02
    assert estimate["users"] >= 0.1 * exact["users"]
