"""Laws the jobs must keep on the medium tables, and model quality."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feedrank.operators import ingest
from feedrank.plans import eval_jobs
from feedrank.sources import tables as T


def test_ratings_sum_to_the_counting_visits(spark, tables_medium):
    log = T.read_access_log(spark, tables_medium)
    ratings = ingest.ratings_from_log(log)
    total = ratings.agg(F.sum("rating")).first()[0]
    visits = ingest.resolve_interactions(log).count()
    assert total == visits
    assert ratings.filter((F.col("rating") < 1) | (F.col("rating") != F.floor("rating"))).count() == 0


def test_rejected_and_counting_visits_cover_every_visit_once(spark, tables_medium):
    log = T.read_access_log(spark, tables_medium)
    counting = ingest.resolve_interactions(log).select("key", "time")
    rejected = ingest.rejected_visits(log).select("key", "time")
    both = counting.unionByName(rejected)
    assert both.count() == both.distinct().count() == log.select("key", "time").distinct().count()


def test_ndcg_lies_between_zero_and_one(spark, tables_medium):
    per_user = eval_jobs.ndcg_per_user(spark, tables_medium)
    bounds = per_user.agg(F.min("ndcg"), F.max("ndcg")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0 + 1e-12


def planted_ratings(spark):
    """Made-up ratings with two planted user groups: users 0-19 visit items
    100-109 and users 20-39 visit items 200-209, each with a little noise."""
    rows = []
    for u in range(40):
        home = 100 if u < 20 else 200
        away = 200 if u < 20 else 100
        for j in range(10):
            if (u + j) % 3 != 0:
                rows.append((u, home + j, float(1 + (u * j) % 4)))
        rows.append((u, away + u % 10, 1.0))
    return spark.createDataFrame(rows, "user_id int, item_id int, rating double")


@pytest.mark.parametrize("population,expected", [(70, 0.97), (633, 0.79), (6039, 0.28), (10**7, 0.1)])
def test_sample_fraction_follows_the_error_target(population, expected):
    # Five standard deviations on top, as the number of users drawn by hash varies.
    margin = 5 * (expected * (1 - expected) / population) ** 0.5
    assert eval_jobs.sample_fraction(population, 0.02) == pytest.approx(min(1.0, expected + margin), abs=0.01)
