"""Ranking-quality jobs: how well the published factors rank what users visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import evaluation, ingest, topk
from feedrank.sources import tables as T


def materialized_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings from the log, checkpointed to the shared folder so the several
    actions of an evaluation read them instead of rescanning the log."""
    ratings = ingest.ratings_from_log(T.read_access_log(spark, tables_dir))
    return ratings.checkpoint(eager=True)


def _factors(spark: SparkSession, tables_dir: str):
    return T.read_user_factors(spark, tables_dir), T.read_item_factors(spark, tables_dir)


def top_k_items_from_factors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each factor user's ``k`` best scorable items over the whole catalogue."""
    users, items = _factors(spark, tables_dir)
    return topk.top_k_scorable(users, items, k)


def ndcg_per_user(spark: SparkSession, tables_dir: str, k: int = 10, threshold: float = 0.0) -> DataFrame:
    """Per rated user: relevant items and NDCG@k of the published factors."""
    ratings = materialized_ratings(spark, tables_dir)
    users, items = _factors(spark, tables_dir)
    return evaluation.evaluate_ranking(ratings, users, items, k, threshold)


def ndcg_given_factors(spark: SparkSession, tables_dir: str, k: int = 10, threshold: float = 0.0) -> DataFrame:
    """Rated users and their mean NDCG@k of the published factors."""
    return evaluation.mean_ndcg(ndcg_per_user(spark, tables_dir, k, threshold))


def recommendations_with_truth(
    spark: SparkSession, tables_dir: str, k: int = 10, threshold: float = 2.0
) -> DataFrame:
    """Each rated user's top-k list beside their relevant items."""
    ratings = materialized_ratings(spark, tables_dir)
    users, items = _factors(spark, tables_dir)
    recs = evaluation.recommend_from_factors(ratings, users, items, k)
    return evaluation.pair_with_truth(recs, ratings, threshold)


def fold_ndcg_given_factors(
    spark: SparkSession,
    tables_dir: str,
    k: int = 2,
    threshold: float = 10.0,
    num_folds: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Per cross-validation fold: its users and their mean NDCG@k, with the
    published factors ranking the whole rated catalogue."""
    ratings = materialized_ratings(spark, tables_dir)
    users, items = _factors(spark, tables_dir)
    recs = evaluation.recommend_from_factors(ratings, users, items, k)
    folded = ingest.kfold_split(ratings, num_folds, seed)
    per_user = evaluation.ndcg_per_user(recs, folded, k, threshold, group_cols=["fold"])
    return evaluation.mean_ndcg(per_user, ["fold"]).select("fold", "users", "ndcg")


def sample_fraction(population: int, target_error: float, z: float = 1.96, min_fraction: float = 0.1) -> float:
    """Share of users to sample so the mean of a [0, 1] metric lands within
    ``target_error`` with confidence ``z`` (worst-case spread 0.5, with the
    finite-population correction), and never below ``min_fraction``. A hash
    draws the users, so their number varies; five standard deviations on top
    keep it from falling short."""
    if population <= 0:
        return 1.0
    n0 = (z * 0.5 / target_error) ** 2
    needed = n0 / (1.0 + n0 / population)
    share = min(1.0, max(min_fraction, needed / population))
    return min(1.0, share + 5 * (share * (1 - share) / population) ** 0.5)


def sampled_ndcg_estimate(
    spark: SparkSession,
    tables_dir: str,
    target_error: float = 0.02,
    k: int = 10,
    threshold: float = 0.0,
    seed: int = 0,
    min_fraction: float = 0.1,
) -> DataFrame:
    """Mean NDCG@k estimated from a repeatable sample of the rated users.

    The sample share follows from ``target_error`` and the number of rated
    users (:func:`sample_fraction`): large populations need a small share,
    small ones most of their users. Only the sampled users are scored
    against the catalogue, and the estimate is their plain mean.
    """
    ratings = materialized_ratings(spark, tables_dir)
    users, items = _factors(spark, tables_dir)
    rated = ratings.select("user_id").distinct()
    fraction = sample_fraction(rated.count(), target_error, min_fraction=min_fraction)
    sampled_users = rated.filter(evaluation.user_sample("user_id", fraction, seed))
    sampled = ratings.join(sampled_users, "user_id", "left_semi")
    recs = evaluation.recommend_from_factors(ratings, users, items, k, users=sampled_users)
    per_user = evaluation.ndcg_per_user(recs, sampled, k, threshold)
    return per_user.agg(F.count(F.lit(1)).cast("bigint").alias("users"), F.avg("ndcg").alias("ndcg"))


def approx_top_k_recommendations(
    spark: SparkSession, tables_dir: str, k: int = 10, probe_fraction: float = 0.1
) -> DataFrame:
    """Each factor user's ``k`` best items found by probing item clusters
    instead of scoring the whole catalogue; scores are exact."""
    from feedrank.operators.approx import approx_top_k

    users, items = _factors(spark, tables_dir)
    return approx_top_k(users, items, k, probe_fraction=probe_fraction)


def approx_top_k_recall_report(spark: SparkSession, tables_dir: str, k: int = 10, probe_fraction: float = 0.1) -> DataFrame:
    """Per vector length, how much of the exact top ``k`` the approximate search
    finds with a probe budget of ``probe_fraction`` of the items."""
    users, _ = _factors(spark, tables_dir)
    exact = top_k_items_from_factors(spark, tables_dir, k).select("user_id", "item_id")
    found = approx_top_k_recommendations(spark, tables_dir, k, probe_fraction).select("user_id", "item_id", F.lit(1).alias("hit"))
    lists = exact.join(found, ["user_id", "item_id"], "left").groupBy("user_id").agg(F.count(F.lit(1)).alias("expected"), F.count("hit").alias("found"))
    return (
        lists.join(users.select("user_id", F.size("features").alias("length")), "user_id")
        .groupBy("length")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("expected").alias("expected"),
            F.sum("found").alias("found"),
            F.avg(F.col("found") / F.col("expected")).alias("recall"),
        )
    )


def model_coverage(spark: SparkSession, tables_dir: str, expected: int = 100) -> DataFrame:
    """Cold-start health: per kind, rated ids and how many the published
    factors cover with a row, a usable vector and the production length."""
    from feedrank.operators.scoring import model_coverage as coverage

    visited = ingest.visited_pairs(T.read_access_log(spark, tables_dir))
    users, items = _factors(spark, tables_dir)
    return coverage(visited, users, items, expected)
