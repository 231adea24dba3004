"""Figures to watch: how many people use the service, and whether scores drift.

Both rest on summaries that can be merged, so no task sees all rows of a day or a
version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.functions.ids import to_id
from feedrank.functions.vectors import is_scorable
from feedrank.operators.ingest import counting, ingest_day
from feedrank.operators.scoring import pair_score, with_item_factors, with_user_factors

#: A sketch has 2 to this power of registers; its estimates are off by about 0.8%.
SKETCH_BITS = 14
PERCENTS = (1, 5, 25, 50, 75, 95, 99)
#: Ranks of quantiles are off by at most one part in so many.
RANK_ACCURACY = 10_000


def daily_users(log: DataFrame) -> DataFrame:
    """``(day, users)``: a HyperLogLog sketch of each ingest day's users. Copies of a
    visit name the same user, so they need not be removed."""
    visits = log.filter(counting()).select(ingest_day().alias("day"), to_id("user").alias("user_id")).where("day is not null")
    return visits.groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def active_users(days: DataFrame, **spans: int) -> DataFrame:
    """For every day of ``days``, the estimated distinct users of the calendar days
    that end with it: a column for each span, such as ``weekly=7``."""
    longest = max(spans.values())
    ends = days.select("users", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("back"), "day").select(F.date_add("day", F.col("back")).alias("day"), "back", "users")
    within = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < n, F.col("users")))).alias(name) for name, n in spans.items()]
    return ends.join(days.select("day"), "day", "left_semi").groupBy("day").agg(*within)


def score_drift(stored: DataFrame, user_factors: DataFrame, item_factors: DataFrame, percents: tuple[int, ...] = PERCENTS) -> DataFrame:
    """Quantiles of the stored scores and of the current factors' scores for the same
    pairs: ``percent, pairs, old_score, new_score``. Pairs that the factors cannot
    score are left out, and NaN counts as 0."""
    joined = with_item_factors(with_user_factors(stored, user_factors), item_factors).filter(is_scorable("u_features", "i_features"))
    both = joined.select(F.nanvl("score", F.lit(0.0)).alias("old_score"), pair_score().alias("new_score"))
    quantiles = [F.percentile_approx(x, [p / 100 for p in percents], RANK_ACCURACY).alias(x) for x in ("old_score", "new_score")]
    found = both.agg(F.count(F.lit(1)).alias("pairs"), *quantiles).where("pairs > 0")
    rows = F.explode(F.arrays_zip(F.array(*map(F.lit, percents)).alias("percent"), "old_score", "new_score"))
    return found.select("pairs", rows.alias("r")).select("r.percent", "pairs", "r.old_score", "r.new_score")
