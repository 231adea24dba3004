"""Re-ranking tables of search result lists for their users.

A request is one row ``request_id, user_id, items`` where ``items`` is the
list in the order search returned it. Copies of a request (same
``request_id``) are redeliveries and collapse to one. Every list is
exploded to positions, scored in one plan of joins, and gathered back per
request with a single sort of at most one list per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.operators.scoring import dot_products, flag_known_users, needs_blocks, resolve_scores


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; copies of a request are identical."""
    return requests.dropDuplicates(["request_id"])


def request_positions(requests: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per list position (from 1) with ``item_id``; with
    ``keep_empty`` an empty list keeps one row with null position and item."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    cols = [c for c in requests.columns if c != "items"]
    return requests.select(*cols, explode("items").alias("_pos", "item_id")).withColumn(
        "position", (F.col("_pos") + 1).cast("int")
    ).drop("_pos")


def resolve_request_scores(
    requests: DataFrame,
    stored: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    keep_empty: bool = False,
) -> DataFrame:
    """Per position of every (de-duplicated) request: score and tier.

    Lists repeat items and users repeat searches, so scores are resolved
    once per distinct ``(user_id, item_id)`` pair (a few times fewer rows
    than positions) and joined back to the positions as narrow rows; only
    the distinct pairs ever travel with a factor vector. Where pairs are scored
    in blocks, no vector travels with them, and positions meet the scores directly.
    """
    positions = request_positions(dedupe_requests(requests), keep_empty=keep_empty)
    if needs_blocks(item_factors):
        return resolve_scores(positions, stored, user_factors, item_factors)
    pairs = positions.filter(F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    return _scored_positions(positions, resolve_scores(pairs, stored, user_factors, item_factors))


def _scored_positions(positions: DataFrame, resolved: DataFrame) -> DataFrame:
    """Positions with the ``score`` and ``tier`` of their pair."""
    joined = positions.join(resolved, ["user_id", "item_id"], "left")
    return joined.withColumn("score", F.coalesce("score", F.lit(0.0))).withColumn(
        "tier", F.coalesce("tier", F.lit("default"))
    )


def _tier_rank(tier: Column) -> Column:
    return F.when(tier == "stored", 0).when(tier == "computed", 1).otherwise(2)


def _descending(value: Column) -> Column:
    """Sort key that orders ``value`` descending in an ascending sort; adding
    0.0 folds -0.0 into 0.0 so both zeros tie."""
    return -value + F.lit(0.0)


def _ranked_lists(scored: DataFrame, extra: list[Column] | None = None, with_scores: bool = False) -> DataFrame:
    """Gather scored positions back into one ranked list per request, with the
    score of each item if asked for."""
    # Only what the order follows from is shuffled; the sort keys are made afterwards.
    score = F.col("score") if with_scores else F.col("score").cast("float")
    entry = F.when(
        F.col("position").isNotNull(),
        F.struct(score.alias("score"), _tier_rank(F.col("tier")).alias("t"), F.col("position").alias("p"), F.col("item_id").alias("item")),
    )
    keyed = lambda e: F.struct(
        _descending(e["score"].cast("float")).alias("s"),
        e["t"].alias("t"),
        F.when(e["t"] == 0, e["item"]).otherwise(e["p"].cast("bigint")).alias("tie"),
        e["p"].alias("p"),
        e["item"].alias("item"),
        e["score"].alias("score"),
    )
    ranked = F.array_sort(F.transform(F.collect_list(entry), keyed))
    lists = scored.groupBy("request_id", "user_id").agg(ranked.alias("_ranked"), *(extra or []))
    ranked = F.transform("_ranked", lambda e: e["item"]).alias("ranked_items")
    scores = [F.transform("_ranked", lambda e: e["score"]).alias("scores")] if with_scores else []
    return lists.select("request_id", "user_id", ranked, *scores, *(c for c in lists.columns[3:]))


def rerank(
    requests: DataFrame, stored: DataFrame, user_factors: DataFrame, item_factors: DataFrame, with_scores: bool = False
) -> DataFrame:
    """Each request's items ordered by resolved score, keeping every item.

    The sort key is the score narrowed to float (descending), then the tier
    (stored, computed, default), then ``item_id`` for stored items and the
    list position for the others. Empty lists stay empty.
    """
    scored = resolve_request_scores(requests, stored, user_factors, item_factors, keep_empty=True)
    return _ranked_lists(scored, with_scores=with_scores)


def rerank_resolved(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Like :func:`rerank` with scores, for requests whose distinct pairs are resolved."""
    positions = request_positions(dedupe_requests(requests), keep_empty=True)
    return _ranked_lists(_scored_positions(positions, resolved), with_scores=True)


def rerank_strict(requests: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Order each list by model score alone; flag unknown users and items.

    ``status`` is ``unknown_user`` when the user has no factor row (even for
    an empty list), else ``unknown_item`` when some item is not scorable
    with that user, else ``ok``. Only ``ok`` rows carry ``ranked_items``,
    ordered by double score descending with ties in list order.
    """
    positions = request_positions(dedupe_requests(requests), keep_empty=True)
    # Score each distinct (user, item) pair once, then join the narrow scores
    # back; the user's presence comes from a marker join without vectors.
    pairs = positions.filter(F.col("item_id").isNotNull()).select("user_id", "item_id")
    scored_pairs = dot_products(pairs, user_factors, item_factors).withColumnRenamed("score", "_score")
    known = user_factors.select("user_id", F.lit(True).alias("u_known"))
    positions = positions.join(scored_pairs, ["user_id", "item_id"], "left")
    score = F.col("_score")
    has_item = F.col("position").isNotNull()
    entry = F.when(
        has_item,
        F.struct(_descending(score).alias("s"), F.col("position").alias("p"), F.col("item_id").alias("item")),
    )
    grouped = positions.groupBy("request_id", "user_id").agg(
        F.max(has_item & score.isNull()).alias("_unscorable"),
        F.array_sort(F.collect_list(entry)).alias("_ranked"),
    )
    # Lists are gathered per request before the join by user, so the requests of
    # a busy user spread over many tasks.
    grouped = grouped.join(known, "user_id", "left").withColumn("_known", F.coalesce("u_known", F.lit(False)))
    status = (
        F.when(~F.col("_known"), F.lit("unknown_user"))
        .when(F.coalesce(F.col("_unscorable"), F.lit(False)), F.lit("unknown_item"))
        .otherwise(F.lit("ok"))
    )
    return grouped.withColumn("status", status).select(
        "request_id",
        "user_id",
        "status",
        F.when(F.col("status") == "ok", F.transform("_ranked", lambda e: e["item"])).alias("ranked_items"),
    )


def tier_summary(
    requests: DataFrame, stored: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """Per UTC day and tier: list positions served and requests touched."""
    scored = resolve_request_scores(requests, stored, user_factors, item_factors)
    return scored.groupBy(utc_day("requested_at").alias("day"), "tier").agg(
        F.count(F.lit(1)).alias("positions"), F.countDistinct("request_id").alias("requests")
    )


def rerank_impact(
    requests: DataFrame, stored: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """Per UTC day: non-empty requests, those whose first result changes under
    re-ranking, and those among them from users the model knows."""
    reqs = requests.filter(F.size("items") > 0).select("request_id", "user_id", "items", "requested_at")
    scored = resolve_request_scores(reqs, stored, user_factors, item_factors)
    ranked = _ranked_lists(
        scored,
        [
            F.max(F.when(F.col("position") == 1, F.col("item_id"))).alias("_first"),
            F.max("requested_at").alias("requested_at"),
        ],
    )
    known = user_factors.select("user_id", F.lit(True).alias("_known"))
    changed = F.col("_first") != F.col("ranked_items")[0]
    return (
        ranked.join(known, "user_id", "left")
        .groupBy(utc_day("requested_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(changed, 1)).alias("changed"),
            F.count(F.when(changed & F.col("_known").isNotNull(), 1)).alias("known_changed"),
        )
    )


def request_user_summary(requests: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Per requesting user: distinct requests and whether the model knows them."""
    per_user = requests.groupBy("user_id").agg(F.countDistinct("request_id").alias("requests"))
    return flag_known_users(per_user, user_factors).select("user_id", "is_known", "requests")
