"""Scores for user-item pairs from stored score tables and factor tables.

A requested pair gets its score from the first tier that applies:

* ``stored``   - the pair is in the stored score table (even when the
  factors would say otherwise);
* ``computed`` - both sides have usable factor vectors of equal length, and
  the score is their double dot product (NaN counts as 0);
* ``default``  - 0.0.

Joins are plain equi-joins, so adaptive execution picks broadcast or
shuffle joins from runtime sizes and splits skewed keys (a monitoring
account or a very popular item) in sort-merge joins. Where the item factors
are too many to broadcast, a join would shuffle a vector with every pair;
such pairs are scored in blocks (see :mod:`feedrank.operators.products`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.functions.vectors import dot_or_zero, is_scorable, is_usable

TIERS = ("stored", "computed", "default")

#: Item factors up to this many are looked up by a join, more are met in blocks.
ITEMS_TO_JOIN = 10_000

#: Up to this many pairs are sent to every task that reads a large score table.
PAIRS_TO_SEND = 1_000_000


def factor_side(factors: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Factor table renamed to ``<prefix>_features`` with a presence marker
    ``<prefix>_known`` for left joins."""
    return factors.select(
        F.col(id_col),
        F.col("features").alias(f"{prefix}_features"),
        F.lit(True).alias(f"{prefix}_known"),
    )


def with_user_factors(df: DataFrame, user_factors: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Left-join the user's factor vector as ``u_features`` / ``u_known``."""
    side = factor_side(user_factors.withColumnRenamed("user_id", user_col), user_col, "u")
    return df.join(side, user_col, "left")


def with_item_factors(df: DataFrame, item_factors: DataFrame, item_col: str = "item_id") -> DataFrame:
    """Left-join the item's factor vector as ``i_features`` / ``i_known``."""
    side = factor_side(item_factors.withColumnRenamed("item_id", item_col), item_col, "i")
    return df.join(side, item_col, "left")


def dot_score(df: DataFrame, left: str, right: str, out: str = "score") -> DataFrame:
    """Add the double dot product of two vector columns (null when the pair
    is not scorable; NaN counts as 0)."""
    return df.withColumn(out, dot_or_zero(left, right))


def pair_score() -> Column:
    """Dot product of the joined vectors; null when the pair is not scorable."""
    return dot_or_zero("u_features", "i_features")


def needs_blocks(item_factors: DataFrame) -> bool:
    """Whether the items are too many to look up their vectors by a join."""
    return item_factors.count() > ITEMS_TO_JOIN


def dot_products(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Each of the ``(user_id, item_id)`` pairs once, with its dot product as ``score``;
    pairs that are not scorable have none or are left out."""
    from feedrank.operators.products import score_given_pairs

    if needs_blocks(item_factors):
        return score_given_pairs(pairs, user_factors, item_factors)
    return with_item_factors(with_user_factors(pairs.distinct(), user_factors), item_factors).select("user_id", "item_id", pair_score().alias("score"))


def score_pairs(
    pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """Distinct scorable ``(user_id, item_id)`` pairs with their dot product;
    pairs lacking a usable or equal-length vector give no row."""
    from feedrank.operators.products import score_given_pairs

    if needs_blocks(item_factors):
        return score_given_pairs(pairs, user_factors, item_factors)
    joined = with_item_factors(
        pairs.select("user_id", "item_id").distinct().join(
            user_factors.select("user_id", F.col("features").alias("u_features")), "user_id"
        ),
        item_factors,
    )
    return joined.filter(is_scorable("u_features", "i_features")).select(
        "user_id", "item_id", pair_score().alias("score")
    )


def lookup_scores(pairs: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored scores of the requested pairs; pairs not stored give no row."""
    return stored.join(pairs.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_semi")


def stored_near(pairs: DataFrame, stored: DataFrame) -> DataFrame:
    """The part of a large score table that resolving distinct ``pairs`` needs. Most
    requested pairs are of users without stored scores; if few others are left, they
    are sent to the tasks that read the table, so that it is not shuffled."""
    near = pairs.join(stored.select("user_id").distinct(), "user_id", "left_semi").select("user_id", "item_id").checkpoint()
    return stored.join(F.broadcast(near), ["user_id", "item_id"], "left_semi") if near.count() <= PAIRS_TO_SEND else stored


def resolve_scores(
    positions: DataFrame,
    stored: DataFrame,
    user_factors: DataFrame | None,
    item_factors: DataFrame,
) -> DataFrame:
    """Add ``score`` and ``tier`` to rows with ``user_id`` and ``item_id``.

    Vectors are joined first, the dot product is computed, and the vectors
    are dropped before the stored-score join shuffles the rows by pair.
    Pass ``user_factors=None`` when the rows already carry the user's
    vector as ``u_features`` (joined once per request, before exploding).
    """
    if user_factors is not None and needs_blocks(item_factors):
        scores = dot_products(positions.select("user_id", "item_id"), user_factors, item_factors)
        computed = positions.join(scores.withColumnRenamed("score", "_computed"), ["user_id", "item_id"], "left")
    else:
        with_users = positions if user_factors is None else with_user_factors(positions, user_factors)
        with_vectors = with_item_factors(with_users, item_factors)
        computed = with_vectors.withColumn("_computed", pair_score()).drop(
            "u_features", "i_features", "u_known", "i_known"
        )
    stored_side = stored.select("user_id", "item_id", F.col("score").alias("_stored"))
    joined = computed.join(stored_side, ["user_id", "item_id"], "left")
    tier = (
        F.when(F.col("_stored").isNotNull(), F.lit("stored"))
        .when(F.col("_computed").isNotNull(), F.lit("computed"))
        .otherwise(F.lit("default"))
    )
    score = F.coalesce(F.col("_stored"), F.col("_computed"), F.lit(0.0))
    return joined.withColumn("score", score).withColumn("tier", tier).drop("_stored", "_computed")


def flag_known_users(df: DataFrame, user_factors: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Add ``is_known``: the user has a factor row, whatever its vector."""
    ids = user_factors.select(F.col("user_id").alias(user_col), F.lit(True).alias("is_known"))
    return df.join(ids, user_col, "left").withColumn("is_known", F.coalesce("is_known", F.lit(False)))


def select_cohort(user_factors: DataFrame, max_user_id: int = 10000) -> DataFrame:
    """Users whose scores are precomputed; the bound is inclusive."""
    return user_factors.filter(F.col("user_id") <= F.lit(max_user_id))


def precompute_scores(users: DataFrame, items: DataFrame) -> DataFrame:
    """Every scorable pair of a user and an item with its dot product.

    The output is the product itself; it is produced block by block (see
    :mod:`feedrank.operators.products`), so no task ever holds more than a
    bounded slice of either side.
    """
    from feedrank.operators.products import score_all_pairs

    return score_all_pairs(users, items)


def factor_length_audit(user_factors: DataFrame, item_factors: DataFrame, expected: int = 100) -> DataFrame:
    """Factor rows that cannot be scored against a model of rank ``expected``."""

    def bad(df: DataFrame, id_col: str, kind: str) -> DataFrame:
        length = F.when(F.col("features").isNotNull(), F.size("features"))
        return df.select(
            F.lit(kind).alias("kind"),
            F.col(id_col).alias("id"),
            length.cast("int").alias("length"),
        ).filter(F.col("length").isNull() | (F.col("length") != F.lit(expected)))

    return bad(user_factors, "user_id", "user").unionByName(bad(item_factors, "item_id", "item"))


def stale_scores(
    stored: DataFrame, user_factors: DataFrame, item_factors: DataFrame, tolerance: float = 1e-3
) -> DataFrame:
    """Stored scores of scorable pairs that differ from the current dot product
    by more than ``tolerance``."""
    joined = with_item_factors(with_user_factors(stored, user_factors), item_factors)
    current = pair_score()
    return (
        joined.filter(is_scorable("u_features", "i_features"))
        .select("user_id", "item_id", F.col("score").alias("stored"), current.alias("current"))
        .withColumn("diff", F.col("stored") - F.col("current"))
        .filter(F.abs("diff") > F.lit(tolerance))
    )


def orphan_scores(stored: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Stored scores whose user or item has no usable vector."""
    users = user_factors.filter(is_usable("features")).select("user_id", F.lit(True).alias("_u"))
    items = item_factors.filter(is_usable("features")).select("item_id", F.lit(True).alias("_i"))
    joined = stored.join(users, "user_id", "left").join(items, "item_id", "left")
    u_missing = F.col("_u").isNull()
    i_missing = F.col("_i").isNull()
    missing = (
        F.when(u_missing & i_missing, F.lit("both"))
        .when(u_missing, F.lit("user"))
        .when(i_missing, F.lit("item"))
    )
    return joined.select("user_id", "item_id", "score", missing.alias("missing")).filter(
        F.col("missing").isNotNull()
    )


def model_coverage(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame, expected: int = 100) -> DataFrame:
    """How much of the rated catalogue the published factors cover, per kind
    (``user``, ``item``): rated ids, ids with a factor row, with a usable
    vector, with a vector of the production length, and ids with no row."""

    def side(ids: DataFrame, factors: DataFrame, id_col: str, kind: str) -> DataFrame:
        f = factors.select(
            F.col(id_col).cast("bigint").alias("id"),
            F.lit(True).alias("_row"),
            is_usable("features").alias("_usable"),
            F.coalesce(F.size("features") == F.lit(expected), F.lit(False)).alias("_full"),
        )
        joined = ids.select(F.col(id_col).cast("bigint").alias("id")).distinct().join(f, "id", "left")
        return joined.agg(
            F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("rated"),
            F.count(F.when(F.col("_row"), 1)).alias("with_factors"),
            F.count(F.when(F.col("_usable"), 1)).alias("usable"),
            F.count(F.when(F.col("_full"), 1)).alias("production_length"),
            F.count(F.when(F.col("_row").isNull(), 1)).alias("missing"),
        )

    return side(ratings, user_factors, "user_id", "user").unionByName(side(ratings, item_factors, "item_id", "item"))
