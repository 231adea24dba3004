"""From raw visit logs to implicit ratings.

A visit log row carries a user, an entity and an optional second entity as
text. A row *counts* when the user and the entity both hold a visible
character, the user is an id, and either ``entity_2`` or, failing that,
``entity`` is an id; the item is the first of those that is an id. Rows that
share ``(key, time)`` are copies of one visit and count once. A rating is the
number of counting visits of a user to an item, as a double.

The copy removal shuffles only the four narrow columns of counting rows by
``(key, time)``, which spreads evenly whatever the skew of users or items;
the per-pair counts are then pre-aggregated map-side before their own
shuffle, so a hot user or item never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.functions.ids import has_visible_char, to_id

# Reasons a visit does not count, in the order they are tested.
REJECT_REASONS = ("blank_user", "blank_entity", "bad_user", "bad_entity")

VISIT_KEY = ["key", "time"]



def item_of(entity: Column | str = "entity", entity_2: Column | str = "entity_2") -> Column:
    """The visited item: ``entity_2`` when it is an id, else ``entity``."""
    return F.coalesce(to_id(entity_2), to_id(entity))


def reject_reason(
    user: str = "user", entity: str = "entity", entity_2: str = "entity_2"
) -> Column:
    """First reason a row does not count, or null when it counts."""
    return (
        F.when(~has_visible_char(user), F.lit("blank_user"))
        .when(~has_visible_char(entity), F.lit("blank_entity"))
        .when(to_id(user).isNull(), F.lit("bad_user"))
        .when(item_of(entity, entity_2).isNull(), F.lit("bad_entity"))
    )


def classify_log(
    log: DataFrame, user: str = "user", entity: str = "entity", entity_2: str = "entity_2"
) -> DataFrame:
    """Add ``user_id``, ``item_id`` and ``reason`` (null for counting rows)."""
    return log.select(
        "*",
        to_id(user).alias("user_id"),
        item_of(entity, entity_2).alias("item_id"),
        reject_reason(user, entity, entity_2).alias("reason"),
    )


def counting(user: str = "user", entity: str = "entity", entity_2: str = "entity_2") -> Column:
    """Whether a row counts; the null tests come first, as scans can use them."""
    return (
        F.col(user).isNotNull()
        & F.col(entity).isNotNull()
        & has_visible_char(user)
        & has_visible_char(entity)
        & to_id(user).isNotNull()
        & item_of(entity, entity_2).isNotNull()
    )


def visited_pairs(log: DataFrame, *extra: str) -> DataFrame:
    """``(user_id, item_id)`` and ``extra`` columns of every counting row. Copies of a
    visit are still in it: for jobs that only ask which ids occur."""
    return log.filter(counting()).select(to_id("user").alias("user_id"), item_of().alias("item_id"), *extra)


def resolve_interactions(
    log: DataFrame,
    user: str = "user",
    entity: str = "entity",
    entity_2: str = "entity_2",
    extra: list[Column] | None = None,
) -> DataFrame:
    """Counting rows as ``key, time, user_id, item_id`` plus ``extra`` columns,
    one row per visit (copies sharing ``(key, time)`` collapse)."""
    cols = [
        F.col("key"),
        F.col("time"),
        to_id(user).alias("user_id"),
        item_of(entity, entity_2).alias("item_id"),
    ] + list(extra or [])
    return log.filter(counting(user, entity, entity_2)).select(*cols).dropDuplicates(VISIT_KEY)


def rejected_visits(
    log: DataFrame, user: str = "user", entity: str = "entity", entity_2: str = "entity_2"
) -> DataFrame:
    """Visits that do not count, with their raw text and the reason."""
    reason = reject_reason(user, entity, entity_2)
    return (
        log.select("key", "time", user, entity, entity_2, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(VISIT_KEY)
    )


def rejected_summary(rejected: DataFrame) -> DataFrame:
    """Number of rejected visits per reason."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("visits"))


def implicit_ratings(visits: DataFrame) -> DataFrame:
    """Visit count per ``(user_id, item_id)`` as a double rating."""
    return visits.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).cast("double").alias("rating")
    )


def ratings_from_log(log: DataFrame) -> DataFrame:
    """Ratings straight from a raw log: clean, de-copy, count."""
    return implicit_ratings(resolve_interactions(log))


def duplicate_visits(log: DataFrame) -> DataFrame:
    """``(key, time)`` values delivered more than once, with their row count."""
    return (
        log.groupBy(*VISIT_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def ingest_hour_start(key: Column | str = "key") -> Column:
    """Start of the ingest hour ``yyyymmddhh`` as a UTC timestamp, or null."""
    key = F.col(key) if isinstance(key, str) else key
    text = key.cast("string")
    # The explicit +0000 offset keeps the result independent of the session
    # time zone; impossible hours (24, month 13, ...) give null.
    return F.when(
        text.rlike(r"\A[0-9]{10}\z"),
        F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit("yyyyMMddHHZ")),
    )


def ingest_day(key: Column | str = "key") -> Column:
    """The date part of an hour key ``yyyymmddhh``, or null if it is no date."""
    key = F.col(key) if isinstance(key, str) else key
    day = F.substring(key.cast("string"), 1, 8)
    return F.when(key.cast("string").rlike(r"\A[0-9]{10}\z"), F.try_to_timestamp(F.concat(day, F.lit("+0000")), F.lit("yyyyMMddZ")).cast("date"))


def late_visits(log: DataFrame, max_lateness_ms: int = 3_600_000) -> DataFrame:
    """Visits whose client time lies more than ``max_lateness_ms`` before the
    start of the ingest hour they were filed under."""
    start_ms = F.unix_millis(ingest_hour_start("key"))
    return (
        log.select("key", "time", (start_ms - F.col("unix_time")).alias("lateness_ms"))
        .filter(F.col("lateness_ms") > max_lateness_ms)
        .dropDuplicates(VISIT_KEY)
    )


def visit_details(log: DataFrame) -> DataFrame:
    """One typed interaction per counting visit, with event time and kind."""
    return resolve_interactions(
        log,
        extra=[
            F.timestamp_millis(F.col("unix_time")).alias("event_time"),
            F.lower(F.trim(F.col("type"))).alias("type"),
        ],
    )


def item_reach(visits: DataFrame) -> DataFrame:
    """Per item: counting visits and distinct users."""
    return visits.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("user_id").alias("users")
    )


def approx_item_reach(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per item, an estimate of its distinct users (HyperLogLog++).

    Copies of a visit name the same user, so no copy removal is needed and the
    only shuffle carries small sketches per item and partition.
    """
    return visited_pairs(log).groupBy("item_id").agg(F.approx_count_distinct("user_id", rsd=rsd).alias("users"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: counting visits, distinct items and the largest rating."""
    return ratings.groupBy("user_id").agg(
        F.sum("rating").cast("bigint").alias("visits"),
        F.count(F.lit(1)).alias("items"),
        F.max("rating").alias("max_rating"),
    )


def relevant_items(
    ratings: DataFrame,
    threshold: float = 0.0,
    user_col: str = "user_id",
    item_col: str = "item_id",
    rating_col: str = "rating",
) -> DataFrame:
    """Per rated user, the ascending array of distinct items rated at or above
    ``threshold``; users with none keep a row with an empty array. NaN and
    null ratings are never relevant."""
    r = F.col(rating_col)
    hit = F.when((r >= F.lit(threshold)) & ~F.isnan(r), F.col(item_col))
    return ratings.groupBy(user_col).agg(
        F.sort_array(F.array_distinct(F.collect_list(hit))).alias("ground_truth")
    )


def candidate_pairs(ratings: DataFrame) -> DataFrame:
    """Every rated user with every rated item. Each side is made distinct
    before the product, so the product never sees repeated ids."""
    users = ratings.select("user_id").distinct()
    items = ratings.select("item_id").distinct()
    return users.crossJoin(items)


def fold_of(user_id: str = "user_id", item_id: str = "item_id", num_folds: int = 3,
            seed: int = 0) -> Column:
    """Repeatable fold: first 8 hex digits of md5('seed:user:item'), unsigned,
    modulo ``num_folds``. Independent of partitioning and row order."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col(user_id).cast("string"),
                       F.col(item_id).cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(num_folds)).cast("int")


def kfold_split(ratings: DataFrame, num_folds: int = 3, seed: int = 0) -> DataFrame:
    """Ratings with a ``fold`` column in ``[0, num_folds)``."""
    return ratings.withColumn("fold", fold_of(num_folds=num_folds, seed=seed))
