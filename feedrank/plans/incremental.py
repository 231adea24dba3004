"""Updating the ratings table one ingest day at a time.

Copies of a visit share their ``key`` and therefore their ingest day, so a
day's contribution (counting visits per user and item) can be computed from
that day's rows alone. Contributions are stored partitioned by day; writing
a day replaces only that day's partition, so re-running a day replaces its
contribution instead of adding it twice, and the days already present are
exactly the days applied. The ratings table is the sum of the contributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import ingest
from feedrank.sources import tables as T
from feedrank.sources.versioned import new_version_id, run_folder

CONTRIBUTION_SCHEMA = "user_id int, item_id int, visits bigint, day int"


def ingest_day(key: str = "key"):
    """Ingest day ``yyyymmdd`` from the hour key ``yyyymmddhh``."""
    return (F.col(key) / F.lit(100)).cast("int")


def applied_days(spark: SparkSession, root: str) -> dict[int, int]:
    """Days whose contribution is stored under ``root``, and the number of log
    rows that each was made from."""
    try:
        days = spark.read.schema(CONTRIBUTION_SCHEMA).parquet(root).filter("user_id is null").groupBy("day").agg(F.max("visits").alias("rows")).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return {}
        raise
    return {int(r["day"]): r["rows"] for r in days}


def day_filter(days: list[int], key: str = "key"):
    """Rows of ``days`` as ranges of the hour key, which Parquet can push
    down to skip row groups (a function of the key could not be pushed)."""
    cond = F.lit(False)
    for day in sorted(set(days)):
        cond = cond | F.col(key).between(day * 100, day * 100 + 99)
    return cond


def day_contributions(log: DataFrame, days: list[int] | None = None) -> DataFrame:
    """Counting visits per (day, user, item) for ``days`` (all when None)."""
    rows = log if days is None else log.filter(day_filter(days))
    visits = ingest.resolve_interactions(rows, extra=[ingest_day().alias("day")])
    return visits.groupBy("day", "user_id", "item_id").agg(F.count(F.lit(1)).alias("visits"))


def apply_days(log: DataFrame, root: str, days: list[int]) -> None:
    """Write the contributions of ``days``, replacing any earlier run of them.

    Each day also gets a row without a user that holds the number of its log
    rows. So a day without counting visits is replaced too, and a day whose rows
    have changed since is known.
    """
    if not days:
        return
    asked = log.sparkSession.createDataFrame([(day,) for day in days], "day int")
    rows = log.filter(day_filter(days)).groupBy(ingest_day().alias("day")).agg(F.count(F.lit(1)).alias("visits"))
    marks = asked.join(rows, "day", "left").select("day", F.coalesce("visits", F.lit(0)).alias("visits"))
    # No repartition by day: one busy day must not land in a single task.
    (
        day_contributions(log, days).unionByName(marks, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(root)
    )


def pending_days(spark: SparkSession, log: DataFrame, root: str) -> list[int]:
    """Ingest days of the log that are not yet applied, or whose rows have
    changed in number since, oldest first."""
    present = {r["day"]: r["count"] for r in log.groupBy(ingest_day().alias("day")).count().collect() if r["day"] is not None}
    applied = applied_days(spark, root)
    return sorted(day for day, rows in present.items() if applied.get(day) != rows)


def ratings_from_contributions(spark: SparkSession, root: str) -> DataFrame:
    """The ratings table: summed contributions per (user, item)."""
    if not applied_days(spark, root):
        return spark.createDataFrame([], "user_id int, item_id int, rating double")
    return (
        spark.read.schema(CONTRIBUTION_SCHEMA)
        .parquet(root)
        .filter("user_id is not null")
        .groupBy("user_id", "item_id")
        .agg(F.sum("visits").cast("double").alias("rating"))
    )


def daily_incremental_ratings(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    days_per_job: int = 31,
    days: list[int] | None = None,
) -> DataFrame:
    """Apply every ingest day not yet applied, oldest first, then return the
    ratings table. Days are applied in jobs of up to ``days_per_job`` days.
    Pass the same ``target`` again to resume at the first unapplied day
    after a stop, or to apply newly landed days; without one, a fresh
    contributions folder is started under the shared checkpoint folder.

    A scheduler that knows which days landed passes ``days`` (``yyyymmdd``)
    and skips scanning the log's keys to find them; those days are applied
    (or re-applied, replacing their earlier contribution).
    """
    root = target or f"{run_folder(spark, 'daily_ratings')}/{new_version_id()}/contributions"
    log = T.read_access_log(spark, tables_dir)
    todo = sorted(set(days)) if days is not None else pending_days(spark, log, root)
    for start in range(0, len(todo), days_per_job):
        apply_days(log, root, todo[start : start + days_per_job])
    return ratings_from_contributions(spark, root)
