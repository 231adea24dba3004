"""The job that removes users who asked to be forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators.erasure import named_user, user_before_colons, without_users
from feedrank.sources.tables import table_path
from feedrank.sources.versioned import publish_version, read_published, run_folder

#: Where each table that knows users names them.
USERS = {
    "access_log": lambda: named_user(F.col("user")),
    "log_lines": lambda: user_before_colons(F.col("value")),
    "user_factors": lambda: F.col("user_id"),
    "stored_scores": lambda: F.col("user_id"),
    "score_writebacks": lambda: F.col("user_id"),
    "rank_requests": lambda: F.col("user_id"),
}


def erase_users(spark: SparkSession, tables_dir: str, erased: DataFrame, target: str | None = None) -> DataFrame:
    """Write every table that knows users without those in ``erased`` (``user_id``), all
    as one complete version under ``target``; per table, how many rows stay and go.

    The tables read are left as they are. Delete them, and older versions, once readers
    use the new one: until then the users are not forgotten."""
    target = target or run_folder(spark, "erased_users")
    erased = erased.select("user_id").distinct().checkpoint()
    before = {name: spark.read.parquet(table_path(tables_dir, name)) for name in USERS}
    version = publish_version(spark, {name: without_users(rows, USERS[name](), erased) for name, rows in before.items()}, target)
    counts = []
    for name, rows in before.items():
        kept = read_published(spark, target, name, version).count()
        counts.append((name, kept, rows.count() - kept))
    return spark.createDataFrame(counts, "table_name string, kept bigint, erased bigint")
