"""Versioned table sets: each publish writes a complete new version.

Parquet folders cannot be updated in place, and a job must never overwrite a
path that its own plan is reading. A published set is therefore written as

    <root>/<version>/<table>/      one Parquet dataset per table
    <root>/_manifest/              one row per committed version

The data of a version is written first and its manifest row last, so readers
that go through :func:`read_published` only ever see complete versions. A run
that stops half-way leaves an unreferenced folder and no visible rows; the
rerun commits a fresh version. Old versions stay on storage until an operator
removes them; they are never visible once a newer one is committed.

A version may add rows to tables of an earlier one without copying them. Its manifest
row then lists the versions whose folders hold its rows, and these must stay.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "version string, tables array<string>, committed_at timestamp, folders map<string, array<string>>"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError(
            "spark.checkpoint.dir is not set; pass an explicit target folder "
            "or configure a shared checkpoint folder for the session"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder for one job under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/feedrank/{job}"


def new_version_id() -> str:
    """Sortable, unique version id: UTC time then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def publish_version(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    version: str | None = None,
    sort_within: dict[str, list[str]] | None = None,
    partition_by: dict[str, str] | None = None,
    adds_to: dict[str, str] | None = None,
) -> str:
    """Write ``tables`` as one new complete version under ``root``.

    ``partition_by`` names a column per table whose equal values go into one
    file, unless there are so many that adaptive execution splits them, and
    ``sort_within`` the columns to sort each file by, so lookups by that key can
    skip row groups. ``adds_to`` names an earlier version per table whose rows the
    new version holds too, besides those in ``tables``. Returns the version id.
    """
    version = version or new_version_id()
    folders = {name: holders(spark, root, name, old) + [version] * (name in tables) for name, old in (adds_to or {}).items()}
    for name, df in tables.items():
        if name in (partition_by or {}):
            df = df.hint("rebalance", partition_by[name])
        if name in (sort_within or {}):
            df = df.sortWithinPartitions(*sort_within[name])
        df.write.mode("errorifexists").parquet(f"{root}/{version}/{name}")
    row = [(version, sorted({*tables, *folders}), _dt.datetime.now(_dt.timezone.utc), folders)]
    manifest = spark.createDataFrame(row, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("append").parquet(f"{root}/{MANIFEST}")
    return version


def read_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """One row per committed version, or None when nothing is published."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/{MANIFEST}")
    except Exception as exc:  # nothing published yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def holders(spark: SparkSession, root: str, table: str, version: str) -> list[str]:
    """The versions whose folders hold the rows of ``table`` in ``version``."""
    manifest = read_manifest(spark, root)
    row = None if manifest is None else manifest.where(F.col("version") == version).select("folders").first()
    return ((row and row["folders"]) or {}).get(table, [version])


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Id of the version committed last, or None when nothing is published."""
    manifest = read_manifest(spark, root)
    if manifest is None:
        return None
    top = manifest.agg(F.max_by("version", F.struct("committed_at", "version")).alias("v")).first()
    return None if top is None else top["v"]


def read_published(
    spark: SparkSession, root: str, table: str, version: str | None = None
) -> DataFrame:
    """Read ``table`` from ``version`` (default: the newest committed one)."""
    version = version or latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(*(f"{root}/{x}/{table}" for x in holders(spark, root, table, version)))


def write_factors(spark: SparkSession, users: DataFrame, items: DataFrame, root: str) -> str:
    """Publish user and item factor tables together as one new version."""
    return publish_version(
        spark,
        {"user_factors": users, "item_factors": items},
        root,
        sort_within={"user_factors": ["user_id"], "item_factors": ["item_id"]},
    )


def write_scores(spark: SparkSession, scores: DataFrame, root: str) -> str:
    """Publish a score table as one new version, partitioned and
    sorted by user so per-user lookups read few row groups."""
    return publish_version(
        spark,
        {"scores": scores},
        root,
        partition_by={"scores": "user_id"},
        sort_within={"scores": ["user_id", "item_id"]},
    )
