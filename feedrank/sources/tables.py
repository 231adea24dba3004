"""Scans of the service's tables with their declared schemas.

Every table lives as Parquet under a tables folder, one dataset per name
(``<folder>/<name>.parquet``). Reading with a declared schema keeps the jobs
independent of inference and lets Spark prune columns and push filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the inputs, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "access_log": (
        "key int, time string, entity string, entity_2 string, session string, "
        "type string, unix_time bigint, user string"
    ),
    "log_lines": "value string",
    "user_factors": "user_id bigint, features array<double>",
    "item_factors": "item_id bigint, features array<double>",
    "stored_scores": "user_id bigint, item_id bigint, score double",
    "score_writebacks": "user_id bigint, item_id bigint, score double, written_at timestamp",
    "rank_requests": "request_id bigint, user_id bigint, items array<bigint>, requested_at timestamp",
    "als_grid": "param_id bigint, max_iter int, rank int, alpha double, reg_param double",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema (inferred if it has none)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log")


def read_log(spark: SparkSession, path: str, format: str = "parquet", **options: str) -> DataFrame:
    """A visit log from any folder and in any format that Spark reads, with the
    declared schema; jobs take it as ``log``."""
    return spark.read.format(format).schema(SCHEMAS["access_log"]).options(**options).load(path)


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def read_user_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_factors")


def read_item_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_factors")


def read_stored_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_scores")


def read_score_writebacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_writebacks")


def read_rank_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rank_requests")


def read_tuning_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "als_grid")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as one ``value`` row per line.

    Lines are split on ``\\n`` only, so a trailing carriage return stays in
    the text (and makes a whole-line pattern fail) instead of being
    silently dropped by the default line reader.
    """
    return spark.read.option("lineSep", "\n").text(path)
