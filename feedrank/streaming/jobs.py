"""Streaming jobs: ratings, rating lines, search requests and write-backs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import ingest, parsing, ranking
from feedrank.sources import tables as T
from feedrank.sources.versioned import new_version_id, run_folder
from feedrank.streaming.common import apply_changes, current_table, run_to_end, start, stream_table, write_batch

KEY = ["user_id", "item_id"]
RATINGS_SCHEMA = "user_id int, item_id int, rating double"
SCORES_SCHEMA = "user_id bigint, item_id bigint, score double"


def _default_target(spark: SparkSession, job: str) -> str:
    """A fresh deployment folder under the shared checkpoint folder. Pass the
    same ``target`` again to resume a deployment after a stop."""
    return f"{run_folder(spark, job)}/{new_version_id()}"


def stream_implicit_ratings(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    trigger: dict | None = None,
    compact_every: int = 10,
) -> DataFrame:
    """Keep the ratings table current as log rows arrive.

    Copies of a visit are dropped by a stateful de-duplication on
    ``(key, time)``, so a copy arriving in a later batch still counts once;
    per-pair counts live in streaming state and each micro-batch records
    the changed pairs' absolute counts; every ``compact_every`` batches they
    are folded into a new complete version of the ratings table (see
    :func:`feedrank.streaming.common.current_table`).
    Rejected rows go to a quarantine folder through a second query on the
    same source, with its own checkpoint. Visits may arrive in any order and
    however late, so the de-duplication keeps the key of every visit.
    """
    target = target or _default_target(spark, "stream_implicit_ratings")
    log = stream_table(spark, tables_dir, "access_log")
    classified = ingest.classify_log(log)

    counting = classified.filter(F.col("reason").isNull()).select("key", "time", "user_id", "item_id")
    counting = counting.dropDuplicates(["key", "time"])
    counts = counting.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).cast("double").alias("rating"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        apply_changes(
            spark, f"{target}/ratings", batch, batch_id, KEY, ["rating"], None, RATINGS_SCHEMA, compact_every
        )

    rejected = classified.filter(F.col("reason").isNotNull()).select(
        "key", "time", "user", "entity", "entity_2", "reason"
    )

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{target}/rejected_visits", batch_id)

    run_to_end(
        [
            start(counts, f"{target}/_checkpoints/ratings", publish, "update", trigger),
            start(rejected, f"{target}/_checkpoints/rejected", quarantine, "append", trigger),
        ]
    )
    return current_table(spark, f"{target}/ratings", KEY, ["rating"], None, RATINGS_SCHEMA)


def stream_parse_rating_lines(
    spark: SparkSession, tables_dir: str, target: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Parse rating lines from files as they land; unparsed lines go to a
    quarantine folder. Every file is processed once across restarts."""
    target = target or _default_target(spark, "stream_parse_rating_lines")
    lines = stream_table(spark, tables_dir, "log_lines")
    status = parsing.parse_with_status(lines, parsing.RATING_LINE_PATTERN, parsing.RATING_LINE_FIELDS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.filter("parsed").select("user_id", "item_id", "rating"), f"{target}/ratings", batch_id)
        write_batch(batch.filter("NOT parsed").select("value"), f"{target}/unparsed_lines", batch_id)
        batch.unpersist()

    run_to_end([start(status, f"{target}/_checkpoints/lines", write, "append", trigger)])
    return _read_batches(spark, f"{target}/ratings", RATINGS_SCHEMA)


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(folder).select(*[c.split()[0] for c in schema.split(", ")])
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def stream_rank_requests(
    spark: SparkSession, tables_dir: str, target: str | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Re-rank search requests as they arrive, against the published stored
    scores and factors (fixed during the run). A request that arrives twice
    is emitted once: new requests pass a stateful de-duplication on
    ``request_id`` before each micro-batch is re-ranked with the batch
    operator."""
    target = target or _default_target(spark, "stream_rank_requests")
    requests = stream_table(spark, tables_dir, "rank_requests")
    fresh = requests.dropDuplicates(["request_id"])
    stored = T.read_stored_scores(spark, tables_dir)
    users = T.read_user_factors(spark, tables_dir)
    items = T.read_item_factors(spark, tables_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = ranking.rerank(batch, stored, users, items).select("request_id", "user_id", "ranked_items")
        write_batch(ranked, f"{target}/ranked", batch_id)

    run_to_end([start(fresh, f"{target}/_checkpoints/requests", write, "append", trigger)])
    return _read_batches(spark, f"{target}/ranked", "request_id bigint, user_id bigint, ranked_items array<bigint>")


def stream_score_writebacks(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    trigger: dict | None = None,
    compact_every: int = 10,
) -> DataFrame:
    """Apply score write-backs to the stored score table as they arrive.

    The newest write per pair (latest ``written_at``, then greatest score)
    is kept in streaming state, so a late row never replaces a newer write;
    each micro-batch records the changed pairs, and every ``compact_every``
    batches they are folded into a new complete version of the table, which
    starts from the stored scores."""
    target = target or _default_target(spark, "stream_score_writebacks")
    writes = stream_table(spark, tables_dir, "score_writebacks")
    newest = writes.groupBy("user_id", "item_id").agg(F.max(F.struct("written_at", "score")).alias("_w"))
    initial = T.read_stored_scores(spark, tables_dir).select("user_id", "item_id", "score")

    def publish(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("user_id", "item_id", F.col("_w.score").alias("score"))
        apply_changes(spark, f"{target}/scores", updates, batch_id, KEY, ["score"], initial, SCORES_SCHEMA, compact_every)

    run_to_end([start(newest, f"{target}/_checkpoints/writebacks", publish, "update", trigger)])
    return current_table(spark, f"{target}/scores", KEY, ["score"], initial, SCORES_SCHEMA)
