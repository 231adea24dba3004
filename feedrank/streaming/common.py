"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedrank.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    The path is written as a glob that matches exactly ``<name>.parquet``,
    so it works whether the table is one file or a folder of files that
    keep landing.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def start(
    df: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` sink and a checkpoint folder."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder. A replayed batch
    rewrites the same folder, so output is written once per batch."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def _read_changes(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def current_table(
    spark: SparkSession,
    root: str,
    key: list[str],
    values: list[str],
    initial: DataFrame | None,
    schema: str,
) -> DataFrame:
    """The keyed table kept by a streaming upsert under ``root``.

    It is the newest compacted version (or ``initial``) with every later
    micro-batch's changes applied, the latest batch winning per key. Changes
    are absolute values, so replaying a batch changes nothing.
    """
    from feedrank.sources.versioned import latest_version, read_published

    compacted = f"{root}/compacted"
    version = latest_version(spark, compacted)
    if version is not None:
        base = read_published(spark, compacted, "table", version)
        through = read_published(spark, compacted, "meta", version).first()["through_batch"]
    else:
        base = initial if initial is not None else spark.createDataFrame([], schema)
        through = -1
    changes = _read_changes(spark, f"{root}/changes")
    if changes is None:
        return base.select(*key, *values)
    latest = (
        changes.filter(F.col("batch_id") > F.lit(through))
        .groupBy(*key)
        .agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        .select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])
    )
    return base.select(*key, *values).join(latest.select(*key), key, "left_anti").unionByName(latest)


def apply_changes(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    batch_id: int,
    key: list[str],
    values: list[str],
    initial: DataFrame | None,
    schema: str,
    compact_every: int,
) -> None:
    """Record one micro-batch's changed keys; every ``compact_every`` batches
    fold everything so far into a new compacted version. A micro-batch
    costs work in proportion to its changes, not to the table."""
    from feedrank.sources.versioned import publish_version

    write_batch(batch.select(*key, *values), f"{root}/changes", batch_id)
    if compact_every > 0 and (batch_id + 1) % compact_every == 0:
        table = current_table(spark, root, key, values, initial, schema)
        meta = spark.createDataFrame([(batch_id,)], "through_batch long")
        publish_version(spark, {"table": table, "meta": meta}, f"{root}/compacted", sort_within={"table": key})
