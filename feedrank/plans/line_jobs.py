"""Jobs over raw ``user::item::rating`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import ingest, parsing, training
from feedrank.sources.tables import read_log_lines
from feedrank.sources.versioned import publish_version, read_published, run_folder


def parse_rating_lines(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the rating lines into typed ratings and publish them together
    with the quarantined lines that do not parse (text kept exactly)."""
    target = target or run_folder(spark, "parsed_rating_lines")
    lines = read_log_lines(spark, tables_dir)
    status = parsing.parse_with_status(lines, parsing.RATING_LINE_PATTERN, parsing.RATING_LINE_FIELDS)
    version = publish_version(
        spark,
        {
            "ratings": status.filter("parsed").select("user_id", "item_id", "rating"),
            "unparsed_lines": status.filter("NOT parsed").select("value"),
        },
        target,
    )
    return read_published(spark, target, "ratings", version)


def train_on_rating_files(spark: SparkSession, path: str, num_folds: int = 3, seed: int = 0) -> DataFrame:
    """Fit star ratings from a folder of text files and report the error on a
    held-out fold, beside that of the mean rating. Lines may end in LF, CR or
    both. Held-out lines count as ``scored`` if their user and item occur in the
    rest; without any, the errors are null."""
    parsed = parsing.parse_rating_lines(spark.read.text(path))
    folded = ingest.kfold_split(parsed, num_folds, seed).checkpoint(eager=True)
    heldout, rest = folded.filter("fold = 0"), folded.filter("fold <> 0")
    known = F.when(F.col("fold") != 0, F.col("rating"))
    size = folded.agg(F.count(F.lit(1)).alias("all"), F.count(known).alias("lines"), F.avg(known).alias("mean")).first()
    scored = heldout.withColumn("prediction", F.lit(None).cast("float")).limit(0)
    if size["lines"]:
        als = training.als_estimator(num_blocks=training.suggested_blocks(size["lines"]), seed=seed).setImplicitPrefs(False)
        scored = als.setColdStartStrategy("drop").fit(rest).transform(heldout)
    rmse = lambda guess: F.sqrt(F.avg(F.pow(guess - F.col("rating"), F.lit(2))))
    errors = scored.agg(F.count(F.lit(1)).alias("scored"), rmse(F.col("prediction")).alias("rmse"), rmse(F.lit(size["mean"]).cast("double")).alias("mean_rmse"))
    counts = F.lit(size["all"]).cast("bigint").alias("ratings"), F.lit(size["all"] - size["lines"]).cast("bigint").alias("heldout")
    return errors.select(*counts, "scored", "rmse", "mean_rmse")


def rejected_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct unparsable lines with their number of occurrences."""
    return parsing.rejected_rating_lines(read_log_lines(spark, tables_dir))
