"""Mix sources to target weights by repeating and thinning out their documents.

Every source gets a share of all words by its weight, up to a multiple of what it
holds; what is above that goes to the other sources, again by weight. A source's
rate is its share divided by its words. Each document appears as often as the whole
part of the rate says, and once more with a probability equal to the fraction.

That last copy is drawn by a hash of the document and a number. For each source the
words that ``DRAWS`` such numbers would take are added up, and the number that comes
nearest to the share is used. This matters where a few long documents hold much of a
source. The draw depends on nothing but the rows, so it comes out alike every time.

What holds in odd cases: a null or empty text has no words, and its copies take
none; documents without a source are a source of their own; rows that are equal in id
and text are drawn alike; a source without a weight gets nothing; an empty table
gives an empty result. Columns of the names that the result adds are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.tables import BROADCAST_IDS, read_documents

#: A source is repeated this often at most.
MOST = 3
DRAWS = 32


def word_count(text: Column) -> Column:
    """Words of a text, without making a string for each."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^ \t-\r]+", "x")
    return F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")).cast("long")


def source_targets(sizes: DataFrame, most: float = MOST) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``: the source's share of
    all words by weight, at most ``most`` times its size. What a source cannot take
    goes to the others, again by weight."""
    sizes = sizes.withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0))).checkpoint()
    total, weight = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
    limit, full = most * F.col("source_size"), 0
    share = total / weight if weight else 0.0
    while True:
        over = share * F.col("weight") > limit
        taken, weight, count = sizes.agg(F.sum(F.when(over, limit).otherwise(0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight"))), F.count(F.when(over, 1))).first()
        if count == full or not weight:
            break
        share, full = (total - taken) / weight, count
    return sizes.withColumn("target", F.least(share * F.col("weight"), limit.cast("double")))


def _copies(rate: Column, key: Column, draw: Column) -> Column:
    """Copies of a document: the whole part of the rate, and one more by chance."""
    chance = F.shiftrightunsigned(F.xxhash64(key, draw), 11) * F.lit(2.0**-53)
    return (F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def mix_sources(docs: DataFrame, weights: DataFrame, most: float = MOST, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Every document with its ``size`` in words, its source's ``source_size`` and
    ``target``, and the ``copies`` that the mix takes. ``weights`` has a row for
    each source: ``(source, weight)``."""
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*(x for x in added if x not in (id_column, text_column, source_column)))
    size, key = word_count(F.col(text_column)), F.xxhash64(id_column, text_column)
    sized = docs.select(F.col(source_column).alias("source"), size.alias("size"), key.alias("key")).checkpoint()
    held = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("of"), "weight")
    rates = source_targets(held.join(weights, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), most)
    rates = rates.select(F.col("source").alias("of"), "source_size", "target", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")).checkpoint()
    few = rates.count() <= BROADCAST_IDS
    by_source = lambda rows, name, other: rows.join(F.broadcast(other) if few else other, rows[name].eqNullSafe(other["of"]))
    taken = [F.sum(F.col("size") * _copies(F.col("rate"), F.col("key"), F.lit(i))).alias(f"taken_{i}") for i in range(DRAWS)]
    taken = by_source(sized, "source", rates).groupBy("of", "source_size", "target", "rate").agg(*taken)
    nearest = F.least(*(F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")).alias("off"), F.lit(i).alias("draw")) for i in range(DRAWS)))
    drawn = taken.select(F.struct("source_size", "target", "rate", nearest["draw"].alias("draw")).alias("mix_of_source"), "of").checkpoint()
    mix = F.col("mix_of_source")
    copies = _copies(mix["rate"], key, mix["draw"])
    return by_source(docs, source_column, drawn).select(*(docs[x] for x in docs.columns), size.alias("size"), mix["source_size"].alias("source_size"), mix["target"].alias("target"), copies.alias("copies"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: every document as often as ``copies`` says."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))


def cycled_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``(source, weight)`` for each source: the given weights in turn, by the
    order of the names, with documents that have no source last."""
    ordered = docs.select("source").distinct().orderBy(F.asc_nulls_last("source")).checkpoint()
    return ordered.rdd.zipWithIndex().map(lambda x: (x[0].source, weights[x[1] % len(weights)])).toDF("source string, weight int")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document go into a mix with weights 1, 2 and 3."""
    docs = read_documents(spark, tables).select("doc_id", "text", "source")
    mixed = mix_sources(docs, cycled_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
