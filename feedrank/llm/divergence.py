"""Audit how far the sources of each language differ in the terms they use.

Terms are counted by a digest of fixed width, so the large shuffle carries no text.
Only then is the text of terms that enough documents hold brought in: the smallest
and the greatest text of a digest tell whether several terms share it. Such terms
are counted anew by their text. The text of all others is joined back at the end, for
the terms that the audit names.

A term's share in a source or language is ``1 + floor(SHARES * (count + 2) / (all +
2 * terms))``. Two shares p and q differ by ``floor((p - q)**2 / (p + q))``. All of
it is whole-number arithmetic.

What holds in odd cases: a null text, language or source counts as an empty one;
every row counts, repeated ids included; a source without terms is compared like any
other; where a language keeps no terms, all its sources differ by 0; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.llm import words
from feedrank.llm.tables import BROADCAST_IDS, read_documents

LEAST_DOCUMENTS = 10
TOP = 10
SHARES = 1_000_000_000
#: Shares that one task compares at a time, or so.
BLOCK_SHARES = 500_000
#: Text whose terms are counted together before they leave a task.
STEP_BYTES = 8 << 20

#: Terms are made of ASCII letters and of characters beyond ASCII.
_BETWEEN = np.array([x < 128 and not chr(x).isalpha() for x in range(256)])
_GROUP, _KEY = ["lang", "source"], ["digest", "spelling"]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.steps(batch, "text", STEP_BYTES):
            lang, source = (part.column(x).dictionary_encode() for x in _GROUP)
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            order = np.argsort(group, kind="stable")
            part, group = part.take(pa.array(order)), group[order]
            found = words.find_words(part.column("text"), _BETWEEN)
            terms = found.texts(lower=True).dictionary_encode()
            order = np.argsort(terms.indices.to_numpy(), kind="stable")
            # Equal terms now lie together, and among them those of one group and document.
            term, doc = terms.indices.to_numpy()[order], found.documents()[order]
            differs = lambda x: np.append(True, x[1:] != x[:-1])[: len(x)]
            new = differs(term) | differs(group[doc])
            at = np.flatnonzero(new)
            docs = np.add.reduceat((new | differs(doc)).astype(np.int64), at) if len(at) else at
            owner = pa.array(doc[at])
            columns = [part.column("lang").take(owner), part.column("source").take(owner), terms.dictionary.take(pa.array(term[at])), pa.array(np.diff(np.append(at, len(term)))), pa.array(docs)]
            yield pa.record_batch(columns, [*_GROUP, "term", "n", "docs"])


def _tally(docs: DataFrame) -> DataFrame:
    """Terms of each group with their number and that of the documents that hold
    them, added up for a few megabytes of text at a time."""
    return docs.select("text", *_GROUP).mapInArrow(_count, "lang string, source string, term string, n long, docs long")


def _join(rows: DataFrame, other: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join with a table that is sent to all executors if it is small enough."""
    return rows.join(F.broadcast(other) if other.count() <= BROADCAST_IDS else other, on, how)


def count_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS, digest: Callable[[Column], Column] = F.xxhash64) -> tuple[DataFrame, DataFrame]:
    """The terms that at least ``least`` documents of a language hold, and texts.

    First ``(lang, source, digest, spelling, n)``, where ``spelling`` is empty unless
    other terms have the same digest; then ``(digest, text)`` for the empty ones.
    """
    added = [F.sum(x).alias(x) for x in ("n", "docs")]
    tally = _tally(docs).withColumn("digest", digest(F.col("term")))
    counts = tally.groupBy(*_GROUP, "digest").agg(*added).checkpoint()
    kept = counts.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).select("lang", "digest").checkpoint()
    digests = kept.select("digest").distinct().checkpoint()
    whole = docs.select("text", *(F.lit("").alias(x) for x in _GROUP))
    texts = _tally(whole).select(digest(F.col("term")).alias("digest"), F.col("term").alias("text"))
    # Where the digests are too many to be sent, fewer texts should meet them.
    texts = texts if digests.count() <= BROADCAST_IDS else texts.distinct()
    texts = _join(texts, digests, "digest", "left_semi").distinct()
    texts = texts.groupBy("digest").agg(F.min("text").alias("text"), F.max("text").alias("last")).checkpoint()
    shared = texts.where("text != last").select("digest").checkpoint()
    counts = counts.join(kept, ["lang", "digest"], "left_semi").select(*_GROUP, "digest", F.lit("").alias("spelling"), "n", "docs")
    if not shared.isEmpty():
        again = _join(tally, shared, "digest", "left_semi").groupBy(*_GROUP, "digest", F.col("term").alias("spelling")).agg(*added)
        counts = counts.join(shared, "digest", "left_anti").unionByName(again)
        counts = counts.withColumn("held", F.sum("docs").over(Window.partitionBy("lang", *_KEY))).where(F.col("held") >= least)
    return counts.select(*_GROUP, *_KEY, "n").checkpoint(), texts.where("text = last").select("digest", "text")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """In decimals, as the product can pass 64 bits."""
    wide = lambda x: x.cast("decimal(28,0)")
    return 1 + F.call_function("div", wide(n + 2) * SHARES, wide(F.greatest(total + 2 * terms, F.lit(1))))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare(table: pa.Table) -> pa.Table:
    """Differences between all sources of a language over one block of its terms.
    A row without a term has a source's share for terms that it lacks."""
    lang, source, term, share = (table.column(x).combine_chunks() for x in ("lang", "source", "term", "share"))
    rest, own = np.flatnonzero(term.is_null()), np.flatnonzero(term.is_valid())
    names = source.take(pa.array(rest))
    terms = term.take(pa.array(own)).dictionary_encode()
    shares = np.repeat(share.to_numpy()[rest][:, None], len(terms.dictionary), axis=1)
    row = {name: i for i, name in enumerate(names.to_pylist())}
    at = np.array([row[x] for x in source.take(pa.array(own)).to_pylist()], np.int64)
    shares[at, terms.indices.to_numpy()] = share.to_numpy()[own]
    values = [((x - shares) ** 2 // (x + shares)).sum(axis=1) for x in shares]
    n = len(names)
    pairs = [lang.take(pa.array(np.zeros(n * n, np.int64))), names.take(pa.array(np.repeat(np.arange(n), n))), names.take(pa.array(np.tile(np.arange(n), n)))]
    return pa.table([*pairs, pa.array(np.concatenate(values), pa.int64())], ["lang", "source", "item", "value"])


def _between_sources(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The difference of every two sources of a language, over all its terms."""
    sizes = groups.groupBy("lang").agg(F.greatest(F.ceil(F.count("*") * F.max("terms") / BLOCK_SHARES), F.lit(1)).cast("int").alias("blocks")).checkpoint()
    block = F.pmod(F.xxhash64(*_KEY), F.col("blocks")).cast("int")
    held = _join(shares, sizes, "lang").select(*_GROUP, F.concat_ws(" ", F.col("digest").cast("string"), "spelling").alias("term"), "share", block.alias("block"))
    lacked = _share(F.lit(0), F.col("total"), F.col("terms"))
    lacking = _join(groups, sizes, "lang").select(*_GROUP, F.lit(None).cast("string").alias("term"), lacked.alias("share"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    parts = held.unionByName(lacking).repartition("lang", "block").groupBy("lang", "block").applyInArrow(_compare, "lang string, source string, item string, value long")
    return parts.where("source != item").groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))


def _telling_terms(shares: DataFrame, in_language: DataFrame, texts: DataFrame, top: int) -> DataFrame:
    """The terms that a source uses more than its language does, the ``top`` most
    different ones and all that tie with the last of them."""
    usual = in_language.select("lang", *_KEY, "usual")
    rows = shares.join(usual, ["lang", *_KEY]).where("share > usual").select(*_GROUP, *_KEY, _difference(F.col("share"), F.col("usual")).alias("value")).checkpoint()
    place = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), *_KEY))
    least = rows.withColumn("place", place).where(F.col("place") <= top).groupBy(*_GROUP).agg(F.min("value").alias("least"))
    rows = rows.join(least, _GROUP).where("value >= least").join(texts, "digest", "left")
    return rows.select(*_GROUP, F.when(F.col("spelling") == "", F.col("text")).otherwise(F.col("spelling")).alias("item"), "value")


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP, digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``(lang, source, part, item, value, rank)``.

    Part ``pair`` has the difference between a source and each other one of its
    language; part ``term`` the ``top`` terms by which it stands out from its
    language. ``digest`` makes a number of a term.
    """
    docs = docs.select(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("text", *_GROUP)))
    counts, texts = count_terms(docs, least, digest)
    in_language = counts.groupBy("lang", *_KEY).agg(F.sum("n").alias("n"))
    languages = in_language.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("all"))
    groups = docs.select(*_GROUP).distinct().join(counts.groupBy(*_GROUP).agg(F.sum("n").alias("total")), _GROUP, "left").join(languages.select("lang", "terms"), "lang", "left")
    groups = groups.fillna(0, ["total", "terms"]).checkpoint()
    shares = _join(counts, groups, _GROUP).select(*_GROUP, *_KEY, _share(F.col("n"), F.col("total"), F.col("terms")).alias("share")).checkpoint()
    in_language = in_language.join(languages, "lang").withColumn("usual", _share(F.col("n"), F.col("all"), F.col("terms")))
    rank = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item"))
    pairs = _between_sources(shares, groups).withColumn("rank", rank)
    terms = _telling_terms(shares, in_language, texts, top).withColumn("rank", rank).where(F.col("rank") <= top)
    parts = [x.select(*_GROUP, F.lit(part).alias("part"), "item", "value", "rank") for part, x in (("pair", pairs), ("term", terms))]
    return parts[0].unionByName(parts[1])


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far every source differs from the others of its language, and in which
    terms from the language itself."""
    return audit_sources(read_documents(spark, tables))
