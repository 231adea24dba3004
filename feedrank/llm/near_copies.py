"""Group near copies of documents by HyperMinHash sketches.

A document is the set of its distinct ``shingle_words``-word shingles. Its hashes
are dealt out over ``BUCKETS`` buckets; of each bucket's smallest hash the sketch
keeps the number of leading zeros and ten bits of mantissa, 16 bits in all. An
empty bucket takes the value of a filled one, by a fixed random order of its own.
``BANDS`` keys of ``ROWS`` registers each bring candidates together: sets with a
similarity of 0.8 share a key but for 8 times in a million. The share of equal
registers, less what chance gives, then estimates the similarity; pairs far below
the threshold go, and all others are compared on their full sets.

Documents with equal sets are one candidate. Within a key, documents are first
set against one leader instead of each other, which links most copies. Documents
that look alike by their sketches make a cloud. Where a cloud still has several
groups, all documents outside the largest one are compared with the whole cloud,
block by block inside tasks; only links leave a task. Documents that share a key with
another cloud are compared with that whole cloud in the same way. So no link between
groups is missed, and a cloud of many copies costs a few rows per copy.

What holds in odd cases: a text with fewer words than a shingle is one shingle; a
null text or one without words has no shingle and is linked with nothing; rows
without an id are left out; rows that share an id count as one document, the
text of the greatest digest standing for it; an empty table gives an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import words
from feedrank.llm.components import connected_components
from feedrank.llm.tables import BROADCAST_IDS, read_documents

BUCKETS = 512
ROWS = 8
BANDS = 64
SIMILARITY = 80
#: Pairs go whose estimate is so many standard errors below the threshold.
ERRORS = 5
#: Shingles of a cloud's documents that one task holds at a time, or so.
BLOCK_SHINGLES = 2_000_000

#: Documents that a task works on after the sketches, or so. The steps from there
#: on are many and light; with more tasks, each would leave many tiny files.
TASK_DOCUMENTS = 15_000

_MANTISSA = 10
_ORDER = np.argsort(words.mix(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS), axis=1).astype(np.uint16)


def shingles(found: words.Words, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document."""
    hashes = found.hashes(lower=True)
    runs = words.runs_hash(hashes, k)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if b - a >= k:
            own = np.sort(runs[a : b - k + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        else:
            yield words.runs_hash(hashes[a:b], b - a) if b > a else runs[:0]


def registers(own: np.ndarray) -> np.ndarray:
    """The sketch of a set of sorted hashes, which must not be empty."""
    bits = BUCKETS.bit_length() - 1
    bucket = (own >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    rest = (own[first] << np.uint64(bits)) | np.uint64((1 << bits) - 1)
    zeros = 64 - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1] - 11
    mantissa = (rest << zeros.astype(np.uint64) << np.uint64(1)) >> np.uint64(64 - _MANTISSA)
    filled, value = bucket[first], (zeros.astype(np.uint16) << _MANTISSA) | mantissa.astype(np.uint16)
    out = np.zeros(BUCKETS, np.uint16)
    out[filled] = value
    if len(filled) < BUCKETS:
        empty = np.ones(BUCKETS, bool)
        empty[filled] = False
        out[empty] = value[np.argmin(_ORDER[empty][:, filled], axis=1)]
    return out


def _sketch(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        for batch in batches:
            for part in words.steps(batch, "text"):
                sets = list(shingles(words.find_words(part.column("text")), k))
                yield pa.record_batch(
                    [
                        part.column("id"),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array([blake2b(x, digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                        pa.array([registers(x).tobytes() if len(x) else None for x in sets], pa.binary()),
                    ],
                    ["id", "n", "digest", "sketch"],
                )

    return run


def _estimate(similarity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that may be similar enough. The share of equal registers, corrected
    for those that are equal by chance, estimates the similarity; a small set
    fills few registers, so its estimate is less exact."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint16).reshape(-1, BUCKETS) for x in ("sketch_a", "sketch_b"))
            same = (a == b).mean(axis=1)
            # Two unrelated registers agree if leading zeros (1 in 3) and mantissa do.
            chance = 1 / 3 / (1 << _MANTISSA)
            found = (same - chance) / (1 - chance)
            size = np.minimum(BUCKETS, np.minimum(batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()))
            good = found >= similarity / 100 - ERRORS * np.sqrt(0.16 / size)
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(found)], ["a", "b", "similarity"]).filter(pa.array(good))


def _compare(similarity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a, b = (np.frombuffer(batch.column(x)[i].as_buffer(), np.uint64) for x in ("set_a", "set_b"))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = 100 * both >= similarity * (len(a) + len(b) - both)
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))

    return run


def _sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.steps(batch, "text"):
                sets = [x.tobytes() for x in shingles(words.find_words(part.column("text")), k)]
                yield pa.record_batch([part.column("id"), pa.array(sets, pa.binary())], ["id", "set"])

    return run


def _shingle_sets(texts: DataFrame, ids: DataFrame, k: int) -> DataFrame:
    """``(id, set)`` of the documents in ``ids``."""
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return texts.join(ids, "id", "left_semi").mapInArrow(_sets(k), "id long, set binary")


def _verify(pairs: DataFrame, texts: DataFrame, k: int, similarity: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    sets = _shingle_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), k)
    left, right = (sets.select(F.col("id").alias(x), F.col("set").alias(f"set_{x}")) for x in ("a", "b"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").mapInArrow(_compare(similarity), "a long, b long").checkpoint()


def _compare_blocks(similarity: int):
    """Links between documents and others of the same cloud, one for each group
    that a document is linked with."""

    def run(outside: pa.Table, members: pa.Table) -> pa.Table:
        a, b = [], []
        if outside.num_rows and members.num_rows:
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in members.column("set")]
            sizes = np.array([len(x) for x in sets])
            ids, groups = members.column("id").to_numpy(), members.column("component").to_numpy()
            hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(hashes, kind="stable")
            hashes, owner = hashes[order], owner[order]
            for own, group, shingles in zip(outside.column("id").to_pylist(), outside.column("component").to_pylist(), outside.column("set"), strict=True):
                mine = np.frombuffer(shingles.as_buffer(), np.uint64)
                left, right = np.searchsorted(hashes, mine, "left"), np.searchsorted(hashes, mine, "right")
                count = right - left
                at = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
                both = np.bincount(owner[at], minlength=len(sets))
                found = np.flatnonzero((100 * both >= similarity * (len(mine) + sizes - both)) & (groups != group))
                _, one = np.unique(groups[found], return_index=True)
                a += [own] * len(one)
                b += ids[found[one]].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _visits(keyed: DataFrame) -> DataFrame:
    """``(id, cloud)`` of documents and other clouds that they share a key with. Of
    two clouds, the documents of one visit the other; the largest of a key is only
    ever visited."""
    size = keyed.groupBy("key", "cloud").count()
    main = size.groupBy("key").agg(F.max_by("cloud", F.struct("count", "cloud")).alias("main"), F.count("*").alias("clouds")).where("clouds > 1").select("key", "main").checkpoint()
    outside = keyed.join(main, "key").where("cloud != main")
    others = size.join(main.select("key"), "key", "left_semi").select("key", F.col("cloud").alias("other"))
    met = outside.join(others, "key").where("other = main or cloud < other")
    return met.select("id", F.col("other").alias("cloud")).distinct()


def _compare_clouds(docs: DataFrame, visits: DataFrame, texts: DataFrame, k: int, similarity: int) -> DataFrame:
    """Links between the groups of each cloud, and with the documents that visit it;
    ``docs`` has id, n, component and cloud."""
    size = docs.groupBy("cloud", "component").agg(F.count("*").alias("count"), F.sum("n").alias("n"))
    largest = F.max_by(F.struct("component", "n"), F.struct("count", "component"))
    visitors = visits.join(docs.select("id", "n", "component"), "id").checkpoint()
    clouds = size.groupBy("cloud").agg(largest.alias("main"), F.sum("n").alias("n"), F.count("*").alias("groups"))
    clouds = clouds.join(visitors.groupBy("cloud").agg(F.sum("n").alias("visiting")), "cloud", "left").where("groups > 1 or visiting is not null")
    blocks = lambda n: F.greatest(F.ceil(n / BLOCK_SHINGLES), F.lit(1)).cast("int")
    outside_n = F.col("n") - F.col("main.n") + F.coalesce("visiting", F.lit(0))
    clouds = clouds.select("cloud", F.col("main.component").alias("main"), blocks(F.col("n")).alias("blocks"), blocks(outside_n).alias("outside_blocks")).checkpoint()
    columns = ["cloud", "id", "component", "main", "blocks", "outside_blocks"]
    members = docs.join(clouds, "cloud").select(*columns).checkpoint()
    outside = members.where("component != main").unionAll(visitors.join(clouds, "cloud").select(*columns))
    sets = _shingle_sets(texts, members.select("id").unionAll(visitors.select("id")).distinct().checkpoint(), k)
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    outside = outside.withColumn("i", own(F.col("outside_blocks"))).withColumn("j", each(F.col("blocks")))
    members = members.withColumn("j", own(F.col("blocks"))).withColumn("i", each(F.col("outside_blocks")))
    columns = [F.col(x).alias(x) for x in ("cloud", "i", "j", "id", "component", "set")]  # new columns, as both sides come from one table
    left, right = (x.join(sets, "id").select(*columns).groupBy("cloud", "i", "j") for x in (outside, members))
    return left.cogroup(right).applyInArrow(_compare_blocks(similarity), "a long, b long").checkpoint()


def _led(keyed: DataFrame) -> DataFrame:
    """Every document with the leader of each of its keys, which is the first in
    an order drawn by hash."""
    leader = keyed.groupBy("key").agg(F.min(F.struct(F.xxhash64("id"), "id")).alias("first")).select("key", F.col("first.id").alias("b"))
    return keyed.join(leader, "key").where("id != b").select(F.col("id").alias("a"), "b").distinct()


def group_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """``(id, n_shingles, component)`` for every document; linked documents have
    ``100 * |both sets| >= similarity * |either set|``, and a component is named
    after its smallest id."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    sketches = texts.mapInArrow(_sketch(shingle_words), "id long, n long, digest binary, sketch binary")
    # A digest's smallest id stands for all documents with that set.
    sketches = sketches.groupBy("id").agg(F.max(F.struct("digest", "n", "sketch")).alias("x")).select("id", "x.*").checkpoint()
    tasks = max(4, math.ceil(sketches.count() / TASK_DOCUMENTS))
    sketches = sketches.coalesce(tasks)
    first = sketches.where("digest is not null").groupBy("digest").agg(F.min("id").alias("origin")).coalesce(tasks).checkpoint()
    origins = sketches.join(first, sketches.id == first.origin, "left_semi").select("id", "n", "sketch").coalesce(tasks).checkpoint()
    parts = [F.xxhash64(F.lit(i), F.substring("sketch", 2 * ROWS * i + 1, 2 * ROWS)) for i in range(BANDS)]
    keyed = origins.select("id", F.explode(F.array(*parts)).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1").select("key")
    keyed = keyed.join(shared, "key").coalesce(tasks).checkpoint()

    def alike(pairs: DataFrame) -> DataFrame:
        for x in ("a", "b"):
            pairs = pairs.join(origins.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")), x)
            pairs = pairs.coalesce(tasks)
        return pairs.mapInArrow(partial(_estimate, similarity), "a long, b long, similarity double")

    def grouped(rows: DataFrame, groups: DataFrame, name: str) -> DataFrame:
        groups = groups.select(F.col("node").alias("id"), F.col("component").alias(name))
        return rows.join(groups, "id", "left").withColumn(name, F.coalesce(name, "id"))

    # Of several leaders, a document is compared with the most similar one.
    looks = alike(_led(keyed)).groupBy("a").agg(F.max_by("b", F.struct("similarity", "b")).alias("b")).coalesce(tasks).checkpoint()
    links = _verify(looks, texts, shingle_words, similarity)
    groups, clouds = connected_components(links), connected_components(looks)
    in_clouds = grouped(grouped(origins.select("id", "n"), clouds, "cloud"), groups, "component").coalesce(tasks).checkpoint()
    visits = _visits(keyed.join(in_clouds.select("id", "cloud"), "id").coalesce(tasks).checkpoint())
    groups = connected_components(links.unionAll(_compare_clouds(in_clouds, visits, texts, shingle_words, similarity)))

    copies = sketches.select("id", "n", "digest").join(first, "digest", "left").select("id", "n", F.coalesce("origin", "id").alias("origin"))
    return copies.join(groups, copies.origin == groups.node, "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "origin").alias("component"))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near copies on pairs of words; the
    smallest id of a group is kept."""
    groups = group_near_copies(read_documents(spark, tables), shingle_words=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
