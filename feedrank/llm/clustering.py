"""Cluster vectors around centroids, leaving alone those that cannot have moved.

Components are scaled and rounded down to whole numbers, so that distances, sums
and means are exact and do not depend on how Spark deals out the rows.

The job keeps the centroids of every round. A vector remembers the round in which
it was last measured against all centroids, its distance to its own one then, and
that to the second nearest. Since then a centroid has come nearer by at most the
length of its total displacement, which is often far less than the sum of its
steps. Where this proves that the own centroid is still the nearest, nothing is
measured; all other vectors are measured against every centroid again. After a
round, only vectors that changed clusters alter the sums.

What holds in odd cases: vectors of another length, and those with a component
that is null or not finite, are left out; rows with a null or repeated id are
clustered like all others; with fewer vectors than clusters there are fewer
clusters, and an empty table gives an empty result. Scaled components beyond
2**27 count as 2**27, so that squared distances fit into 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.tables import read_table

CLUSTERS = 8
ROUNDS = 10
LENGTH = 64
SCALE = 1024
SEED = 3

#: Rounds between two copies in the shared checkpoint folder. In between, rows are
#: cached, and a lost executor's part is worked out again from the last copy.
CUT = 5
_LARGEST = 2.0**27
#: Bounds are rounded numbers; a proof needs this much to spare.
_SPARE = 1e-6


def whole_numbers(vectors: pa.Array, length: int, scale: float) -> np.ndarray:
    """Rows of scaled components, rounded down."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return np.clip(values, -_LARGEST, _LARGEST).astype(np.int64).reshape(-1, length)


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    out = np.empty((len(rows), len(centroids)), np.int64)
    for j, centroid in enumerate(centroids):
        gap = rows - centroid
        out[:, j] = np.einsum("ij,ij->i", gap, gap)
    return out


def may_have_moved(cluster: np.ndarray, near: np.ndarray, second: np.ndarray, seen: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Whether another centroid than the own one may be the nearest by now.

    ``near`` and ``second`` are the distances to the own centroid and to the next
    one in round ``seen``; ``history`` has the centroids of each round."""
    moved = np.sqrt(((history[-1] - history).astype(np.float64) ** 2).sum(axis=2))
    others = np.where(np.eye(moved.shape[1], dtype=bool), 0, moved[:, None, :]).max(axis=2)
    return (near + moved[seen, cluster]) * (1 + _SPARE) + _SPARE >= second - others[seen, cluster]


_STATE = "id long, vector array<double>, was int, cluster int, near double, second double, seen int"


def _assign(history: np.ndarray, scale: float):
    """Put every vector into the cluster of its nearest centroid; of equally near
    ones, the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, length = len(history) - 1, history.shape[2]
        for batch in batches:
            was = batch.column("cluster").to_numpy()
            cluster, near, second, seen = (batch.column(x).to_numpy().copy() for x in ("cluster", "near", "second", "seen"))
            again = np.flatnonzero(may_have_moved(cluster, near, second, seen, history)) if now else np.arange(len(was))
            if len(again):
                squares = squared_distances(whole_numbers(batch.column("vector").take(pa.array(again)), length, scale), history[-1])
                cluster[again] = squares.argmin(axis=1)
                nearest = np.sqrt(np.sort(squares, axis=1)[:, :2].astype(np.float64))
                near[again], seen[again] = nearest[:, 0], now
                second[again] = nearest[:, 1] if nearest.shape[1] > 1 else np.inf
            columns = [batch.column("id"), batch.column("vector"), *map(pa.array, (was, cluster, near, second, seen))]
            yield pa.record_batch(columns, ["id", "vector", "was", "cluster", "near", "second", "seen"])

    return run


def _changes(clusters: int, length: int, scale: float):
    """What the vectors that changed clusters add to each cluster's sums, and take
    from them; the last place counts vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, length + 1), np.int64)
        for batch in batches:
            rows = whole_numbers(batch.column("vector"), length, scale)
            rows = np.append(rows, np.ones((len(rows), 1), np.int64), axis=1)
            was, cluster = batch.column("was").to_numpy(), batch.column("cluster").to_numpy()
            np.add.at(total, cluster, rows)
            np.subtract.at(total, was[was >= 0], rows[was >= 0])
        cluster, place = np.nonzero(total)
        yield pa.record_batch([pa.array(cluster), pa.array(place), pa.array(total[cluster, place])], ["cluster", "place", "total"])

    return run


def _measure(centroids: np.ndarray, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gap = whole_numbers(batch.column("vector"), centroids.shape[1], scale) - centroids[batch.column("cluster").to_numpy()]
            yield pa.record_batch([batch.column("id"), batch.column("cluster"), pa.array(np.einsum("ij,ij->i", gap, gap))], ["id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, length: int = LENGTH, scale: float = SCALE, seed: int = SEED,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """``(id, cluster, distance)`` of every usable vector, and the centroids.

    ``distance`` is the squared one, in scaled whole numbers. The first centroids
    are the vectors whose id has the smallest hash with ``seed``.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where((F.size("vector") == length) & F.forall("vector", finite))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(F.asc_nulls_last(order), "vector").limit(clusters).toArrow().column("vector").combine_chunks()
    history = whole_numbers(first, length, scale)[None]
    clusters = history.shape[1]
    none = [F.lit(-1).alias("cluster"), *(F.lit(0.0).alias(x) for x in ("near", "second")), F.lit(0).alias("seen")]
    state, sums = rows.select("id", "vector", *none), [[0] * (length + 1) for _ in range(clusters)]
    if not clusters:
        return rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), history[-1]
    cached = None
    for turn in range(1, rounds + 1):
        state = state.mapInArrow(_assign(history, scale), _STATE)
        state = state.persist() if turn % CUT else state.checkpoint()
        changes = state.where("cluster != was").mapInArrow(_changes(clusters, length, scale), "cluster long, place long, total long")
        changes = changes.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()  # a row per component at most
        if cached is not None:
            cached.unpersist()
        cached = state if turn % CUT else None
        if not changes:
            break
        for change in changes:
            sums[change.cluster][change.place] += change.total
        means = [[x // s[-1] for x in s[:-1]] if s[-1] else own.tolist() for s, own in zip(sums, history[-1], strict=True)]
        history = np.append(history, np.array([means], np.int64), axis=0)
    found = state.mapInArrow(_assign(history, scale), _STATE).mapInArrow(_measure(history[-1], scale), "id long, cluster int, distance long").checkpoint()
    if cached is not None:
        cached.unpersist()
    return found, history[-1]


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable vector with its cluster, its distance and how tight the
    clusters are."""
    found, centroids = cluster_vectors(read_table(spark, tables, "embeddings"))
    digests = [(j, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(centroids.tolist())]
    tight = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    tight = tight.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").join(tight.agg(F.sum("cluster_inertia").alias("inertia")))
    columns = [F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return found.join(F.broadcast(tight), "cluster").select(*columns)  # a row per cluster
