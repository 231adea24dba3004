"""Exact clustering against brute force, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from feedrank.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, Cluster int, near string"


def lloyd(rows: dict[int, np.ndarray], clusters: int, rounds: int, seed: int) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    """Every vector measured against every centroid in every round."""
    order = sorted(rows, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [rows[i].tolist() for i in order[:clusters]]
    for turn in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(x.tolist(), c, strict=True)), j) for j, c in enumerate(centroids)) for i, x in rows.items()}
        if turn < rounds:
            for j in range(len(centroids)):
                own = [rows[i] for i in rows if found[i][1] == j]
                if own:
                    centroids[j] = [int(sum(x)) // len(own) for x in zip(*(x.tolist() for x in own), strict=True)]
    return {i: (j, d) for i, (d, j) in found.items()}, centroids


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_clusters_equal_brute_force(spark, rounds):
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(5, 6))
    vectors = {i: (middles[i % 5] + draw.normal(size=6) * 0.7).astype(np.float32).tolist() for i in range(400)}
    vectors |= {1000 + i: [0.5] * 6 for i in range(30)} | {2000: [-0.0001] * 6, 2001: [0.0] * 6}
    odd = {3000: None, 3001: [], 3002: [1.0] * 5, 3003: [1.0] * 5 + [None], 3004: [math.nan] * 6, 3005: [math.inf] + [0.0] * 5}
    table = spark.createDataFrame([(i, x, 9, "x") for i, x in (vectors | odd).items()], SCHEMA).repartition(5)
    found, centroids = clustering.cluster_vectors(table, clusters=7, rounds=rounds, length=6)
    whole = {i: np.array([math.floor(1024 * float(np.float32(v))) for v in x]) for i, x in vectors.items()}
    expected, means = lloyd(whole, 7, rounds, 3)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert centroids.tolist() == means


def test_bounds_spare_most_vectors_and_never_a_moved_one():
    draw = np.random.default_rng(1)
    rows = np.concatenate([draw.normal(c, 60, size=(300, 8)) for c in (0, 900, -900)]).astype(np.int64)
    history = np.stack([rows[[0, 300, 600]] + draw.integers(-20, 20, (3, 8)) // (t + 1) for t in range(6)])
    squares = clustering.squared_distances(rows, history[0])
    cluster, near = squares.argmin(axis=1), np.sort(np.sqrt(squares), axis=1)
    for now in range(2, 7):
        unsure = clustering.may_have_moved(cluster, near[:, 0], near[:, 1], np.zeros(len(rows), int), history[:now])
        changed = clustering.squared_distances(rows, history[now - 1]).argmin(axis=1) != cluster
        assert not (changed & ~unsure).any()
        assert unsure.mean() < 0.1


def test_equal_distances_repeated_rows_and_few_vectors(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [0.0, 1.0]), (2, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, centroids = clustering.cluster_vectors(table, clusters=8, length=2)
    got = found.collect()
    assert len(got) == 4 and len(centroids) == 4 and {r.distance for r in got} == {0}
    same = [r.cluster for r in got if r.id == 1]
    assert same[0] == same[1] == min(j for j, c in enumerate(centroids.tolist()) if c == [1024, 0])


def test_no_vectors(spark):
    found, centroids = clustering.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and len(centroids) == 0 and found.columns == ["id", "cluster", "distance"]
