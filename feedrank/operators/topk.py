"""Exact top-k items per user by factor dot product, without materialising
the user-by-item product.

Users and items are hashed into blocks; every (user block, item block,
vector length) group meets once in a co-grouped pandas task that scores the
group with one matrix product per chunk of users and keeps only the ``k``
best items per user. Only ``users x k x item blocks`` rows leave the tasks,
and a final per-user top-k picks the winners. Block counts come from the
sizes of the two sides, so every task holds a bounded slice of each side
whatever the skew of the data.

Scores are exact: a matrix product sums in an unspecified order, so the
candidates within the rounding error of the k-th best score are re-scored with a
left-to-right sum, the same double value as the plain dot product, and the
final order (score descending, ``item_id`` ascending) uses those exact
values. NaN scores count as 0.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.functions.vectors import is_usable

# The block scorer runs in Python workers. Pickling this module's functions
# by value lets executors run it without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOPK_SCHEMA = "user_id long, item_id long, score double"

def _stack(col: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in col.to_numpy()])


def _exact(users: np.ndarray, items: np.ndarray, row: np.ndarray, col: np.ndarray) -> np.ndarray:
    """Left-to-right dot products of the user ``row`` and item ``col`` of each pair."""
    out = np.zeros(len(row))
    for u, i in zip(np.ascontiguousarray(users.T), items.T, strict=True):
        out += u[row] * i[col]
    return np.where(np.isnan(out), 0.0, out)


def _size(vectors: np.ndarray) -> np.ndarray:
    """An upper bound of each vector's norm, not finite if a value is not."""
    return np.abs(vectors).max(axis=1) * np.sqrt(vectors.shape[1])


def block_top_k(users: pd.DataFrame, items: pd.DataFrame, k: int, chunk: int = 512) -> pd.DataFrame:
    """Top ``k`` items per user of one block pair (pandas, in a task)."""
    if users.empty or items.empty:
        return pd.DataFrame({"user_id": [], "item_id": [], "score": []}).astype(
            {"user_id": "int64", "item_id": "int64", "score": "float64"}
        )
    ids = (x.to_numpy().astype(np.int64) for x in (users["user_id"], items["item_id"]))
    return best_items(*ids, _stack(users["features"]), _stack(items["features"]), k, chunk)


def best_items(
    user_ids: np.ndarray, item_ids: np.ndarray, umat: np.ndarray, imat: np.ndarray, k: int, chunk: int = 512,
    barred: list[np.ndarray] | None = None,
) -> pd.DataFrame:
    """Top ``k`` items per user; row ``n`` of a matrix is the vector of id ``n``.
    ``barred`` lists, per user, ids among ``item_ids`` that must not be chosen."""
    order = np.argsort(item_ids, kind="stable")
    item_ids, imat = item_ids[order], np.asfortranarray(imat[order])
    n_items = len(item_ids)
    # Memory for a chunk's scores stays as it is for 20,000 items.
    chunk = max(1, min(chunk, chunk * 20_000 // max(1, n_items)))
    take = min(k, n_items)
    sizes = _size(imat)
    odd = ~np.isfinite(sizes)
    width = 4 * imat.shape[1] * np.finfo(float).eps * sizes[~odd].max(initial=0.0)
    out_u, out_i, out_s = [], [], []
    for start in range(0, len(user_ids), chunk):
        block = umat[start : start + chunk]
        approx = block @ imat.T
        approx = np.where(np.isnan(approx), 0.0, approx)
        allowed = True
        if barred is not None:
            allowed = np.ones(approx.shape, bool)
            for n, own in enumerate(barred[start : start + chunk]):
                allowed[n, np.searchsorted(item_ids, own)] = False
            approx[~allowed] = -np.inf
        if take < n_items:
            kth = np.partition(approx, n_items - take, axis=1)[:, n_items - take]
        else:
            kth = approx.min(axis=1)
        # Two ways to sum a dot product differ by at most 2 * length * epsilon times
        # both norms; the k-th best and its rival may both be off. Where a user's
        # values are not finite, the band is not either: re-score the whole row.
        floor = kth - width * _size(block)
        floor = np.where(np.isfinite(floor), floor, -np.inf)
        row, col = np.nonzero(((approx >= floor[:, None]) | odd) & allowed)
        exact = _exact(block, imat, row, col)
        order = np.lexsort((item_ids[col], -exact, row))
        first = np.searchsorted(row, np.arange(len(block)))
        best = order[np.arange(len(row)) - first[row] < take]
        out_u.append(user_ids[start + row[best]])
        out_i.append(item_ids[col[best]])
        out_s.append(exact[best])
    return pd.DataFrame(
        {
            "user_id": np.concatenate(out_u),
            "item_id": np.concatenate(out_i),
            "score": np.concatenate(out_s),
        }
    )


def rank_within_user(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return (
        candidates.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= k)
    )


def side_sizes(users: DataFrame, items: DataFrame) -> dict[tuple[int, int], int]:
    """Row counts per side (0 users, 1 items) and vector length, in one job.
    Rows without a usable vector count under length -1."""
    length = F.when(is_usable("features"), F.size("features")).otherwise(F.lit(-1))
    both = users.select(F.lit(0).alias("side"), length.alias("len")).unionByName(
        items.select(F.lit(1).alias("side"), length.alias("len"))
    )
    rows = both.groupBy("side", "len").count().collect()
    return {(r["side"], r["len"]): r["count"] for r in rows}


def block_size(n_users: int, least: int) -> int:
    """Users per block: as many as make 32 blocks, within what a task can hold. Every
    block gets a copy of the items, so their number must not grow with the users' for long."""
    return max(least, min(100_000, math.ceil(n_users / 32)))


def top_k_scorable(
    users: DataFrame,
    items: DataFrame,
    k: int,
    users_per_block: int | None = None,
    items_per_block: int = 50_000,
    sizes: dict[tuple[int, int], int] | None = None,
) -> DataFrame:
    """Per user, the ``k`` best scorable items: ``user_id, position, item_id,
    score``. Inputs are ``user_id, features`` and ``item_id, features``;
    rows without a usable vector are ignored, and a pair is scored only when
    the two vectors have equal length. ``sizes`` (from :func:`side_sizes`)
    saves a counting job when the caller already has it."""
    sizes = sizes if sizes is not None else side_sizes(users, items)
    n_users = sum(n for (side, length), n in sizes.items() if side == 0 and length > 0)
    n_items = sum(n for (side, length), n in sizes.items() if side == 1 and length > 0)
    u = users.filter(is_usable("features")).select(
        F.col("user_id").cast("long").alias("user_id"), "features", F.size("features").alias("len")
    )
    i = items.filter(is_usable("features")).select(
        F.col("item_id").cast("long").alias("item_id"), "features", F.size("features").alias("len")
    )
    n_user_blocks = max(1, math.ceil(n_users / (users_per_block or block_size(n_users, 4_000))))
    n_item_blocks = max(1, math.ceil(n_items / items_per_block))
    ub = F.pmod(F.xxhash64("user_id"), F.lit(n_user_blocks)).cast("int")
    ib = F.pmod(F.xxhash64("item_id"), F.lit(n_item_blocks)).cast("int")
    u_blocks = u.withColumn("ub", ub).withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(n_item_blocks - 1))))
    i_blocks = i.withColumn("ib", ib).withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(n_user_blocks - 1))))

    def score_group(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return block_top_k(left, right, k)

    candidates = (
        u_blocks.groupBy("ub", "ib", "len")
        .cogroup(i_blocks.groupBy("ub", "ib", "len"))
        .applyInPandas(score_group, TOPK_SCHEMA)
    )
    return rank_within_user(candidates, k).select("user_id", "position", "item_id", "score")


def top_k_unseen(
    users: DataFrame, items: DataFrame, seen: DataFrame, k: int, users_per_block: int = 4_000, items_per_block: int = 20_000
) -> DataFrame:
    """Per user, the ``k`` best items that are not in ``seen`` (``user_id, item_id``):
    ``user_id, position, item_id, score``. All vectors have one length, and all seen
    items are in ``items``. A user's seen items travel to the block that holds them."""
    n_user_blocks = max(1, math.ceil(users.count() / users_per_block))
    n_item_blocks = max(1, math.ceil(items.count() / items_per_block))
    block = lambda column, n: F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    barred = seen.groupBy("user_id", block("item_id", n_item_blocks).alias("ib")).agg(F.collect_set(F.col("item_id").cast("long")).alias("seen"))
    left = users.select("user_id", "features", block("user_id", n_user_blocks).alias("ub"), every(n_item_blocks).alias("ib"))
    left = left.join(barred, ["user_id", "ib"], "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<long>")))
    right = items.select("item_id", "features", block("item_id", n_item_blocks).alias("ib"), every(n_user_blocks).alias("ub"))

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return block_top_k(left, right, k)
        ids = left["user_id"].to_numpy(), right["item_id"].to_numpy()
        return best_items(*ids, _stack(left["features"]), _stack(right["features"]), k, barred=list(left["seen"]))

    found = left.groupBy("ub", "ib").cogroup(right.groupBy("ub", "ib")).applyInPandas(score, TOPK_SCHEMA)
    return rank_within_user(found, k).select("user_id", "position", "item_id", "score")


def top_k_candidates(
    users: DataFrame,
    items: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int,
    **block_sizes: int,
) -> DataFrame:
    """Per candidate user, the ``k`` best candidate items, where a pair that is
    not scorable scores 0.

    ``users`` (``user_id``) and ``items`` (``item_id``) are the candidate
    sets. Scorable pairs come from :func:`top_k_scorable`; the others all
    score 0, so only the ``k`` lowest-id unscorable items per vector length
    can ever enter a list, and those are found with a bounded top-k per
    length instead of a product.
    """
    uf = user_factors.select(F.col("user_id").cast("long").alias("user_id"), "features")
    itf = item_factors.select(F.col("item_id").cast("long").alias("item_id"), "features")
    cu = users.select(F.col("user_id").cast("long").alias("user_id")).distinct().join(uf, "user_id", "left")
    ci = items.select(F.col("item_id").cast("long").alias("item_id")).distinct().join(itf, "item_id", "left")

    sizes = side_sizes(cu, ci)
    user_lengths = sorted({length for (side, length) in sizes if side == 0})
    scored = top_k_scorable(cu, ci, k, sizes=sizes, **block_sizes)

    # Lowest-id items that are not scorable with users of each vector length
    # (-1 stands for users without a usable vector, who score 0 everywhere).
    ulen = F.when(is_usable("features"), F.size("features")).otherwise(F.lit(-1))
    ilen = F.when(is_usable("features"), F.size("features")).otherwise(F.lit(-2))
    lens = ci.sparkSession.createDataFrame([(n,) for n in user_lengths], "ulen int")
    by_len = Window.partitionBy("ulen").orderBy("item_id")
    fillers = (
        lens
        .join(ci.select("item_id", ilen.alias("len")), F.col("ulen") != F.col("len"))
        .withColumn("_r", F.row_number().over(by_len))
        .filter(F.col("_r") <= k)
        .select("ulen", "item_id")
    )
    zero = (
        cu.select("user_id", ulen.alias("ulen"))
        .join(fillers, "ulen")
        .select("user_id", "item_id", F.lit(0.0).alias("score"))
    )
    both = scored.select("user_id", "item_id", "score").unionByName(zero)
    return rank_within_user(both, k).select("user_id", "position", "item_id", "score")
