"""Scores for every pair of two factor tables (a user cohort and the item
catalogue), computed in blocks.

The output is the product itself, so the work is spent on producing rows,
not on moving vectors: users and items are hashed into blocks, each
(user block, item block, vector length) group meets once in a co-grouped
pandas task, and the task emits that block's pairs. Scores are accumulated
left to right over the vector (one multiply-add per position, vectorised
across all pairs of the block), which is exactly the double value of the
plain sequential dot product. NaN scores count as 0.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.functions.vectors import is_usable

# Runs in Python workers; pickled by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_SCHEMA = "user_id long, item_id long, score double"


def _stack(col: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in col.to_numpy()])


def block_pairs(users: pd.DataFrame, items: pd.DataFrame, max_cells: int = 32_768) -> pd.DataFrame:
    """All pairs of one block with exact sequential dot products, by user and item.
    Up to ``max_cells`` pairs are summed at a time, few enough for a processor's cache."""
    if users.empty or items.empty:
        return pd.DataFrame({"user_id": [], "item_id": [], "score": []}).astype(
            {"user_id": "int64", "item_id": "int64", "score": "float64"}
        )
    users, items = users.sort_values("user_id"), items.sort_values("item_id")
    umat = _stack(users["features"])
    columns = np.ascontiguousarray(_stack(items["features"]).T)
    user_ids = users["user_id"].to_numpy().astype(np.int64)
    item_ids = items["item_id"].to_numpy().astype(np.int64)
    n_items = len(item_ids)
    chunk = max(1, max_cells // n_items)
    scores = np.zeros((len(user_ids), n_items))
    for start in range(0, len(user_ids), chunk):
        total = scores[start : start + chunk]
        product = np.empty_like(total)
        for value, column in zip(umat[start : start + chunk].T, columns, strict=True):
            np.multiply(value[:, None], column, out=product)
            total += product
    scores[np.isnan(scores)] = 0.0
    return pd.DataFrame(
        {"user_id": np.repeat(user_ids, n_items), "item_id": np.tile(item_ids, len(user_ids)), "score": scores.ravel()}
    )


def score_all_pairs(
    users: DataFrame,
    items: DataFrame,
    users_per_block: int = 1_024,
    items_per_block: int = 2_048,
) -> DataFrame:
    """Every scorable ``(user_id, item_id)`` pair with its dot product.

    Block counts come from the sizes of both sides (one counting job), so a
    group emits at most ``users_per_block x items_per_block`` rows (about two
    million by default, some 50 MB in pandas). Each user row is copied once
    per item block and each item row once per user block, about 0.15% of
    the output size with the defaults. There are twice as many partitions as
    groups, so a partition's pairs can be sorted in memory and written as they
    are, without a shuffle of the product.
    """
    length = F.size("features")
    u = users.filter(is_usable("features")).select(
        F.col("user_id").cast("long").alias("user_id"), "features", length.alias("len")
    )
    i = items.filter(is_usable("features")).select(
        F.col("item_id").cast("long").alias("item_id"), "features", length.alias("len")
    )
    counts = (
        u.select(F.lit(0).alias("side")).unionByName(i.select(F.lit(1).alias("side"))).groupBy("side").count().collect()
    )
    n = {r["side"]: r["count"] for r in counts}
    n_user_blocks = max(1, math.ceil(n.get(0, 0) / users_per_block))
    n_item_blocks = max(1, math.ceil(n.get(1, 0) / items_per_block))
    ub = F.pmod(F.xxhash64("user_id"), F.lit(n_user_blocks)).cast("int")
    ib = F.pmod(F.xxhash64("item_id"), F.lit(n_item_blocks)).cast("int")
    u_blocks = u.withColumn("ub", ub).withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(n_item_blocks - 1))))
    i_blocks = i.withColumn("ib", ib).withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(n_user_blocks - 1))))

    keys = ["ub", "ib", "len"]
    u_dealt, i_dealt = (x.repartition(2 * n_user_blocks * n_item_blocks, *keys) for x in (u_blocks, i_blocks))

    def score_group(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return block_pairs(left, right)

    return (
        u_dealt.groupBy(*keys)
        .cogroup(i_dealt.groupBy(*keys))
        .applyInPandas(score_group, PAIRS_SCHEMA)
    )


def _matrix(vectors: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows, with NaN for nulls, and for each vector whether all of its
    values are there."""
    matrix, whole = np.empty((vectors.num_rows, length), order="F"), np.empty(vectors.num_rows, bool)
    for name in ("features", "wide_features"):
        column = vectors.column(name).combine_chunks()
        rows, values = column.is_valid().to_numpy(zero_copy_only=False), column.flatten()
        matrix[rows] = values.to_numpy(zero_copy_only=False).reshape(-1, length)
        whole[rows] = values.is_valid().to_numpy(zero_copy_only=False).reshape(-1, length).all(axis=1)
    return matrix, whole


def score_listed(users: pa.Table, items: pa.Table, chunk: int = 500_000) -> pa.Table:
    """Exact sequential dot products of each user's ``wanted`` items, where they are
    among ``items``; null where a vector lacks a value."""
    found = []
    if users.num_rows and items.num_rows:
        length = users.column("len")[0].as_py()
        (umat, uwhole), (imat, iwhole) = (_matrix(x, length) for x in (users, items))
        wanted = users.column("wanted").combine_chunks()
        row, item = np.repeat(np.arange(len(umat)), wanted.value_lengths().to_numpy()), wanted.flatten().to_numpy()
        item_ids = items.column("item_id").to_numpy()
        order = np.argsort(item_ids)
        place = np.minimum(np.searchsorted(item_ids, item, sorter=order), len(order) - 1)
        col = order[place]
        here = item_ids[col] == item
        row, col = row[here], col[here]
        user_ids = users.column("user_id").to_numpy()
        for start in range(0, len(row), chunk):
            r, c = row[start : start + chunk], col[start : start + chunk]
            score = np.zeros(len(r))
            for j in range(length):
                score += umat[r, j] * imat[c, j]
            score[np.isnan(score)] = 0.0
            found.append((user_ids[r], item_ids[c], pa.array(score, mask=~(uwhole[r] & iwhole[c]))))
    schema = pa.schema([("user_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64())])
    return pa.Table.from_batches([pa.RecordBatch.from_arrays([pa.array(u), pa.array(i), s], schema=schema) for u, i, s in found], schema=schema)


def score_given_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame, users_per_block: int = 200_000, items_per_block: int = 100_000) -> DataFrame:
    """The given ``(user_id, item_id)`` pairs that are scorable, each once, with their dot
    product.

    A join would carry a vector along with every pair. Here a user's vector travels once
    to each block of items that the user's pairs touch, with the ids wanted there. Pairs
    may repeat: they are gathered as sets, which needs no shuffle of its own. Vectors whose
    values all fit single precision, as a fitted model's do, travel in half the space."""
    n_user_blocks = max(1, math.ceil(users.count() / users_per_block))
    n_item_blocks = max(1, math.ceil(items.count() / items_per_block))
    ub = F.pmod(F.xxhash64(F.col("user_id").cast("long")), F.lit(n_user_blocks)).cast("int")
    ib = F.pmod(F.xxhash64(F.col("item_id").cast("long")), F.lit(n_item_blocks)).cast("int")
    wide = F.col("features").cast("array<double>")
    narrow = wide.cast("array<float>")
    fits = narrow.cast("array<double>") == wide
    vector = lambda side, column: side.filter(is_usable("features")).select(
        F.col(column).cast("long").alias(column), F.when(fits, narrow).alias("features"), F.when(~fits, wide).alias("wide_features"), F.size("features").alias("len")
    )
    wanted = pairs.where("item_id IS NOT NULL").groupBy(F.col("user_id").cast("long").alias("user_id"), ib.alias("ib")).agg(F.collect_set(F.col("item_id").cast("long")).alias("wanted"))
    left = wanted.join(vector(users, "user_id"), "user_id").withColumn("ub", ub)
    right = vector(items, "item_id").withColumn("ib", ib).withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(n_user_blocks - 1))))
    return left.groupBy("ub", "ib", "len").cogroup(right.groupBy("ub", "ib", "len")).applyInArrow(lambda u, i: score_listed(u, i), PAIRS_SCHEMA)
