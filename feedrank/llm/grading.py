"""Ordered grades from sparse features: a cumulative-link model.

``P(grade > k) = logistic(x . weights - cut[k])`` with one set of weights for all
cuts. With two grades this is logistic regression. Features are hashed words that
a document has or has not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.llm import words

#: Features are numbered by this many bits of their hash.
BITS = 18
#: Bytes between runs of marks such as "***" or ".".
_NO_MARKS = np.array([x >= 128 or chr(x).isalnum() or x <= 0x20 for x in range(256)])


@dataclass
class Rows:
    """Sparse rows: row ``i`` has the features ``index[first[i]:first[i + 1]]``."""

    first: np.ndarray
    index: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def sums(self, weights: np.ndarray) -> np.ndarray:
        total = np.append(0.0, np.cumsum(weights[self.index], dtype=np.float64))
        return total[self.first[1:]] - total[self.first[:-1]]

    def take(self, rows: np.ndarray) -> Rows:
        count = np.diff(self.first)[rows]
        first = np.append(0, np.cumsum(count))
        at = np.repeat(self.first[rows] - first[:-1], count) + np.arange(first[-1])
        return Rows(first, self.index[at])


@dataclass
class Grader:
    weights: np.ndarray
    cuts: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each row and cut, the chance that the grade lies above it."""
        return _logistic(scores[:, None] - self.cuts)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_features(texts: pa.Array) -> Rows:
    """The distinct words of each text, and its distinct runs of marks."""
    keys = []
    for breaks in (words.MARKS, _NO_MARKS):
        found = words.find_words(texts, breaks)
        keys.append((found.documents() << BITS) | (found.hashes(lower=True) >> np.uint64(64 - BITS)).astype(np.int64))
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    return Rows(np.searchsorted(keys, np.arange(len(texts) + 1) << BITS), keys & ((1 << BITS) - 1))


def telling(rows: Rows, positive: np.ndarray, most: int, least_rows: int = 5) -> np.ndarray:
    """The features whose presence differs most between the two kinds of rows."""
    owner = np.repeat(positive, np.diff(rows.first))
    a = np.bincount(rows.index[owner], minlength=1 << BITS)
    b = np.bincount(rows.index[~owner], minlength=1 << BITS)
    n, m = max(1, positive.sum()), max(1, (~positive).sum())
    share = (a + b) / (n + m)
    z = np.abs(a / n - b / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m) + 1e-12)
    z[(a + b < least_rows) | (z < 4)] = 0
    best = np.argsort(-z, kind="stable")[:most]
    return best[z[best] > 0]


def fit(rows: Rows, grades: np.ndarray, n_grades: int, most_features: int = 2000, penalty: float = 2e-5, steps: int = 250, start: np.ndarray | float = 0.0) -> Grader:
    """Fit by gradient steps on the whole sample. A sample without rows gives a
    model that calls every grade above the lowest unlikely. Where another model has
    scored the rows already (``start``), this one learns what to add."""
    share = np.array([(grades > k).mean() if len(grades) else 0 for k in range(n_grades - 1)])
    cuts = -np.log((share + 1e-3) / (1 - share + 1e-3))
    cuts = np.maximum.accumulate(cuts + 1e-2 * np.arange(len(cuts)))
    weights = np.zeros(1 << BITS)
    used = telling(rows, grades > 0, most_features) if len(grades) else np.zeros(0, int)
    if not len(used):
        return Grader(weights, cuts)
    column = np.full(1 << BITS, -1)
    column[used] = np.arange(len(used))
    row = np.repeat(np.arange(len(rows)), np.diff(rows.first))
    at = column[rows.index]
    row, at = row[at >= 0], at[at >= 0]

    # The distance between cuts is the exponential of a free number, so they stay in order.
    free = np.concatenate([np.zeros(len(used)), cuts[:1], np.log(np.diff(cuts))])
    mean, square = np.zeros_like(free), np.zeros_like(free)
    each = np.arange(len(grades))
    for step in range(1, steps + 1):
        w, gaps = free[: len(used)], np.exp(free[len(used) + 1 :])
        cuts = free[len(used)] + np.append(0, np.cumsum(gaps))
        chance = _logistic((start + np.bincount(row, w[at], len(rows)))[:, None] - cuts)
        bounds = np.hstack([np.ones((len(rows), 1)), chance, np.zeros((len(rows), 1))])
        upper, lower = bounds[each, grades], bounds[each, grades + 1]
        by_score = (1 - upper - lower) / len(rows)
        slope = bounds * (1 - bounds) / np.maximum(upper - lower, 1e-9)[:, None] / len(rows)
        by_cut = np.array([slope[grades == k, k + 1].sum() - slope[grades == k + 1, k + 1].sum() for k in range(n_grades - 1)])
        after = np.cumsum(by_cut[::-1])[::-1]  # a gap moves all cuts behind it
        up = np.concatenate([np.bincount(at, by_score[row], len(used)) - penalty * w, after[:1], after[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up**2
        free = free + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[used] = free[: len(used)]
    return Grader(weights, free[len(used)] + np.append(0, np.cumsum(np.exp(free[len(used) + 1 :]))))


def _features(column: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.steps(batch, column):
            rows = text_features(part.column(column))
            yield part.append_column("features", words.binary_rows(rows.index.astype(np.int32).view(np.uint8), rows.first * 4))


def with_features(docs: DataFrame, text_column: str) -> DataFrame:
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(partial(_features, text_column), f"{schema}, features binary")


def rows_of(lists: pa.ChunkedArray) -> Rows:
    """Sparse rows from feature lists that were stored as binary values."""
    parts = [np.frombuffer(x, np.int32) for x in lists.to_pylist()]
    return Rows(np.append(0, np.cumsum([len(x) for x in parts])).astype(np.int64), np.concatenate([np.zeros(0, np.int32), *parts]))


def rows_in(lists: pa.Array) -> Rows:
    """The same inside a task, without a copy; null lists are empty."""
    bounds = np.frombuffer(lists.buffers()[1], np.int32)[lists.offset : lists.offset + len(lists) + 1].astype(np.int64)
    data = lists.buffers()[2]
    return Rows((bounds - bounds[0]) // 4, np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(np.int32) if data else np.zeros(0, np.int32))


def draw_labels(labels: DataFrame, column: str, most: int) -> DataFrame:
    """At most ``most`` labels ``(labelled_id, label)``, drawn by the hash of the id.
    Where labels of a document disagree, the greatest holds."""
    drawn = labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull()).groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max(F.col(column)).cast("int").alias("label"))
    return drawn.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most)


def labelled(docs: DataFrame, labels: DataFrame, column: str, most: int, id_column: str = "doc_id") -> DataFrame:
    """The documents with one of at most ``most`` labels."""
    drawn = draw_labels(labels, column, most)
    return docs.join(F.broadcast(drawn), docs[id_column] == F.col("labelled_id")).drop("labelled_id")
