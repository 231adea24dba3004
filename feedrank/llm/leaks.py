"""Find benchmark passages in training documents, changed words included.

A mask picks some places of up to ``SPAN`` consecutive words. The words at those
places, hashed, are a seed; words at the other places may differ. Each seed that
a document shares with a benchmark item sets one against the other, and the
words around it are compared one by one. A leak is a stretch of ``STRETCH``
words (or the whole item, if shorter) of which at least ``SHARE`` are equal.
Whichever of its words are changed, one of the masks fits between them, so each
leak shares a seed and none is missed.

Words are runs of letters and digits, with A-Z as a-z, so other punctuation or
spacing does not hide a passage.

What holds in odd cases: null and empty texts hold no words and match nothing;
items of fewer than ``SPAN`` words, down to a single one, must stand in a document
word for word; equal items are found alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import words
from feedrank.llm.tables import read_documents, read_table

MASKS = ("110100111", "1110111", "1111101", "111000001011", "1101010011", "10011111", "110110000011", "11100100011")
SPAN = 12
STRETCH = 16
SHARE = 0.75
#: Benchmark text that one pass over the documents looks for, in characters.
BLOCK_CHARS = 8_000_000

_BUCKETS = 22
#: Shared seeds whose surroundings are compared at once.
_AT_ONCE = 1 << 16
_FOUND = "doc_id long, item_id long, start long, length long, equal long"


def _seeds(hashes: np.ndarray, first: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Places of the mask inside one document, and their seeds."""
    at = np.flatnonzero(words.inside_documents(first, len(mask)))
    out = np.zeros(max(0, len(hashes) - len(mask) + 1), np.uint64)
    for j, taken in enumerate(mask):
        if taken == "1":
            out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[j : j + len(out)]
    return at, words.mix(out[at])


class _Index:
    """Seeds of the benchmark items of one block."""

    def __init__(self, ids: np.ndarray, hashes: np.ndarray, first: np.ndarray):
        self.ids, self.hashes, self.first = ids, hashes, first
        self.counts = np.diff(first)
        short = [int(n) for n in np.unique(self.counts) if 0 < n < SPAN]
        self.masks = [*((mask, False) for mask in MASKS), *(("1" * n, True) for n in short)]
        self.tables = []
        for mask, whole in self.masks:
            at, seeds = _seeds(self.hashes, self.first, mask)
            size = self.counts[np.searchsorted(self.first, at, "right") - 1]
            use = size == len(mask) if whole else size >= SPAN
            at, seeds = at[use], seeds[use]
            order = np.argsort(seeds, kind="stable")
            full = np.zeros(1 << _BUCKETS, bool)
            full[seeds >> np.uint64(64 - _BUCKETS)] = True
            self.tables.append((seeds[order], at[order], full))

    def hits(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct (item, document's word less item's word, document)."""
        out = [np.zeros((0, 3), np.int64)]
        for (mask, whole), (known, origin, full) in zip(self.masks, self.tables, strict=True):
            at, seeds = _seeds(hashes, first, mask)
            maybe = full[seeds >> np.uint64(64 - _BUCKETS)]
            at, seeds = at[maybe], seeds[maybe]
            left, right = np.searchsorted(known, seeds, "left"), np.searchsorted(known, seeds, "right")
            count = right - left
            mine = np.repeat(at, count)
            theirs = origin[np.repeat(left, count) + np.arange(len(mine)) - np.repeat(np.cumsum(count) - count, count)]
            item, doc = (np.searchsorted(x, y, "right") - 1 for x, y in ((self.first, theirs), (first, mine)))
            if whole:  # the first place in each document stands for all
                use = np.unique(doc * len(self.counts) + item, return_index=True)[1]
            else:
                parts = range(0, len(mine), _AT_ONCE)
                use = np.concatenate([np.zeros(0, np.int64), *(i + self._alike(hashes, first, *(x[i : i + _AT_ONCE] for x in (mine, theirs, doc, item))) for i in parts)])
            out.append(np.stack([item, mine - theirs, doc], axis=1)[use])
        return np.unique(np.concatenate(out), axis=0)

    def _alike(self, hashes: np.ndarray, first: np.ndarray, mine: np.ndarray, theirs: np.ndarray, doc: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Which of the shared seeds lie in a stretch with enough equal words."""
        low = np.maximum(first[doc] - mine, self.first[item] - theirs)
        high = np.minimum(first[doc + 1] - mine, self.first[item + 1] - theirs)
        total = np.zeros((2 * STRETCH, len(mine)), np.int8)
        for row, j in enumerate(range(1 - STRETCH, STRETCH), 1):
            same = hashes.take(mine + j, mode="clip") == self.hashes.take(theirs + j, mode="clip")
            total[row] = total[row - 1] + (same & (j >= low) & (j < high))
        return np.flatnonzero((total[STRETCH:] - total[:-STRETCH]).max(axis=0) >= SHARE * np.minimum(STRETCH, self.counts[item]))

    def compare(self, hashes: np.ndarray, begin: int, end: int, item: int, shift: int) -> tuple[int, int, int] | None:
        """The stretch of a document's words that the item covers: start,
        length and number of equal words; None if too few are equal."""
        a, b = self.first[item], self.first[item + 1]
        low, high = max(begin, a + shift), min(end, b + shift)
        same = hashes[low:high] == self.hashes[low - shift : high - shift]
        size = min(STRETCH, b - a)
        if len(same) < size:
            return None
        total = np.append(0, np.cumsum(same))
        good = np.flatnonzero(total[size:] - total[:-size] >= (SHARE if b - a >= SPAN else 1) * size)
        if not len(good):
            return None
        start, stop = good[0], good[-1] + size
        return int(low + start - begin), int(stop - start), int(total[stop] - total[start])


def _words_of(items: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = words.find_words(items.column("text").combine_chunks(), words.MARKS)
    return items.column("item_id").to_numpy(), found.hashes(lower=True), found.first


def _search(items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _Index(*items.value)
        for batch in batches:
            rows = []
            for part in words.steps(batch, "text"):
                found = words.find_words(part.column("text"), words.MARKS)
                hashes, ids = found.hashes(lower=True), part.column("doc_id")
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                for item, shift, doc in of.hits(hashes, found.first).tolist():
                    leak = of.compare(hashes, found.first[doc], found.first[doc + 1], item, shift)
                    if leak and leak[2] > best.get((doc, item), (0, 0, 0))[2]:
                        best[doc, item] = leak
                rows += [(ids[doc].as_py(), int(of.ids[item]), *leak) for (doc, item), leak in best.items()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["doc_id", "item_id", "start", "length", "equal"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """A row for each document and benchmark item in it: where the passage
    starts (in words), how long it is and how many of its words are equal.

    The items' words are broadcast. A benchmark of over ``block_chars``
    characters is looked for in several passes, so their size is bounded.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("text is not null")
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    out = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = rows.mapInArrow(_search(spark.sparkContext.broadcast(_words_of(part))), _FOUND)
        out = found if out is None else out.unionAll(found)
    return out


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Training documents that hold benchmark passages, and which."""
    return find_leaks(read_documents(spark, tables), read_table(spark, tables, "benchmark"))
