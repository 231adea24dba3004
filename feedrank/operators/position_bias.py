"""How likely users are to look at each place of a result list.

A visit to a listed item needs a look at its place, with chance ``b(place)``, and an
attractive item, with chance ``a(item)``. Expectation-maximisation finds both: a listed
item without a visit was either not looked at or not attractive, and by the present
chances it counts in part for each.

Listed items are counted per item and place first, so a round's work does not grow with
the number of searches. An item's chance follows from its own counts and the chances of
the places, which are few; the latter are all that goes to and from the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.operators.ranking import dedupe_requests, utc_day

# Sent to Python workers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDS = 50
#: Rounds between two copies of the items' chances.
CUT = 10

_STATE = "places array<int>, shown array<long>, hits array<long>, attractive double"


def listed_items(requests: DataFrame, visits: DataFrame, hours: int = 24) -> DataFrame:
    """``request_id, requested_at, item_id, position, hit`` for each distinct item of
    each request, at its first place from 1. It is hit if the user visited it up to
    ``hours`` later; ``visits`` has ``user_id, item_id, unix_time`` (milliseconds)."""
    listed = dedupe_requests(requests).select("request_id", "requested_at", F.col("user_id").alias("searcher"), F.posexplode("items").alias("at", "item_id"))
    listed = listed.groupBy("request_id", "requested_at", "searcher", "item_id").agg((F.min("at") + 1).alias("position"))
    seen = visits.select("user_id", F.col("item_id").alias("visited"), "unix_time")
    waited = F.col("unix_time") * 1000 - F.unix_micros("requested_at")
    followed = (F.col("searcher") == F.col("user_id")) & (F.col("item_id") == F.col("visited")) & (waited > 0) & (waited <= hours * 3_600_000_000)
    hits = listed.join(seen, followed, "left_semi").select("request_id", "item_id", F.lit(True).alias("hit"))
    return listed.join(hits, ["request_id", "item_id"], "left").select("request_id", "requested_at", "item_id", "position", F.coalesce("hit", F.lit(False)).alias("hit"))


class _Items:
    """The counts of a batch of items, a place after another."""

    def __init__(self, batch: pa.RecordBatch):
        lists = [batch.column(x) for x in ("places", "shown", "hits")]
        self.places, self.shown, self.hits = (x.flatten().to_numpy() for x in lists)
        self.owner = np.repeat(np.arange(batch.num_rows), np.diff(lists[0].offsets.to_numpy()))
        self.attractive = batch.column("attractive").to_numpy()

    def missed(self, examined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Looks and attractive items among those without a visit."""
        a, b = self.attractive[self.owner], examined[self.places]
        missed = (self.shown - self.hits) / np.maximum(1 - a * b, 1e-300)
        return missed * b * (1 - a), missed * a * (1 - b)

    def advance(self, rounds: list[np.ndarray]) -> None:
        for examined in rounds:
            count = lambda x: np.bincount(self.owner, x, len(self.attractive))
            self.attractive = count(self.hits + self.missed(examined)[1]) / count(self.shown)


def position_bias(listed: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``position, impressions, hits, examined`` of each place, from rows with
    ``item_id, position, hit``."""
    counts = listed.groupBy("item_id", "position").agg(F.count(F.lit(1)).alias("shown"), F.count_if("hit").alias("hits")).checkpoint()
    places = counts.groupBy("position").agg(F.sum("shown").alias("impressions"), F.sum("hits").alias("hits")).orderBy("position").collect()  # as many as the longest list
    size = max((r.position for r in places), default=0) + 1
    shown, hits = np.ones(size), np.zeros(size)
    for r in places:
        shown[r.position], hits[r.position] = r.impressions, r.hits
    entries = F.array_sort(F.collect_list(F.struct("position", "shown", "hits")))
    items = counts.groupBy("item_id").agg(entries.alias("e")).select(F.col("e.position").alias("places"), F.col("e.shown").alias("shown"), F.col("e.hits").alias("hits"), F.lit(0.5).alias("attractive")).checkpoint()

    def looks(since: list[np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                own = _Items(batch)
                own.advance(since[:-1])
                total += np.bincount(own.places, own.missed(since[-1])[0], size)
            yield pa.RecordBatch.from_pydict({"position": pa.array(np.arange(size)), "looks": pa.array(total)})

        return run

    def advanced(since: list[np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = _Items(batch)
                own.advance(since)
                yield batch.set_column(3, "attractive", pa.array(own.attractive))

        return run

    examined = np.full(size, 0.5)
    since = [examined]
    for turn in range(1, rounds + 1 if places else 1):
        found = items.mapInArrow(looks(since), "position long, looks double").groupBy("position").agg(F.sum("looks").alias("looks")).collect()
        missed = np.zeros(size)
        for r in found:
            missed[r.position] = r.looks
        examined = (hits + missed) / shown
        if turn % CUT == 0:
            items, since = items.mapInArrow(advanced(since), _STATE).checkpoint(), []
        since = [*since, examined]
    rows = [(r.position, r.impressions, r.hits, float(examined[r.position])) for r in places]
    return listed.sparkSession.createDataFrame(rows, "position int, impressions bigint, hits bigint, examined double")


def corrected_lift(listed: DataFrame, reranked: DataFrame, bias: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day of the search: visits, and their mean gain in the listed and in the
    re-ranked order. A visit weighs the more, the less likely its place was looked at.
    ``reranked`` has ``request_id, ranked_items``."""
    moved_up = F.row_number().over(Window.partitionBy("request_id").orderBy("position"))
    hits = listed.withColumn("place", moved_up).where("hit").join(F.broadcast(bias.select("position", "examined")), "position")  # a row per place
    hits = hits.join(reranked.select("request_id", F.array_distinct("ranked_items").alias("ranked")), "request_id")
    gain = lambda place: F.when(place <= k, F.lit(1.0) / F.log2(place + F.lit(1))).otherwise(0.0)
    weight = F.lit(1.0) / F.col("examined")
    mean = lambda place: F.sum(weight * gain(place)) / F.sum(weight)
    return hits.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), mean(F.col("place")).alias("listed_gain"), mean(F.array_position("ranked", F.col("item_id"))).alias("reranked_gain")
    )
