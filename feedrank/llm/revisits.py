"""Give "not modified" crawl records back the response they stand for.

A crawler that sends validators may get a 304 answer without a body. Such a
revisit stands for the latest earlier full response of the same canonical URL,
if the validators agree: entity tags where both have one, else the dates of last
change. Headers of the revisit then replace those of the full response, save for
the ones that describe the body or the connection.

A record is ``record_id, url, captured_at, status, headers, body``. ``headers``
maps lower-case names to values.

What holds in odd cases: a revisit with no URL, no time or no earlier response is
``missing``; one without a validator that both sides have is ``unchecked`` and is
resolved; null headers count as none; of responses captured at the same instant
the one with the greatest id holds; repeated revisits each get their row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.llm.tables import BROADCAST_IDS

FULL, NOT_MODIFIED = 200, 304
#: Headers that a 304 answer must not change.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
#: Query parameters that track visitors and do not change the page.
TRACKING = "utm_[a-z]+|fbclid|gclid|sessionid|phpsessid|jsessionid"
#: Records that one task should order at most; a busy URL is cut up by time.
SLICE_ROWS = 1_000_000
#: Revisits of one response that a task should give their body at most.
BODY_ROWS = 100_000


def canonical_url(url: Column) -> Column:
    """One form for URLs that lead to the same page: host in lower case; no
    fragment, default port, user or tracking parameters; the rest sorted."""
    part = lambda pattern, group=1: F.regexp_extract(F.trim(url), pattern, group)
    whole = "^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:[?]([^#]*))?"
    host = F.regexp_replace(F.lower(part(whole, 2)), ":(80|443)?$", "")
    query = F.filter(F.array_sort(F.split(part(whole, 4), "&")), lambda x: (x != "") & ~F.lower(x).rlike(f"^({TRACKING})(=|$)"))
    path = F.when(part(whole, 3) == "", "/").otherwise(part(whole, 3))
    return F.when(part(whole, 2) != "", F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise("")))


def _agreement(origin: Column, revisit: Column) -> Column:
    tag = lambda headers: F.regexp_replace(F.get(F.map_values(F.map_filter(headers, lambda k, _: k == "etag")), F.lit(0)), "^W/", "")
    date = lambda headers: F.get(F.map_values(F.map_filter(headers, lambda k, _: k == "last-modified")), F.lit(0))
    same = F.coalesce(tag(origin) == tag(revisit), date(origin) == date(revisit))
    return F.when(same, "resolved").when(~same, "mismatch").otherwise("unchecked")


def _merged(origin: Column, revisit: Column) -> Column:
    new = F.map_filter(revisit, lambda k, _: ~k.isin(*KEPT_HEADERS))
    old = F.map_filter(origin, lambda k, _: ~F.array_contains(F.map_keys(new), k))
    return F.map_concat(old, new)


def latest_responses(records: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``(revisit, origin)``: each revisit's columns and those of the latest
    earlier full response, without bodies; ``origin`` is null if there is none.

    Records are dealt out by URL and time. Where a URL's records lie in several
    slices, what was last seen in earlier ones is carried over, one row per slice.
    So a URL with a great share of all records is spread over many tasks.
    """
    rows = records.where(F.col("status").isin(FULL, NOT_MODIFIED)).select(
        canonical_url(F.col("url")).alias("key"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"),
        F.struct("record_id", "url", "captured_at", "status", F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers")).alias("record"),
    )
    usable = rows.where("key is not null and at is not null")
    slices = math.ceil(usable.count() / slice_rows)
    part = F.lit(0)
    if slices > 1:
        # Where slices begin is found by sampling, so it must not be worked out twice.
        usable = usable.repartitionByRange(slices, "key", "at").withColumn("part", F.spark_partition_id()).checkpoint()
        part = F.col("part")
    full = F.when(F.col("record.status") == FULL, F.struct("at", F.col("record.record_id").alias("id"), F.col("record.headers").alias("headers")))
    # Maps have no order, so the headers ride along as a sorted array.
    full = F.when(full.isNotNull(), F.struct(full["at"].alias("at"), full["id"].alias("id"), F.array_sort(F.map_entries(full["headers"])).alias("headers")))
    sliced = usable.withColumn("part", part).withColumn("full", full)
    earlier = Window.partitionBy("key", "part").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    inside = sliced.withColumn("near", F.max("full").over(earlier)).where(F.col("record.status") == NOT_MODIFIED)
    if slices > 1:
        ends = sliced.groupBy("key", "part").agg(F.max("full").alias("last"))
        before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        carried = ends.select("key", "part", F.max("last").over(before).alias("carried"))
        inside = inside.join(carried, ["key", "part"], "left").withColumn("near", F.coalesce("near", "carried"))
    lost = rows.where("(key is null or at is null)").where(F.col("record.status") == NOT_MODIFIED)
    found = inside.select("record", F.when(F.col("near").isNotNull(), F.struct(F.col("near.id").alias("record_id"), F.map_from_entries("near.headers").alias("headers"))).alias("origin"))
    return found.unionByName(lost.select("record"), allowMissingColumns=True).withColumnRenamed("record", "revisit")


def resolve_revisits(records: DataFrame, slice_rows: int = SLICE_ROWS, body_rows: int = BODY_ROWS) -> DataFrame:
    """A row for each revisit: its id, URL and time, the ``outcome``, and, where
    that is ``resolved`` or ``unchecked``, the full response it stands for."""
    found = latest_responses(records, slice_rows)
    outcome = F.when(F.col("origin").isNull(), "missing").otherwise(_agreement(F.col("origin.headers"), F.col("revisit.headers")))
    found = found.withColumn("outcome", outcome).withColumn("good", F.col("outcome").isin("resolved", "unchecked"))
    rows = found.select(
        "revisit.record_id", "revisit.url", "revisit.captured_at", "outcome",
        F.when(F.col("good"), F.col("origin.record_id")).alias("origin_id"),
        F.when(F.col("good"), _merged(F.col("origin.headers"), F.col("revisit.headers"))).alias("headers"),
    )
    # The second key spreads revisits without an origin, and those of a busy response.
    counts = found.where("good").groupBy(F.col("origin.record_id").alias("origin_id")).agg(F.count("*").alias("n"))
    busy = counts.where(F.col("n") > body_rows).select("origin_id", F.ceil(F.col("n") / body_rows).cast("int").alias("shares")).checkpoint()
    busy = F.broadcast(busy) if busy.count() <= BROADCAST_IDS else busy
    shares, own = F.coalesce("shares", F.lit(1)), F.xxhash64("record_id", "captured_at", "url")
    rows = rows.join(busy, "origin_id", "left").withColumn("spread", F.when(F.col("origin_id").isNull(), own).otherwise(F.pmod(own, shares)))
    each = F.explode(F.sequence(F.lit(0).cast("long"), shares.cast("long") - 1)).alias("spread")
    bodies = records.where((F.col("status") == FULL) & F.col("record_id").isNotNull()).select(F.col("record_id").alias("origin_id"), "body")
    # Grouped by both keys of the join, so that bodies are shuffled once.
    bodies = bodies.join(busy, "origin_id", "left").select("origin_id", "body", each).groupBy("origin_id", "spread").agg(F.max("body").alias("body"))
    return rows.join(bodies, ["origin_id", "spread"], "left").select("record_id", "url", "captured_at", "outcome", "origin_id", "headers", "body")
