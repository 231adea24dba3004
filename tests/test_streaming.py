"""Streaming and incremental jobs: files land in two waves, jobs restart from
their checkpoints, and the end result equals the batch job's."""

from __future__ import annotations

import datetime as dt

from feedrank.operators import ingest
from feedrank.plans import incremental
from feedrank.sources.tables import SCHEMAS
from feedrank.streaming import jobs

# Made-up log rows: visits of a few users, with a copy of one visit landing
# in a later file and a rejected row in each wave.
FIRST_WAVE = [
    (2026030200, "a", "10", None, None, "view", 1, "1"),
    (2026030200, "b", "10", None, None, "view", 1, "1"),
    (2026030201, "c", "shop-1", "11", None, "view", 1, "2"),
    (2026030201, "d", "10", None, None, "view", 1, "guest"),
]
SECOND_WAVE = [
    (2026030200, "a", "10", None, None, "view", 1, "1"),
    (2026030302, "e", "12", None, None, "view", 1, "2"),
    (2026030302, "f", " ", None, None, "view", 1, "3"),
]


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_ratings_restart_counts_each_visit_once(spark, tmp_path):
    tables, target = str(tmp_path / "tables"), str(tmp_path / "out")
    land(spark, tables, "access_log", FIRST_WAVE)
    first = rows_of(jobs.stream_implicit_ratings(spark, tables, target=target))
    assert first == [(1, 10, 2.0), (2, 11, 1.0)]
    land(spark, tables, "access_log", SECOND_WAVE)
    second = jobs.stream_implicit_ratings(spark, tables, target=target)
    batch = ingest.ratings_from_log(spark.createDataFrame(FIRST_WAVE + SECOND_WAVE, SCHEMAS["access_log"]))
    assert rows_of(second) == rows_of(batch) == [(1, 10, 2.0), (2, 11, 1.0), (2, 12, 1.0)]
    assert rows_of(jobs.stream_implicit_ratings(spark, tables, target=target)) == rows_of(batch)
    quarantined = spark.read.parquet(f"{target}/rejected_visits")
    assert sorted(r.reason for r in quarantined.collect()) == ["bad_user", "blank_entity"]


def test_stream_rating_lines_process_each_file_once(spark, tmp_path):
    tables, target = str(tmp_path / "tables"), str(tmp_path / "out")
    land(spark, tables, "log_lines", [("1::2::2.5",), ("bad",), ("1::2::2.5",)])
    assert len(rows_of(jobs.stream_parse_rating_lines(spark, tables, target=target))) == 2
    land(spark, tables, "log_lines", [("3::4::1.0",)])
    out = rows_of(jobs.stream_parse_rating_lines(spark, tables, target=target))
    assert out == [(1, 2, 2.5), (1, 2, 2.5), (3, 4, 1.0)]
    assert [r.value for r in spark.read.parquet(f"{target}/unparsed_lines").collect()] == ["bad"]


def test_stream_requests_emit_each_request_once(spark, tmp_path):
    tables, target = str(tmp_path / "tables"), str(tmp_path / "out")
    # Made-up requests, scores and factors; request 1 is redelivered later.
    at = dt.datetime(2026, 3, 2, 10, 0)
    req = [(1, 1, [10, 11], at), (2, 1, [11], at)]
    land(spark, tables, "rank_requests", req)
    land(spark, tables, "stored_scores", [(1, 10, 1.0)])
    land(spark, tables, "user_factors", [(1, [1.0])])
    land(spark, tables, "item_factors", [(11, [2.0])])
    jobs.stream_rank_requests(spark, tables, target=target)
    land(spark, tables, "rank_requests", [req[0], (3, 1, [], at)])
    out = jobs.stream_rank_requests(spark, tables, target=target)
    got = {r.request_id: list(r.ranked_items) for r in out.collect()}
    assert got == {1: [11, 10], 2: [11], 3: []}
    assert out.count() == 3


def test_daily_ratings_apply_days_once_and_replace_reruns(spark, tmp_path):
    tables, root = str(tmp_path / "tables"), str(tmp_path / "contributions")
    land(spark, tables, "access_log", FIRST_WAVE)
    incremental.daily_incremental_ratings(spark, tables, target=root)
    assert set(incremental.applied_days(spark, root)) == {20260302}
    land(spark, tables, "access_log", SECOND_WAVE)
    out = incremental.daily_incremental_ratings(spark, tables, target=root)
    assert set(incremental.applied_days(spark, root)) == {20260302, 20260303}
    log = spark.read.schema(SCHEMAS["access_log"]).parquet(f"{tables}/access_log.parquet")
    assert rows_of(out) == rows_of(ingest.ratings_from_log(log))
    incremental.apply_days(log, root, [20260302])
    assert rows_of(incremental.ratings_from_contributions(spark, root)) == rows_of(out)


def test_stream_ratings_compaction_gives_the_same_table(spark, tmp_path):
    from feedrank.sources.versioned import latest_version, read_published

    tables, target = str(tmp_path / "tables"), str(tmp_path / "out")
    land(spark, tables, "access_log", FIRST_WAVE)
    jobs.stream_implicit_ratings(spark, tables, target=target, compact_every=1)
    land(spark, tables, "access_log", SECOND_WAVE)
    out = jobs.stream_implicit_ratings(spark, tables, target=target, compact_every=1)
    batch = ingest.ratings_from_log(spark.createDataFrame(FIRST_WAVE + SECOND_WAVE, SCHEMAS["access_log"]))
    assert rows_of(out) == rows_of(batch)
    compacted = f"{target}/ratings/compacted"
    assert read_published(spark, compacted, "meta", latest_version(spark, compacted)).first()["through_batch"] == 1
    assert rows_of(read_published(spark, compacted, "table")) == rows_of(batch)


def test_stream_writebacks_compaction_keeps_stored_scores(spark, tmp_path):
    tables, target = str(tmp_path / "tables"), str(tmp_path / "out")
    t1, t2 = dt.datetime(2026, 3, 2, 10, 0), dt.datetime(2026, 3, 2, 11, 0)
    # Made-up stored scores and writes landing in two files.
    land(spark, tables, "stored_scores", [(1, 1, 0.5), (1, 2, 0.7)])
    land(spark, tables, "score_writebacks", [(1, 1, 3.0, t2)])
    jobs.stream_score_writebacks(spark, tables, target=target, compact_every=1)
    land(spark, tables, "score_writebacks", [(1, 1, 9.0, t1), (1, 3, 4.0, t1)])
    out = rows_of(jobs.stream_score_writebacks(spark, tables, target=target, compact_every=1))
    assert out == [(1, 1, 3.0), (1, 2, 0.7), (1, 3, 4.0)]


def test_daily_ratings_apply_named_days(spark, tmp_path):
    tables, root = str(tmp_path / "tables"), str(tmp_path / "contributions")
    land(spark, tables, "access_log", FIRST_WAVE + SECOND_WAVE)
    first = incremental.daily_incremental_ratings(spark, tables, target=root, days=[20260302])
    assert set(incremental.applied_days(spark, root)) == {20260302}
    assert rows_of(first) == [(1, 10, 2.0), (2, 11, 1.0)]
    again = incremental.daily_incremental_ratings(spark, tables, target=root, days=[20260302, 20260303])
    log = spark.read.schema(SCHEMAS["access_log"]).parquet(f"{tables}/access_log.parquet")
    assert rows_of(again) == rows_of(ingest.ratings_from_log(log))
