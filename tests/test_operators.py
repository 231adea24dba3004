"""Operator behaviour on small hand-built inputs, including odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feedrank.operators import ingest, parsing, ranking, scoring

LOG_SCHEMA = "key int, time string, entity string, entity_2 string, session string, type string, unix_time bigint, user string"


def log_rows(spark, triples):
    """Worked-example access-log rows from (user, entity, entity_2) triples, one visit each."""
    rows = [(2026030200, f"t{i}", e, e2, None, "view", None, u) for i, (u, e, e2) in enumerate(triples)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def ratings_of(spark, triples):
    df = ingest.ratings_from_log(log_rows(spark, triples))
    return sorted((r.user_id, r.item_id, r.rating) for r in df.collect())


@pytest.mark.parametrize(
    "triples,expected",
    [
        ([("55964", "205850", None)], [(55964, 205850, 1.0)]),
        ([("1", "1", None), (None, "1", None), ("2", "1", None), (None, "1", None)], [(1, 1, 1.0), (2, 1, 1.0)]),
        (
            [("1", None, None), ("1", None, "2"), ("2", "1", None), ("2", "2", None), ("3", "4", None)],
            [(2, 1, 1.0), (2, 2, 1.0), (3, 4, 1.0)],
        ),
        (
            [("1", "1", None), ("1", "1", "2"), ("2", "1", None), ("2", "2", "3")],
            [(1, 1, 1.0), (1, 2, 1.0), (2, 1, 1.0), (2, 3, 1.0)],
        ),
        (
            [("1", "2", None), ("1", "1", "2"), ("2", "1", None), ("2", "2", "1"), ("3", "4", None)],
            [(1, 2, 2.0), (2, 1, 2.0), (3, 4, 1.0)],
        ),
        ([("", "4", None), ("55964", "205850", ""), ("2", "", ""), ("2", "", None)], [(55964, 205850, 1.0)]),
        # Odd ids: a tab user, 'n/a' and slug entities, signs, padding, overflow.
        ([("\t", "1", None), ("1", "7", "n/a"), ("1", "abc", "7"), ("+1", "007", None)], [(1, 7, 3.0)]),
        ([("abc", "1", None), ("7.5", "1", None), ("3000000000", "1", None), (" 5", "1", None)], []),
    ],
)
def test_ratings_cases(spark, triples, expected):
    assert ratings_of(spark, triples) == expected


def test_copies_of_a_visit_count_once(spark):
    # Made-up visit delivered three times, plus a second visit.
    rows = [(2026030200, "a", "5", None, None, "view", None, "1")] * 3 + [
        (2026030200, "b", "5", None, None, "view", None, "1")
    ]
    df = ingest.ratings_from_log(spark.createDataFrame(rows, LOG_SCHEMA))
    assert [(r.user_id, r.item_id, r.rating) for r in df.collect()] == [(1, 5, 2.0)]


def test_reject_reasons_follow_their_order(spark):
    log = log_rows(spark, [(None, None, None), ("1", " ", None), ("x", "1", None), ("1", "shop-1", "n/a"), ("1", "2", None)])
    got = sorted((r.time, r.reason) for r in ingest.rejected_visits(log).collect())
    assert got == [("t0", "blank_user"), ("t1", "blank_entity"), ("t2", "bad_user"), ("t3", "bad_entity")]


def test_parse_lines_generic_pattern(spark):
    lines = spark.createDataFrame([("aaa",), ("bbb",), ("ccc",)], "value string")
    df = parsing.parse_lines(lines, r"(\w)(\w)(\w)", [("a", "string"), ("b", "string"), ("c", "string")])
    assert df.columns == ["a", "b", "c"]
    assert sorted(tuple(r) for r in df.collect()) == [("a", "a", "a"), ("b", "b", "b"), ("c", "c", "c")]


def test_parse_rating_lines_drops_what_does_not_parse(spark):
    values = ["1::2::2.4", "2::4::5.6", "5::6::1.2", "unmatched stuffs", "", "x 1::2::2.4", "1::2::3x4",
              "1::2::2.4\r", "3000000000::1::1.0", "1::2::.5", "1::2::3", "๑::2::1.0", "1::2::4,5", "1::2::2.4"]
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    got = sorted(tuple(r) for r in parsing.parse_rating_lines(lines).collect())
    assert got == [(1, 2, 0.5), (1, 2, 2.4), (1, 2, 2.4), (2, 4, 5.6), (5, 6, 1.2)]
    rejected = {r.value: r.lines for r in parsing.rejected_rating_lines(lines).collect()}
    assert rejected[""] == 1 and "1::2::2.4" not in rejected and "1::2::2.4\r" in rejected


def test_parse_lines_can_fail_on_partial_match(spark):
    lines = spark.createDataFrame([("x 1::2::2.4",)], "value string")
    with pytest.raises(Exception):
        parsing.parse_lines(lines, parsing.RATING_LINE_PATTERN, parsing.RATING_LINE_FIELDS, on_error="fail").collect()


@pytest.mark.parametrize(
    "threshold,rows,expected",
    [
        (10.5, [(2, 15.0), (5, 20.5)], [2, 5]),
        (20.5, [(5, 20.5)], [5]),
        (10.5, [(5, 2.5)], []),
        (10.0, [(2, 10.0), (3, 200.0), (5, 100.0), (7, 20.0)], [2, 3, 5, 7]),
        (1.0, [(2, float("nan")), (3, None), (4, 1.0)], [4]),
    ],
)
def test_relevant_items_cases(spark, threshold, rows, expected):
    ratings = spark.createDataFrame([(1, i, r) for i, r in rows], "user_id int, item_id int, rating double")
    got = ingest.relevant_items(ratings, threshold).collect()
    assert len(got) == 1 and list(got[0].ground_truth) == expected


def f5_frames(spark, extra_user=False):
    """Worked-example predictions and held-out ratings of two (or three) users."""
    preds = [(1, 1, 100.0), (1, 2, 99.0), (1, 3, 1.0), (2, 1, 1.0), (2, 2, 100.0), (2, 3, 98.0)]
    truth = [(1, 1, 100.0), (1, 2, 99.0), (2, 1, 1.0), (2, 3, 100.0)]
    if extra_user:
        preds += [(3, 1, 5.0), (3, 2, 4.0), (3, 3, 3.0)]
        truth += [(3, 2, 1.0)]
    return (
        spark.createDataFrame(preds, "user_id int, item_id int, prediction double"),
        spark.createDataFrame(truth, "user_id int, item_id int, rating double"),
    )


def vectors(spark, rows, id_col):
    return spark.createDataFrame(rows, f"{id_col} bigint, features array<double>")


def test_precompute_scores_example(spark):
    users = vectors(spark, [(1, [1.0, 1.0, 1.0]), (2, [2.0, 1.0, 3.0]), (100001, [2.0, 1.0, 3.0])], "user_id")
    items = vectors(spark, [(4, [1.0, 1.0, 1.0]), (5, [2.0, 1.0, 2.0])], "item_id")
    got = scoring.precompute_scores(scoring.select_cohort(users, 10000), items)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 4, 3.0), (1, 5, 5.0), (2, 4, 6.0), (2, 5, 11.0)]


def test_cohort_bound_is_inclusive(spark):
    users = vectors(spark, [(10000, [1.0]), (10001, [1.0])], "user_id")
    assert [r.user_id for r in scoring.select_cohort(users).collect()] == [10000]


def f7(spark):
    """Worked-example stored scores and factors of a few users and items."""
    stored = spark.createDataFrame(
        [(1, 1, 2.0), (1, 2, 3.0), (1, 4, 5.0), (2, 1, 3.0), (2, 4, 1.0)], "user_id bigint, item_id bigint, score double"
    )
    users = vectors(spark, [(1, [2.0, 1.0, 4.0])], "user_id")
    items = vectors(spark, [(1, [3.0, 2.0, 1.0]), (2, [2.0, 1.0, 5.0])], "item_id")
    empty_scores = spark.createDataFrame([], "user_id bigint, item_id bigint, score double")
    empty_vectors = spark.createDataFrame([], "id bigint, features array<double>")
    return stored, users, items, empty_scores, empty_vectors


def resolved(spark, items, stored, users, factor_items):
    pos = spark.createDataFrame([(1, i, p + 1) for p, i in enumerate(items)], "user_id bigint, item_id bigint, position int")
    out = scoring.resolve_scores(pos, stored, users, factor_items).orderBy("position").collect()
    return [(r.item_id, r.score, r.tier) for r in out]


def test_score_resolution_tiers(spark):
    stored, users, items, no_scores, no_vectors = f7(spark)
    no_users = no_vectors.withColumnRenamed("id", "user_id")
    no_items = no_vectors.withColumnRenamed("id", "item_id")
    assert resolved(spark, [1, 4], stored, no_users, no_items) == [(1, 2.0, "stored"), (4, 5.0, "stored")]
    assert resolved(spark, [1, 4, 100], stored, no_users, no_items)[2] == (100, 0.0, "default")
    assert resolved(spark, [1, 2], no_scores, users, items) == [(1, 12.0, "computed"), (2, 25.0, "computed")]
    assert resolved(spark, [1, 2], stored, users, items) == [(1, 2.0, "stored"), (2, 3.0, "stored")]


def requests_df(spark, rows):
    """Made-up search requests."""
    return spark.createDataFrame(
        [(rid, uid, items) for rid, uid, items in rows], "request_id bigint, user_id bigint, items array<bigint>"
    )


def ranked(spark, rows, stored, users, items):
    out = ranking.rerank(requests_df(spark, rows), stored, users, items).collect()
    return {r.request_id: list(r.ranked_items) for r in out}


def test_rerank_edge_cases(spark):
    stored, users, items, no_scores, _ = f7(spark)
    more_items = vectors(spark, [(7, [-1.0, 0.0, 0.0]), (4, [1.0, 1.0, 1.0])], "item_id")
    zero_stored = spark.createDataFrame([(1, 5, 0.0), (1, 6, 0.0)], "user_id bigint, item_id bigint, score double")
    assert ranked(spark, [(1, 1, [])], stored, users, items) == {1: []}
    assert ranked(spark, [(1, 99, [3, 1, 2])], no_scores, users, items) == {1: [3, 1, 2]}
    # 7 scores -2, 100 is unknown (0), 4 scores 7.
    assert ranked(spark, [(1, 1, [7, 100, 4])], no_scores, users, more_items) == {1: [4, 100, 7]}
    assert ranked(spark, [(1, 1, [1, 4, 1])], stored, users, items) == {1: [4, 1, 1]}
    assert ranked(spark, [(1, 1, [100, 6, 5])], zero_stored, users, items) == {1: [5, 6, 100]}


def test_float_ties_keep_order_but_strict_ranker_separates_them(spark):
    users = vectors(spark, [(1, [1.0])], "user_id")
    items = vectors(spark, [(1, [1.00000001]), (2, [1.00000002])], "item_id")
    no_scores = spark.createDataFrame([], "user_id bigint, item_id bigint, score double")
    assert ranked(spark, [(1, 1, [1, 2])], no_scores, users, items) == {1: [1, 2]}
    strict = ranking.rerank_strict(requests_df(spark, [(1, 1, [1, 2])]), users, items).first()
    assert strict.status == "ok" and list(strict.ranked_items) == [2, 1]


def test_rerank_strict_statuses(spark):
    users = vectors(spark, [(1, [1.0, 1.0]), (2, [1.0, 0.0])], "user_id")
    items = vectors(spark, [(1, [1.0, 0.0]), (2, [2.1, 0.0]), (3, [3.2, 0.0]), (4, [5.0, 0.0]), (5, [1.0])], "item_id")
    reqs = requests_df(spark, [(1, 2, []), (2, 2, [1, 2, 3, 4]), (3, 3, []), (4, 1, [1, 9]), (5, 1, [5]), (5, 1, [5])])
    out = {r.request_id: (r.status, None if r.ranked_items is None else list(r.ranked_items))
           for r in ranking.rerank_strict(reqs, users, items).collect()}
    assert out == {1: ("ok", []), 2: ("ok", [4, 3, 2, 1]), 3: ("unknown_user", None),
                   4: ("unknown_item", None), 5: ("unknown_item", None)}


def test_known_users(spark):
    users = vectors(spark, [(1, [3.0, 4.0]), (2, [2.0, 1.0])], "user_id")
    df = spark.createDataFrame([(1,), (3,)], "user_id bigint")
    assert {r.user_id: r.is_known for r in scoring.flag_known_users(df, users).collect()} == {1: True, 3: False}


def test_dot_score_needs_equal_lengths(spark):
    df = spark.createDataFrame([([1.0, 2.0], [3.0, 4.0]), ([1.0], [1.0, 2.0]), ([], []), (None, [1.0])], "a array<double>, b array<double>")
    assert [r.score for r in scoring.dot_score(df, "a", "b").collect()] == [11.0, None, None, None]


def test_fold_of_is_stable(spark):
    df = spark.createDataFrame([(1, 2), (6421, 100227)], "user_id int, item_id int")
    folds = [r.fold for r in ingest.kfold_split(df.withColumn("rating", F.lit(1.0))).collect()]
    import hashlib

    expect = [int(hashlib.md5(f"0:{u}:{i}".encode()).hexdigest()[:8], 16) % 3 for u, i in [(1, 2), (6421, 100227)]]
    assert folds == expect


def test_parse_lines_with_schema_and_converter(spark):
    from pyspark.sql import types as T

    lines = spark.createDataFrame([("7|x",), ("8|y",), ("9|",)], "value string")
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("tag", T.StringType())])
    upper = {"tag": lambda c: F.when(c != "", F.upper(c))}
    got = parsing.parse_lines(lines, r"(\d+)\|(\w*)", schema, converters=upper).collect()
    assert sorted(tuple(r) for r in got) == [(7, "X"), (8, "Y")]


def test_ingest_hours_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([(2026030200,), (2026030224,), (2026133100,)], "key int")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.ms for r in df.select(F.unix_millis(ingest.ingest_hour_start("key")).alias("ms")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [1772409600000, None, None]


def test_rating_lines_from_text_files_keep_carriage_returns(spark, tmp_path):
    from feedrank.sources.tables import read_text_lines

    # Made-up export: one good line, one with a Windows line ending, a header.
    (tmp_path / "export.txt").write_bytes(b"user::item::rating\n1::2::2.5\n3::4::1.5\r\n")
    lines = read_text_lines(spark, str(tmp_path / "export.txt"))
    assert sorted(tuple(r) for r in parsing.parse_rating_lines(lines).collect()) == [(1, 2, 2.5)]
    assert {r.value for r in parsing.rejected_rating_lines(lines).collect()} == {"user::item::rating", "3::4::1.5\r"}
