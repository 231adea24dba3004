"""Published table sets: only complete versions are ever visible."""

from __future__ import annotations

from feedrank.sources import versioned


def test_newest_committed_version_wins(spark, tmp_path):
    # Made-up score tables of two publishes.
    root = str(tmp_path / "published")
    first = spark.createDataFrame([(1, 1, 1.0)], "user_id bigint, item_id bigint, score double")
    second = spark.createDataFrame([(2, 2, 2.0), (3, 3, 3.0)], "user_id bigint, item_id bigint, score double")
    v1 = versioned.write_scores(spark, first, root)
    v2 = versioned.write_scores(spark, second, root)
    assert v1 < v2 and versioned.latest_version(spark, root) == v2
    assert sorted(tuple(r) for r in versioned.read_published(spark, root, "scores").collect()) == [(2, 2, 2.0), (3, 3, 3.0)]
    assert versioned.read_published(spark, root, "scores", v1).count() == 1


def test_a_version_without_its_manifest_row_stays_invisible(spark, tmp_path):
    root = str(tmp_path / "published")
    users = spark.createDataFrame([(1, [1.0])], "user_id bigint, features array<double>")
    items = spark.createDataFrame([(7, [2.0])], "item_id bigint, features array<double>")
    committed = versioned.write_factors(spark, users, items, root)
    # A run that stopped after writing its data but before its manifest row.
    users.write.parquet(f"{root}/{versioned.new_version_id()}/user_factors")
    assert versioned.latest_version(spark, root) == committed
    assert versioned.read_published(spark, root, "item_factors").first()["item_id"] == 7


def test_nothing_published_yet(spark, tmp_path):
    assert versioned.latest_version(spark, str(tmp_path / "empty")) is None


def test_score_files_are_sorted_and_hold_whole_users(spark, tmp_path):
    # Made-up scores of 50 users, written in mixed order.
    scores = spark.range(1000).selectExpr("id * 7 % 50 user_id", "id item_id", "id / 3D score").repartition(6)
    versioned.write_scores(spark, scores, str(tmp_path))
    rows = versioned.read_published(spark, str(tmp_path), "scores").selectExpr("input_file_name() f", "user_id", "item_id").collect()
    files = {}
    for r in rows:
        files.setdefault(r.f, []).append((r.user_id, r.item_id))
    assert len(rows) == 1000 and all(x == sorted(x) for x in files.values())
    assert sum(len({u for u, _ in x}) for x in files.values()) == 50


def test_a_busy_user_is_written_by_several_tasks(spark, tmp_path):
    """Made-up scores, a third of them of one user."""
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        scores = spark.range(0, 300_000, 1, 12).selectExpr("if(id % 3 = 0, 1, id % 5000) user_id", "id item_id", "rand(1) score")
        versioned.write_scores(spark, scores, str(tmp_path))
    finally:
        spark.conf.set(size, before)
    read = versioned.read_published(spark, str(tmp_path), "scores")
    assert read.count() == 300_000 and read.where("user_id = 1").selectExpr("input_file_name()").distinct().count() > 3
