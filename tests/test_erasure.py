"""Erasing users: whom a text names, and that only listed users go."""

from __future__ import annotations

import pytest

from feedrank.operators.erasure import named_user, user_before_colons
from feedrank.plans.erasure_jobs import USERS, erase_users
from feedrank.sources.tables import SCHEMAS, table_path
from feedrank.sources.versioned import latest_version, read_published
from pyspark.sql import functions as F

#: Made-up texts, and the user each one names.
TEXTS = {
    "70": 70, " 0070 ": 70, "x 70": 70, "+70": 70, "-70": -70, "70 x": None, "70x": None, "7 0": 0, "": None, " ": None, None: None,
    "٧٠": 70, "　\U0001d7d5\U0001d7ce ": 70, "a 70\t\n": 70, "7.0": None, "+": None, "²": None,
    "9" * 30: None, "0" * 5000 + "70": 70, "a" * 200_000 + " 70": 70,
}


def test_the_last_word_names_the_user(spark):
    rows = spark.createDataFrame(list(TEXTS.items()), "text string, user long").select("text", "user", named_user(F.col("text")).alias("got"))
    assert [(r.text, r.user) for r in rows.collect() if r.user != r.got] == []


def test_lines_name_users_before_the_first_colons(spark):
    lines = {"70::1::2": 70, "x 70::a": 70, "70": None, "70:1": None, "::70": None, "1::70::3": 1, None: None}
    got = spark.createDataFrame([(x,) for x in lines], "value string").select("value", user_before_colons(F.col("value")).alias("user"))
    assert dict(map(tuple, got.collect())) == lines


@pytest.fixture()
def tables(spark, scratch):
    """Made-up tables with two rows of user 70, one of user 7 and one of nobody."""
    users = {"access_log": ("user", "70"), "log_lines": ("value", "70::1::2")}
    for name in USERS:
        column, text = users.get(name, ("user_id", 70))
        others = {"user_id": [7], "user": ["7", None], "value": ["7::70::1", "junk"]}[column]
        kind = "long" if column == "user_id" else "string"
        rows = spark.createDataFrame([(x,) for x in [text, text, *others]], f"{column} {kind}")
        missing = [part.split() for part in SCHEMAS[name].split(", ") if part.split()[0] != column]
        rows.select("*", *(F.lit(None).cast(kind).alias(other) for other, kind in missing)).write.parquet(table_path(scratch, name))
    return scratch


def test_only_listed_users_go_and_the_tables_read_stay(spark, tables, tmp_path):
    erased = spark.createDataFrame([(70,), (70,), (None,), (8,)], "user_id long")
    target = str(tmp_path / "out")
    got = {r.table_name: (r.kept, r.erased) for r in erase_users(spark, tables, erased, target).collect()}
    texts = {"access_log", "log_lines"}
    assert got == {name: (2 if name in texts else 1, 2) for name in USERS}
    assert spark.read.parquet(table_path(tables, "access_log")).count() == 4
    version = latest_version(spark, target)
    left = read_published(spark, target, "log_lines", version)
    assert sorted(r.value for r in left.collect()) == ["7::70::1", "junk"]
    # Erasing the same users from what is left removes nothing.
    for name, user in USERS.items():
        rows = read_published(spark, target, name, version)
        assert rows.columns == spark.read.parquet(table_path(tables, name)).columns
        assert rows.where(user() == 70).count() == 0
