"""Active users and score drift against exact figures."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from feedrank.operators import monitoring
from feedrank.sources import tables as T
from feedrank.sources.versioned import read_published


def test_days_without_visits_still_pass(spark):
    """Made-up visits on the 1st and the 5th."""
    rows = [(2026030100, "a", "1", "7"), (2026030500, "b", "2", "7"), (2026030501, "b2", "2", "7"), (2026039900, "c", "3", "7"), (2026030502, "d", "x", "7")]
    log = spark.createDataFrame([(*r, None) for r in rows], "key int, time string, user string, entity string, entity_2 string")
    got = {(r.day.day, r.short, r.long) for r in monitoring.active_users(monitoring.daily_users(log), short=4, long=5).collect()}
    assert got == {(1, 1, 1), (5, 1, 2)}


def test_score_quantiles_and_a_planted_shift(spark):
    draw = np.random.default_rng(2)
    scores = {i: float(x) for i, x in enumerate(draw.normal(size=5000))} | {5000: float("nan")}
    stored = spark.createDataFrame([(1, i, x) for i, x in scores.items()] + [(1, 9999, 50.0), (2, 1, 50.0)], "user_id bigint, item_id bigint, score double")
    users = spark.createDataFrame([(1, [2.0, 1.0]), (2, [])], "user_id bigint, features array<double>")
    items = spark.createDataFrame([(i, [x, 1.0]) for i, x in scores.items()], "item_id bigint, features array<double>")
    got = monitoring.score_drift(stored, users, items).orderBy("percent").collect()
    assert [r.percent for r in got] == list(monitoring.PERCENTS) and {r.pairs for r in got} == {5001}
    old = np.nan_to_num(np.array(list(scores.values())))
    new = np.nan_to_num(2 * np.array(list(scores.values())) + 1)
    for r in got:
        for values, found in ((old, r.old_score), (new, r.new_score)):
            assert np.mean(values <= found) >= (r.percent - 1) / 100 and np.mean(values < found) <= (r.percent + 1) / 100
    assert monitoring.score_drift(stored.where("user_id = 2"), users, items).count() == 0
