"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from feedrank.operators import ingest
from feedrank.sources import tables as T


def plan_text(df, mode="formatted") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_dot_products_stay_in_the_jvm(spark, tables_small):
    stored = T.read_stored_scores(spark, tables_small)
    users = T.read_user_factors(spark, tables_small)
    items = T.read_item_factors(spark, tables_small)
    from feedrank.operators.scoring import stale_scores

    text = plan_text(stale_scores(stored, users, items))
    assert "Python" not in text


def test_results_do_not_depend_on_partitioning(spark, tables_small):
    log = T.read_access_log(spark, tables_small)
    base = sorted(map(tuple, ingest.ratings_from_log(log).collect()))
    shuffled = sorted(map(tuple, ingest.ratings_from_log(log.repartition(13)).collect()))
    assert base == shuffled


def test_every_job_is_runnable_by_name():
    from feedrank.jobs import available

    jobs = available()
    assert jobs and all(callable(f) for f in jobs.values())


def test_daily_contributions_push_day_ranges_into_the_scan(spark, tables_small):
    from feedrank.plans import incremental

    log = T.read_access_log(spark, tables_small)
    text = plan_text(incremental.day_contributions(log, [20260302, 20260303]))
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(key,2026030200)" in pushed and "LessThanOrEqual(key,2026030399)" in pushed
