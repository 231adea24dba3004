"""Ranking with a model that was just published, and days that change later."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from feedrank.plans import incremental
from feedrank.sources import tables as T
from feedrank.sources.versioned import latest_version, read_published


def test_a_day_is_redone_when_its_rows_change(spark, tables_small, scratch):
    log = T.read_access_log(spark, tables_small)
    day = incremental.pending_days(spark, log, scratch)[0]
    incremental.apply_days(log, scratch, [day])
    assert incremental.ratings_from_contributions(spark, scratch).count() > 0
    assert day not in incremental.pending_days(spark, log, scratch)
    gone = log.where(F.col("key") % 100 > 30)
    incremental.apply_days(gone, scratch, [day])
    assert incremental.ratings_from_contributions(spark, scratch).count() == 0
    assert day in incremental.pending_days(spark, log, scratch)
