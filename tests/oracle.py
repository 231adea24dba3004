"""Run reference SQL with DuckDB over a tables folder and compare results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "access_log",
    "log_lines",
    "user_factors",
    "item_factors",
    "stored_scores",
    "score_writebacks",
    "rank_requests",
    "als_grid",
)


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return round(v, digits)
    if isinstance(v, dt.datetime) or isinstance(v, pd.Timestamp):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in rec) for rec in df[columns].itertuples(index=False)]
    return sorted(out, key=repr)


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    """Spark result equals the expected rows as a multiset (floats rounded)."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    a, b = rows(got, columns, digits), rows(expected, columns, digits)
    assert len(a) == len(b), (len(a), len(b))
    mismatch = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatch, mismatch[:5]
