"""Comparison helpers: run reference SQL in DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import numpy as np
import pandas as pd

TABLES = ["posts", "post_entities", "line_feed", "doc_lines", "stop_terms", "track_terms"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def canon(v, digits: int = 9):
    """A hashable, engine-neutral form of a cell value."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        midnight = dt.datetime.combine(v, dt.time(), tzinfo=dt.timezone.utc)
        return int(midnight.timestamp()) * 1_000_000
    if isinstance(v, dict):
        return tuple(canon(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x, digits) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of_pandas(pdf: pd.DataFrame, cols: list[str], digits: int = 9) -> Counter:
    out = Counter()
    for rec in pdf[cols].itertuples(index=False, name=None):
        out[tuple(canon(x, digits) for x in rec)] += 1
    return out


def rows_of_spark(df, cols: list[str], digits: int = 9) -> Counter:
    out = Counter()
    for r in df.select(*cols).collect():
        out[tuple(canon(x, digits) for x in r)] += 1
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 9, show: int = 5) -> None:
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    got = rows_of_spark(spark_df, cols, digits)
    want = rows_of_pandas(expected, cols, digits)
    if got != want:
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"rows differ: got {sum(got.values())}, want {sum(want.values())}\n"
            f"extra: {extra}\nmissing: {missing}")
