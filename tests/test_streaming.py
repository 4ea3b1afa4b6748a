"""Streaming jobs on small feeds built here: restarts, replays and stream-equals-batch."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)  # distinct file times keep the arrival order


def _assert_same(got, want):
    assert sorted(got.collect()) == sorted(want.select(got.columns).collect())


def _lines(start, n, replay_of=None):
    # made-up feed lines
    rows = []
    for i in range(start, start + n):
        ts = BASE + dt.timedelta(seconds=7 * i + 0.25)
        rows.append((i, ts, "feed-a", "Spark  streams " + ("big data" if i % 3 else "")))
    if replay_of is not None:
        rows.append(replay_of)
    return rows


def _post(pid, sec, lag, text, author="ana", repost_of=None):
    # made-up posts
    created = BASE + dt.timedelta(seconds=sec)
    rs = None if repost_of is None else (50, created, (1, str(repost_of)))
    return (pid, created, created + dt.timedelta(seconds=lag), text, "es",
            (7, author, "Ana", 10, False), rs, None)


def test_first_rows_per_window(spark):
    from feedlens.operators.topk import first_rows_per_window

    df = spark.createDataFrame([(1, "a", 3), (1, "b", 5), (1, "c", 1), (2, "d", 2)],
                               "window_end int, word string, n int")
    got = first_rows_per_window(df, [F.desc("n")], 2).orderBy("window_end", "row").collect()
    assert [(r.window_end, r.word, r.row) for r in got] == [(1, "b", 1), (1, "a", 2), (2, "d", 1)]
