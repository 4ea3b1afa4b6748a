"""Line-feed word jobs against reference SQL, plus the small golden cases."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlens.functions.text import space_words


def test_space_split_edge_cases(spark):
    rows = [("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a ", ["a"]), ("", [""]),
            ("  ", []), ("a\tb", ["a\tb"]), ("x y z", ["x y", "z"])]
    df = spark.createDataFrame([(r[0],) for r in rows], "line string")
    got = [r[0] for r in df.select(space_words("line")).collect()]
    assert got == [r[1] for r in rows]


def _ts(sec: float) -> dt.datetime:
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=sec)
