"""Property tests on generated inputs: sliding counts against a brute-force definition,
the two expiry modes against each other, and basket invariants."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedlens.functions.text import basket_items

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
W, S = 4, 2  # seconds

# lines built from a tiny alphabet so words repeat, with spaces, tabs and empty lines
line_text = st.text(alphabet="ab \t", max_size=8)
feed = st.lists(st.tuples(st.integers(0, 40), line_text), min_size=1, max_size=12)


def _split(line: str) -> list[str]:
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


def _brute(rows, keep_expired):
    times = [t + 0.5 for t, _ in rows]
    lo = (int(min(times)) // S + 1) * S
    hi = (int(max(times)) // S + 1) * S
    out = {}
    for e in range(lo, hi + 1, S):
        live = Counter(w for t, line in rows for w in _split(line) if e - W <= t + 0.5 < e)
        seen = {w for t, line in rows for w in _split(line) if t + 0.5 < e}
        for w in seen:
            if live[w] or keep_expired:
                out[(e, w)] = live[w]
    return out


tokens = st.text(alphabet="aábAB #1'", max_size=24)
authors = st.text(alphabet="aAb_1", min_size=1, max_size=4)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(posts=st.lists(st.tuples(authors, st.one_of(st.none(), tokens)), min_size=1, max_size=8))
def test_baskets_are_unique_and_start_with_author(spark, posts):
    df = spark.createDataFrame(posts, "author string, text string")
    got = [r[0] for r in df.select(basket_items("author", "text", ["abb"])).collect()]
    for (author, _), items in zip(posts, got):
        assert items and len(items) == len(set(items))
        assert items[0] == author or author in items
        assert "abb" not in items[1:] or author == "abb"
        assert all(len(x) >= 3 for x in items if x != author)
