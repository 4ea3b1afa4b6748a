"""Repost jobs against reference SQL, plus small golden leaderboard cases."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlens.plans import retweets
from tests.util import assert_same_rows, duck

CASES = [
    ("retweet_edges", retweets.RETWEET_EDGES_SQL),
    ("sliding_edge_counts", retweets.SLIDING_EDGE_COUNTS_SQL),
    ("sliding_edge_counts_expired", retweets.SLIDING_EDGE_COUNTS_EXPIRED_SQL),
    ("heaviest_edges_per_window", retweets.HEAVIEST_EDGES_PER_WINDOW_SQL),
    ("retweeted_in_degree_windows", retweets.RETWEETED_IN_DEGREE_WINDOWS_SQL),
    ("retweet_leaderboard_live", retweets.RETWEET_LEADERBOARD_LIVE_SQL),
    ("retweet_leaderboard", retweets.RETWEET_LEADERBOARD_SQL),
    ("leaderboard_rank_changes", retweets.LEADERBOARD_RANK_CHANGES_SQL),
    ("tracked_retweet_leaderboard", retweets.TRACKED_RETWEET_LEADERBOARD_SQL),
    ("daily_retweet_leaderboard", retweets.DAILY_RETWEET_LEADERBOARD_SQL),
    ("retweet_edge_totals", retweets.RETWEET_EDGE_TOTALS_SQL),
    ("self_retweets", retweets.SELF_RETWEETS_SQL),
    ("mutual_retweets", retweets.MUTUAL_RETWEETS_SQL),
    ("most_retweeted_posts", retweets.MOST_RETWEETED_POSTS_SQL),
    ("retweet_degrees", retweets.RETWEET_DEGREES_SQL),
    ("author_activity", retweets.AUTHOR_ACTIVITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(retweets, name)(spark, sf_mid), duck(sf_mid, sql))


def _edges(spark, rows):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(i, base + dt.timedelta(seconds=t + 0.5), a, b, 0) for i, (t, a, b) in enumerate(rows)],
        "post_id long, ts timestamp, retweeter string, retweeted string, original_post_id long")


GOLDEN = [(0, "a", "X"), (0, "a", "X"), (0, "b", "X"), (0, "c", "X"),
          (1, "a", "X"), (1, "d", "Y"), (2, "e", "Y"), (2, "d", "Y")]


def _board(df):
    return [(r.window_end.second, r.rank, r.retweeted, r.n_retweeters,
             [(t.retweeter, t.n) for t in r.top]) for r in df.orderBy("window_end", "rank").collect()]


def test_all_time_leaderboard_keeps_expired_reposters(spark):
    got = _board(retweets.all_time_leaderboard(_edges(spark, GOLDEN), "2 seconds", "1 second"))
    assert got == [
        (1, 1, "X", 3, [("a", 2), ("b", 1), ("c", 1)]),
        (2, 1, "X", 3, [("a", 3), ("b", 1), ("c", 1)]),
        (2, 2, "Y", 1, [("d", 1)]),
        (3, 1, "X", 3, [("a", 1), ("b", 0), ("c", 0)]),
        (3, 2, "Y", 2, [("d", 2), ("e", 1)]),
    ]
    short = _board(retweets.all_time_leaderboard(_edges(spark, GOLDEN), "2 seconds", "1 second",
                                                 top_n=2))
    assert short[0] == (1, 1, "X", 3, [("a", 2), ("b", 1)])


def test_live_leaderboard_changes_winner(spark):
    got = _board(retweets.live_leaderboard(_edges(spark, GOLDEN), "2 seconds", "1 second"))
    assert got[-2:] == [(3, 1, "Y", 2, [("d", 2), ("e", 1)]), (3, 2, "X", 1, [("a", 1)])]
