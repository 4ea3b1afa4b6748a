"""Feed-quality, activity and keyword jobs against reference SQL; sketches against exact."""

from __future__ import annotations

import pytest

from feedlens.plans import feed
from feedlens.sources.tables import read_posts
from tests.util import assert_same_rows, duck

CASES = [
    ("post_ingest", feed.POST_INGEST_SQL),
    ("duplicate_deliveries", feed.DUPLICATE_DELIVERIES_SQL),
    ("late_deliveries", feed.LATE_DELIVERIES_SQL),
    ("screen_name_history", feed.SCREEN_NAME_HISTORY_SQL),
    ("copied_texts", feed.COPIED_TEXTS_SQL),
    ("repost_share_hourly", feed.REPOST_SHARE_HOURLY_SQL),
    ("posts_per_lang_day", feed.POSTS_PER_LANG_DAY_SQL),
    ("distinct_authors_per_window", feed.DISTINCT_AUTHORS_PER_WINDOW_SQL),
    ("sliding_text_length_quantiles", feed.SLIDING_TEXT_LENGTH_QUANTILES_SQL),
    ("repost_timeline", feed.REPOST_TIMELINE_SQL),
    ("first_repost_delay", feed.FIRST_REPOST_DELAY_SQL),
    ("feed_idle_gaps", feed.FEED_IDLE_GAPS_SQL),
    ("keyword_filter_posts", feed.KEYWORD_FILTER_POSTS_SQL),
    ("keyword_volume_hourly", feed.KEYWORD_VOLUME_HOURLY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(feed, name)(spark, sf_mid), duck(sf_mid, sql))


def test_account_state_against_sql(spark, sf_mid):
    got = feed.account_state(read_posts(spark, sf_mid))
    assert_same_rows(got, duck(sf_mid, feed.ACCOUNT_DIRECTORY_SQL))


def test_approx_distinct_authors_within_five_percent(spark, sf_mid):
    exact = {r.window_end: (r.n_authors, r.n_posts)
             for r in feed.distinct_authors_per_window(spark, sf_mid).collect()}
    approx = feed.approx_distinct_authors_per_window(spark, sf_mid).collect()
    assert len(approx) == len(exact)
    for r in approx:
        n, posts = exact[r.window_end]
        assert r.n_posts == posts and r.n_authors_est <= posts
        assert abs(r.n_authors_est - n) <= 0.05 * n


def test_length_quantiles_rank_within_one_percent(spark, sf_mid):
    got = feed.approx_text_length_quantiles(spark, sf_mid).collect()
    lengths = duck(sf_mid, """
        WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id
                   ORDER BY received_at) rn FROM posts) WHERE rn = 1)
        SELECT CAST(created_at AS DATE) AS day, length(text) AS len FROM p
        WHERE created_at IS NOT NULL AND text IS NOT NULL""")
    for r in got:
        ls = sorted(lengths[lengths.day.dt.date == r.day].len)
        n = len(ls)
        assert r.n_posts == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            below = sum(1 for x in ls if x < v)
            upto = sum(1 for x in ls if x <= v)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_quarantine_reasons(spark, sf_mid):
    q = feed.quarantined(read_posts(spark, sf_mid))
    reasons = {r.reason for r in q.select("reason").distinct().collect()}
    assert reasons and all(r.startswith(("null", "repost")) for r in reasons)
    valid = read_posts(spark, sf_mid).where(feed.invalid_reason().isNull()).count()
    assert valid + q.count() == read_posts(spark, sf_mid).count()


def test_popular_hashtags_against_sql(spark, sf_mid):
    assert_same_rows(feed.popular_hashtags(spark, sf_mid), duck(sf_mid, feed.POPULAR_HASHTAGS_SQL))


def test_hashtags_of_text(spark):
    # made-up post texts
    df = spark.createDataFrame([("Hoy #BigData y #bigdata2026, #Café! #x_y ##z https://t.co/a#frag",),
                                (None,)], "text string")
    got = [r[0] for r in df.select(feed.post_hashtags("text")).collect()]
    assert got[0] == ["bigdata", "bigdata2026", "café", "x_y", "z"]
    assert got[1] is None


def test_track_filter_returns_each_delivery_once(spark, sf_mid):
    found = feed.service_side_track_filter(spark, sf_mid)
    assert found.count() == found.distinct().count() > 0


def test_hashtag_trends_against_sql(spark, sf_mid):
    assert_same_rows(feed.hashtag_trends(spark, sf_mid), duck(sf_mid, feed.HASHTAG_TRENDS_SQL))


def test_reply_threads_against_sql(spark, sf_mid):
    assert_same_rows(feed.reply_threads(spark, sf_mid), duck(sf_mid, feed.REPLY_THREADS_SQL))


def test_first_repost_delay_picks_deliveries_once(spark, sf_mid):
    files = feed.first_repost_delay(spark, sf_mid).inputFiles()
    assert files and not any("posts.parquet" in x for x in files)
