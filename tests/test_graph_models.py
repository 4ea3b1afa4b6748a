"""Graph jobs against an exact local solve or reference SQL; models on held-out accuracy."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from feedlens.plans import graph, models
from feedlens.sources.tables import POSTS_SCHEMA
from tests.util import assert_same_rows, duck

LINKS_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) rn
                          FROM posts) WHERE rn = 1)
SELECT DISTINCT "user".screen_name AS src, retweeted_status."user".screen_name AS dst FROM p
WHERE retweeted_status IS NOT NULL AND "user".screen_name IS NOT NULL
  AND retweeted_status."user".screen_name IS NOT NULL
"""


def _exact_pagerank(src, dst, damping=0.85):
    names = sorted(set(src) | set(dst))
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    links = {(s, d) for s, d in zip(src, dst) if s != d}
    out = np.zeros(n)
    for s, _ in links:
        out[idx[s]] += 1
    m = np.zeros((n, n))
    for s, d in links:
        m[idx[d], idx[s]] += 1.0 / out[idx[s]]
    dangling = (out == 0).astype(float)
    # r = (1-d)/N + d (M r + (dangling . r)/N), solved directly
    a = np.eye(n) - damping * (m + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return dict(zip(names, r))


def test_pagerank_matches_exact_solution(spark, sf_small):
    links = duck(sf_small, LINKS_SQL)
    want = _exact_pagerank(list(links.src), list(links.dst))
    got = graph.retweet_pagerank(spark, sf_small).collect()
    assert len(got) == len(want)
    assert abs(sum(r.score for r in got) - 1.0) < 1e-9
    for r in got:
        assert abs(r.score - want[r.account]) < 1e-10
    ranks = sorted(got, key=lambda r: r.rank)
    assert [r.rank for r in ranks] == list(range(1, len(ranks) + 1))
    for a, b in zip(ranks, ranks[1:]):
        assert a.score >= b.score - 1e-12


def test_pagerank_rounds_shuffle_only_what_nodes_receive(spark, monkeypatch):
    plans, keep = [], graph._keep

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df)

    monkeypatch.setattr(graph, "_keep", noted)
    links = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("d", "a"), ("d", "d")], "src string, dst string")
    assert graph.pagerank(links).count() == 4
    assert {plan.count("Exchange ") for plan in plans} == {1}


def test_pagerank_of_no_links(spark):
    assert graph.pagerank(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_components_against_sql(spark, sf_mid):
    assert_same_rows(graph.retweet_components(spark, sf_mid),
                     duck(sf_mid, graph.RETWEET_COMPONENTS_SQL))


def test_self_repost_only_account_is_its_own_component(spark):
    links = spark.createDataFrame([("a", "a"), ("b", "c"), ("c", "d")], "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(links).collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "b"}


def test_lang_classifier_held_out_accuracy(spark, sf_mid):
    out = models.lang_classifier(spark, sf_mid)
    rows = out.collect()
    assert rows and all(r.post_id % 7 == 0 for r in rows)
    assert all((r.p_en >= 0.5) == (r.predicted == "en") for r in rows)
    acc = sum(r.lang == r.predicted for r in rows) / len(rows)
    assert acc >= 0.9


def test_repost_prediction_scores_every_held_out_original(spark, sf_small):
    out = models.repost_prediction(spark, sf_small)
    rows = out.collect()
    assert rows and all(r.post_id % 7 == 0 for r in rows)
    assert all(0.0 <= r.p_repost <= 1.0 and (r.p_repost >= 0.5) == r.predicted for r in rows)


def test_repost_prediction_learns_from_the_text(spark, workdir):
    # made-up posts: those that mention a prize are reposted a minute later, the others never
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    posts = []
    for i in range(1, 281):
        prize = i % 3 == 0
        user = (i % 5, f"user{i % 5}", "User", 10, False)
        posts.append((i, at, at, "win a prize today" if prize else "rain again today", "en", user, None, None))
        if prize:
            later = at + dt.timedelta(minutes=1)
            posts.append((1000 + i, later, later, "repost", "en", user, (i, at, user[:2]), None))
    spark.createDataFrame(posts, POSTS_SCHEMA).write.parquet(os.path.join(workdir, "posts.parquet"))
    rows = models.repost_prediction(spark, workdir).collect()
    assert {r.post_id for r in rows} == set(range(7, 281, 7))
    assert all(r.reposted == (r.post_id % 3 == 0) == r.predicted for r in rows)


REPOST_LABEL_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) rn
                          FROM posts) WHERE rn = 1),
o AS (SELECT post_id, created_at FROM p WHERE retweeted_status IS NULL AND created_at IS NOT NULL
        AND "user".screen_name IS NOT NULL),
r AS (SELECT retweeted_status.id AS oid, created_at FROM p
      WHERE retweeted_status IS NOT NULL AND created_at IS NOT NULL)
SELECT o.post_id, CASE WHEN EXISTS (SELECT 1 FROM r WHERE r.oid = o.post_id
         AND r.created_at >= o.created_at
         AND epoch_us(r.created_at) < epoch_us(o.created_at) + 3600000000) THEN 1.0 ELSE 0.0 END AS label
FROM o
"""


def test_repost_labels_match_definition(spark, sf_mid):
    from feedlens.sources.tables import read_posts

    got = models.repost_examples(read_posts(spark, sf_mid)).select("post_id", "label")
    assert_same_rows(got, duck(sf_mid, REPOST_LABEL_SQL))


def test_components_of_a_long_chain(spark):
    links = spark.range(3000).selectExpr("id AS src", "id + 1 AS dst")
    found = graph.connected_components(links)
    assert found.count() == 3001 and [r.component for r in found.select("component").distinct().collect()] == [0]
