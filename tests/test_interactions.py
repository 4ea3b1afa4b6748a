"""Interactions, shared pages and the service's keyword filter: reference SQL and hand-made posts."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlens.plans import feed, interactions
from feedlens.sources.tables import POST_ENTITIES_SCHEMA, POSTS_SCHEMA, TRACK_TERMS_SCHEMA
from tests.util import assert_same_rows, duck

START = dt.datetime(2026, 3, 2, 10, 0, 30, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name,sql", [("interaction_network", interactions.INTERACTION_NETWORK_SQL),
                                      ("popular_links", interactions.POPULAR_LINKS_SQL)])
def test_against_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(interactions, name)(spark, sf_mid), duck(sf_mid, sql))


def post(post_id, author, text, reposted=None, reply=None, later=0):
    user = None if author is None else (1, author, None, 0, False)
    status = reposted and (9, START, (2, reposted))
    return post_id, START, START + dt.timedelta(seconds=later), text, "en", user, status, reply


def entities(post_id, pages=(), quoted=None, quoted_text=None):
    return post_id, [("s", p, p and p.split("/", 2)[-1]) for p in pages], quoted and (7, START, quoted_text, (3, quoted))


@pytest.fixture()
def tables(spark, workdir):
    # posts made up for the test
    posts = [
        post(1, "Ann", "hi @Bob, @bob and @Bob! mail a@Cy.example @@Dee @Ünal @", reply="Bob"),
        post(2, "Ann", "RT @Eve: see @Bob", reposted="Eve"),
        post(3, "Ann", "look", later=5), post(3, "Ann", "changed @Zoe", later=9),
        post(4, None, "@Bob"), post(5, "Bob", None, reply="Bob"), post(6, "Cy", "x", reposted="Ann"),
    ]
    extra = [entities(2, ["https://a.example/1"], "Bob"), entities(3, ["https://a.example/1", None, "https://a.example/1"], "Eve", "about Hadoop"),
             entities(5, ["https://a.example/spark"]), entities(6, [], None)]
    terms = [("big", "hadoop"), ("fast", "Spark"), ("people", "eve"), ("two", "hadoop about")]
    for name, rows, schema in [("posts", posts, POSTS_SCHEMA), ("post_entities", extra, POST_ENTITIES_SCHEMA), ("track_terms", terms, TRACK_TERMS_SCHEMA)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/{name}.parquet")
    return workdir


def test_each_kind_of_interaction(spark, tables):
    found = {(r.source, r.target): tuple(r)[2:] for r in interactions.interaction_network(spark, tables).collect()}
    assert found == {
        ("Ann", "Bob"): (0, 0, 1, 1), ("Ann", "bob"): (0, 0, 0, 1), ("Ann", "Dee"): (0, 0, 0, 1),
        ("Ann", "Eve"): (1, 1, 0, 0), ("Bob", "Bob"): (0, 0, 1, 0), ("Cy", "Ann"): (1, 0, 0, 0),
    }


def test_pages_count_accounts_once(spark, tables):
    rows = interactions.popular_links(spark, tables).collect()
    assert [tuple(r)[1:] for r in rows if r.rank] == [(1, "https://a.example/1", 1, 2), (2, "https://a.example/spark", 1, 1)]


def test_service_filter_sees_links_and_quoted_posts(spark, tables):
    found = {(r.term_set, r.post_id) for r in feed.service_side_track_filter(spark, tables).collect()}
    assert found == {("big", 3), ("two", 3), ("people", 3), ("people", 2), ("fast", 5)}
