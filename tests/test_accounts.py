"""Keywords, reach and quote threads of accounts: reference SQL, a greedy search by hand, circles."""

from __future__ import annotations

from collections import defaultdict

import pytest

from feedlens.operators.posts import network_links
from feedlens.plans import accounts
from feedlens.sources.tables import read_posts
from tests.util import assert_same_rows, duck


@pytest.mark.parametrize("name,sql", [("account_keywords", accounts.ACCOUNT_KEYWORDS_SQL), ("quote_threads", accounts.QUOTE_THREADS_SQL)])
def test_against_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(accounts, name)(spark, sf_mid), duck(sf_mid, sql))


def test_joint_reach_is_greedy(spark, sf_mid):
    reach = defaultdict(set)
    for account, author in network_links(read_posts(spark, sf_mid)).collect():
        if account != author:
            reach[author].add(account)
    seen, want = set(), []
    for rank in range(1, 11):
        best = min(reach, key=lambda a: (-len(reach[a] - seen), a))
        new = len(reach[best] - seen)
        if not new:
            break
        seen |= reach[best]
        want.append((rank, best, len(reach[best]), new, len(seen)))
    assert sorted(tuple(r) for r in accounts.joint_reach(spark, sf_mid).collect()) == want


def test_chains_and_circles(spark):
    chain = [(k, k + 1) for k in range(100, 137)]  # 137 isn't in the table
    circle = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 5)]
    quotes = spark.createDataFrame([*chain, *circle, (200, 120)], "post_id long, quoted_id long")
    found = {r.post_id: (r.root_id, r.steps) for r in accounts.quote_chains(quotes).collect()}
    assert found == {k: (137, 137 - k) for k, _ in chain} | {200: (137, 18)}
    assert accounts.quote_chains(quotes.limit(0)).count() == 0
