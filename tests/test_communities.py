"""Communities: quality against a search name by name, and connectedness."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from feedlens.operators import communities
from feedlens.operators.posts import network_links
from feedlens.plans import graph
from feedlens.sources.tables import read_posts


def modularity(links, group):
    total, inside, held = sum(links.values()), 0, defaultdict(float)
    for (a, b), n in links.items():
        held[group[a]] += n
        held[group[b]] += n
        inside += n * (group[a] == group[b])
    return inside / total - sum(x * x for x in held.values()) / (2 * total) ** 2


def search(links):
    """Move each name in turn to its best linked group until none moves, then merge groups."""
    group = {x: x for pair in links for x in pair}
    level, best = dict(links), -1
    while True:
        near, held = defaultdict(Counter), Counter()
        for (a, b), n in level.items():
            held[a] += n
            held[b] += n
            if a != b:
                near[a][b] += n
                near[b][a] += n
        own, place, total, moved = dict(held), {x: x for x in held}, sum(links.values()), True
        while moved:
            moved = False
            for x in sorted(own):
                weight = Counter()
                for y, n in near[x].items():
                    weight[place[y]] += n
                held[place[x]] -= own[x]
                gain = {g: weight[g] - own[x] * held[g] / (2 * total) for g in {*weight, place[x]}}
                to = max(sorted(gain), key=gain.get)
                if gain[to] > gain[place[x]] + 1e-9:
                    place[x], moved = to, True
                held[place[x]] += own[x]
        new = {x: place[g] for x, g in group.items()}
        if modularity(links, new) <= best + 1e-12:
            return best
        group, best, merged = new, modularity(links, new), Counter()
        for (a, b), n in level.items():
            merged[tuple(sorted((place[a], place[b])))] += n
        level = merged


def check(rows, links, names):
    group = {r[0]: r[1] for r in rows}
    assert len(rows) == len(group) and set(group) == names
    members = defaultdict(set)
    for x, g in group.items():
        members[g].add(x)
    near = defaultdict(set)
    for a, b in links:
        if group[a] == group[b]:
            near[a].add(b)
            near[b].add(a)
    for g, inside in members.items():
        assert g == min(inside)
        reached, open_ends = {g}, [g]
        while open_ends:
            more = near[open_ends.pop()] - reached
            reached |= more
            open_ends += more
        assert reached == inside
    return modularity(links, group)


@pytest.mark.parametrize("block_links", [communities.BLOCK_LINKS, 1500])
def test_repost_communities(spark, sf_mid, block_links):
    edges = network_links(read_posts(spark, sf_mid)).collect()
    links = Counter(tuple(sorted(e)) for e in edges if e[0] != e[1])
    rows = graph.repost_communities(spark, sf_mid, block_links).collect()
    sizes = Counter(r.community for r in rows)
    assert all(r.size == sizes[r.community] for r in rows)
    assert check(rows, links, {x for e in edges for x in e}) >= 0.9 * search(links)


def test_two_cliques_and_odd_names(spark):
    rows = [(a, b, 1) for side in ("abcd", "wxyz") for a in side for b in side if a < b] + [("d", "w", 1), ("lone", "lone", 5)]
    found = dict(communities.modularity_groups(spark.createDataFrame(rows, "src string, dst string, weight long")).collect())
    assert found == dict.fromkeys("abcd", "a") | dict.fromkeys("wxyz", "w") | {"lone": "lone"}
    none = spark.createDataFrame([], "src string, dst string, weight long")
    assert communities.modularity_groups(none).count() == 0


def test_search_moves_numbers_in_the_order_of_names(spark, monkeypatch):
    tables, keep = [], communities.written

    def written(frame):
        tables.append(keep(frame))
        return tables[-1]

    monkeypatch.setattr(communities, "written", written)
    rows = [("b", "ä", 1), ("Z", "b", 1), ("ä", "Z", 1), ("x", "y", 1)]
    found = dict(communities.modularity_groups(spark.createDataFrame(rows, "src string, dst string, weight long")).collect())
    assert found == dict.fromkeys("bäZ", "Z") | dict.fromkeys("xy", "x")
    named = [t for t in tables if "string" in dict(t.dtypes).values()]
    assert len(named) == 1 and [r.node for r in named[0].orderBy("number").collect()] == ["Z", "b", "x", "y", "ä"]
