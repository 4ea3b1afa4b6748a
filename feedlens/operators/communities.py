"""Communities of a weighted network by modularity, on Spark.

Modularity rewards links inside groups and punishes groups that attract many links anyway. Names
move to the linked group that raises it most; then groups become the names of a smaller network
and the search goes on there. Names whose moves are decided at the same time don't see each
other, and if everyone moves at once, the groups drift apart. So names are dealt into blocks of
bounded size. Inside a block they move one after another, and only a third of the blocks moves
at a time. A network that fits into one block is searched exactly name by name.

Names are numbered in their order first, so that the search shuffles numbers.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.components import connected_components
from feedlens.session import written

#: Links whose names are moved one after another in one task.
BLOCK_LINKS = 200_000
#: Of several blocks, every so many-th moves at a time.
TURNS = 3
#: The search ends when modularity rises by less.
LEAST_GAIN = 1e-3


def best_moves(rows: pd.DataFrame, total: float) -> dict[int, int]:
    """New groups of the names in ``rows``, moved in order until no move helps.

    A row is a link from ``u`` to ``v`` with its ``weight``, and for both ends the group (``gu``,
    ``gv``) and that group's summed link weights (``tu``, ``tv``); ``du`` are the link weights of u.
    """
    near: dict[int, list[tuple[int, float]]] = defaultdict(list)
    group, held, own = {}, {}, {}
    columns = (rows[x].tolist() for x in ("u", "v", "weight", "du", "gu", "gv", "tu", "tv"))
    for u, v, weight, du, gu, gv, tu, tv in zip(*columns, strict=True):
        near[u].append((v, weight))
        group[u], group[v], held[gu], held[gv], own[u] = gu, gv, tu, tv, du
    before = {u: group[u] for u in near}
    moved = True
    while moved:
        moved = False
        for u in sorted(near):
            here, mine = group[u], own[u]
            links: dict[int, float] = defaultdict(float)
            for v, weight in near[u]:
                links[group[v]] += weight
            held[here] -= mine
            best, most = here, links[here] - mine * held[here] / (2 * total)
            for g in sorted(links):
                gain = links[g] - mine * held[g] / (2 * total)
                if gain > most + 1e-9:
                    best, most = g, gain
            held[best] += mine
            if best != here:
                group[u], moved = best, True
    return {u: group[u] for u in near if group[u] != before[u]}


def _placed(links: DataFrame, names: DataFrame) -> DataFrame:
    """Links with the groups of both ends and what these groups hold."""
    held = names.join(names.groupBy("g").agg(F.sum("d").alias("t")), "g")
    first = held.select(F.col("name").alias("u"), F.col("d").alias("du"), F.col("g").alias("gu"), F.col("t").alias("tu"))
    second = held.select(F.col("name").alias("v"), F.col("g").alias("gv"), F.col("t").alias("tv"))
    return links.join(first, "u").join(second, "v")


def _modularity(links: DataFrame, names: DataFrame, inside: float, total: float) -> float:
    within = _placed(links, names).agg(F.sum(F.when(F.col("gu") == F.col("gv"), F.col("weight")))).first()[0] or 0.0
    squares = names.groupBy("g").agg(F.sum("d").alias("t")).agg(F.sum(F.col("t") * F.col("t"))).first()[0]
    return (inside + within / 2) / total - squares / (2 * total) ** 2


def _moved(links: DataFrame, names: DataFrame, total: float, blocks: int, turn: int, block_links: int) -> DataFrame:
    """``names`` after the blocks whose turn it is have moved."""
    # a name with more links than a block holds stays, and others come to it
    light = links.groupBy("u").count().where(F.col("count") <= block_links).select("u")
    place = F.pmod(F.xxhash64("u"), F.lit(blocks * TURNS))
    chosen = links.withColumn("block", place).join(light, "u", "left_semi")
    if blocks > 1:
        chosen = chosen.where(F.col("block") % TURNS == turn % TURNS)
    else:
        chosen = chosen.withColumn("block", F.lit(0))

    def move(rows: pd.DataFrame) -> pd.DataFrame:
        found = best_moves(rows, total)
        return pd.DataFrame({"name": list(found), "new": list(found.values())}, dtype="int64")

    moves = _placed(chosen, names).groupBy("block").applyInPandas(move, "name long, new long")
    return written(names.join(moves, "name", "left").select("name", "d", F.coalesce("new", "g").alias("g")))


def modularity_groups(links: DataFrame, block_links: int = BLOCK_LINKS, least_gain: float = LEAST_GAIN) -> DataFrame:
    """(node, community) for every name of ``links`` (src, dst, weight), direction ignored.

    Links from a name to itself are ignored, but the name is returned. A community is named by its
    smallest member and always connected by links inside it.
    """
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    nodes = written(nodes.orderBy("node").withColumn("number", F.monotonically_increasing_id()))
    pairs = links.where("src <> dst").join(nodes.toDF("src", "u"), "src").join(nodes.toDF("dst", "v"), "dst")
    pairs = pairs.groupBy(F.least("u", "v").alias("src"), F.greatest("u", "v").alias("dst"))
    pairs = written(pairs.agg(F.sum("weight").cast("double").alias("weight")))
    total = pairs.agg(F.sum("weight")).first()[0]
    if total is None:
        return nodes.select("node", F.col("node").alias("community"))
    both = pairs.toDF("u", "v", "weight").union(pairs.select("dst", "src", "weight"))
    names = both.groupBy(F.col("u").alias("name")).agg(F.sum("weight").alias("d"))
    names = written(names.withColumn("g", F.col("name")))
    links, members, inside, best = written(both), names.select(F.col("name").alias("node"), "g"), 0.0, -1.0
    while True:
        blocks = math.ceil(links.count() / block_links)
        reached, turn = -1.0, 0
        while True:
            for _ in range(TURNS if blocks > 1 else 1):
                names = _moved(links, names, total, blocks, turn, block_links)
                turn += 1
            now = _modularity(links, names, inside, total)
            if now < reached + least_gain or blocks == 1:
                break
            reached = now
        if now < best + least_gain:
            break
        best = now
        members = written(members.withColumnRenamed("g", "name").join(names.select("name", "g"), "name").select("node", "g"))
        # the groups become names; what lies inside them no longer decides anything
        between = _placed(links, names).groupBy("gu", "gv").agg(F.sum("weight").alias("weight"))
        between = written(between.toDF("u", "v", "weight"))
        inside += (between.where("u = v").agg(F.sum("weight")).first()[0] or 0.0) / 2
        links = between.where("u <> v")
        names = written(names.groupBy("g").agg(F.sum("d").alias("d")).select(F.col("g").alias("name"), "d", "g"))
        if links.isEmpty():
            break
    first, second = members.toDF("src", "gs"), members.toDF("dst", "gd")
    inner = pairs.join(first, "src").join(second, "dst").where("gs = gd").select("src", "dst")
    groups = connected_components(inner).toDF("number", "component")
    placed = nodes.join(groups, "number", "left").select("node", F.coalesce("component", "number").alias("number"))
    return placed.join(nodes.select("number", F.col("node").alias("community")), "number").select("node", "community")
