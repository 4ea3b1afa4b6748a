"""Frequent itemsets and association rules, mined per group with DataFrame operators.

Spark ML's FP-growth mines one dataset per fit. Mining every sliding window (or every
keyword set) that way means one distributed job per group, thousands of them. Instead the
level-wise algorithm of Agrawal and Srikant (VLDB 1994) is expressed with the group as an
extra key on every aggregate and join, so all groups are mined together in one pass per
itemset size:

1. B and the threshold ``ceil(min_support * B)`` per group (double arithmetic).
2. Frequent single items per group.
3. Each basket is cut to its group's frequent items, sorted.
4. Level k+1 extends every frequent k-itemset row of a basket by each of the basket's
   later items; candidates are counted per (group, itemset) with a partial aggregate and
   only frequent ones survive into the next level (anti-monotonicity).

Sliding windows overlap W/S-fold, so ``mine_sliding_itemsets`` does not copy baskets
into windows at all: it counts itemsets once per pane (a slot of gcd(W, S)) and sums pane
counts into the windows, the same partial-then-fan-out scheme as the windowed counts.

Each level is checkpointed to the shared checkpoint folder, which bounds the lineage and
lets a lost executor recompute only the current level. The result is exact: there is no
cap on itemset size or on candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.broadcasts import broadcast_if_small
from feedlens.session import checkpoint_root

# Baskets are cut to a group's frequent items by looking them up in one array per group, up to
# this many items. A relative threshold stays far below it; an absolute one may not.
LISTED_ITEMS = 2_000


def _frequent_part(baskets: DataFrame, frequent: DataFrame, keys: list[str], basket_id: str,
                   items: str) -> DataFrame:
    """(keys..., basket_id, fitems): each basket's items that are frequent in its group, sorted,
    for baskets with two or more. ``frequent`` has one row per group and item."""
    lists = frequent.groupBy(*keys).agg(F.collect_set("item").alias("listed"))
    longest = frequent.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if longest <= LISTED_ITEMS:
        cut = baskets.join(broadcast_if_small(lists), keys) \
            .select(*keys, basket_id, F.array_sort(F.array_intersect(items, "listed")).alias("fitems"))
    else:
        cut = baskets.select(*keys, basket_id, F.explode(items).alias("item")) \
            .join(broadcast_if_small(frequent), [*keys, "item"], "left_semi") \
            .groupBy(*keys, basket_id).agg(F.array_sort(F.collect_list("item")).alias("fitems"))
    return cut.where(F.size("fitems") >= 2)


def basket_thresholds(baskets: DataFrame, groups: list[str], min_support: float | None = None,
                      min_count: int | None = None) -> DataFrame:
    """(groups..., n_baskets, min_count) for every group with at least one basket."""
    nb = baskets.groupBy(*groups).agg(F.count("*").alias("n_baskets"))
    if min_count is not None:
        return nb.withColumn("min_count", F.lit(int(min_count)).cast("long"))
    return nb.withColumn("min_count",
                         F.ceil(F.lit(float(min_support)) * F.col("n_baskets")).cast("long"))


def mine_itemsets(baskets: DataFrame, groups: list[str], min_support: float | None = 0.05,
                  min_count: int | None = None, max_size: int | None = None,
                  basket_id: str = "basket_id", items: str = "items",
                  thresholds: DataFrame | None = None) -> DataFrame:
    """All itemsets frequent within their group.

    ``baskets`` has the ``groups`` columns, a ``basket_id`` unique within a group and an
    ``items`` array without repeats. Returns (groups..., items sorted ascending, freq).
    ``max_size`` stops at a given itemset size (e.g. 2 for pairs); None mines all sizes.
    The baskets are read several times, so they should be stored.
    """
    checkpoint_root(baskets.sparkSession)
    g = list(groups)
    thr = thresholds if thresholds is not None else \
        basket_thresholds(baskets, g, min_support, min_count)
    thr = broadcast_if_small(thr.select(*g, "min_count").checkpoint(eager=True))

    exploded = baskets.select(*g, basket_id, F.explode(items).alias("item"))
    singles = exploded.groupBy(*g, "item").agg(F.count("*").alias("freq"))
    level1 = singles.join(thr, g).where(F.col("freq") >= F.col("min_count")) \
        .select(*g, "item", "freq").checkpoint(eager=True)
    results = [level1.select(*g, F.array("item").alias("items"), "freq")]
    if max_size == 1:
        return results[0]

    cut = _frequent_part(baskets, level1.select(*g, "item"), g, basket_id, items)
    # level-1 rows: each frequent item of a basket with the items after it
    cur = cut.select(*g, basket_id, F.posexplode("fitems").alias("pos", "item"), "fitems") \
        .select(*g, basket_id, F.array("item").alias("itemset"),
                F.slice("fitems", F.col("pos") + 2, F.size("fitems")).alias("rest")) \
        .where(F.size("rest") > 0)
    if max_size != 2:  # pairs are counted once and needn't be stored
        cur = cur.checkpoint(eager=True)

    size = 1
    while max_size is None or size < max_size:
        size += 1
        cand = cur.select(*g, basket_id, "itemset", F.posexplode("rest").alias("j", "y"), "rest") \
            .select(*g, basket_id, F.concat("itemset", F.array("y")).alias("itemset"),
                    F.slice("rest", F.col("j") + 2, F.size("rest")).alias("rest"))
        counts = cand.groupBy(*g, "itemset").agg(F.count("*").alias("freq")).join(thr, g) \
            .where(F.col("freq") >= F.col("min_count")).select(*g, "itemset", "freq") \
            .checkpoint(eager=True)
        if counts.isEmpty():
            break
        results.append(counts.withColumnRenamed("itemset", "items"))
        if max_size is not None and size >= max_size:
            break
        cur = cand.where(F.size("rest") > 0) \
            .join(broadcast_if_small(counts.select(*g, "itemset")), [*g, "itemset"], "left_semi") \
            .checkpoint(eager=True)
        if cur.isEmpty():
            break

    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def association_rules(itemsets: DataFrame, thresholds: DataFrame, groups: list[str],
                      min_confidence: float = 0.5) -> DataFrame:
    """Rules X -> y with X and X+{y} frequent and confidence freq(X+y)/freq(X) at least
    ``min_confidence``; support = freq(X+y)/B, lift = confidence * B / freq(y).

    Returns (groups..., antecedent sorted, consequent, confidence, support, lift).
    """
    g = list(groups)
    z = itemsets.where(F.size("items") >= 2).select(
        *g, F.col("items").alias("z"), F.col("freq").alias("fz"), F.explode("items").alias("y"))
    z = z.withColumn("antecedent", F.array_remove("z", F.col("y")))
    xs = itemsets.select(*g, F.col("items").alias("antecedent"), F.col("freq").alias("fx"))
    ys = itemsets.where(F.size("items") == 1).select(
        *g, F.col("items")[0].alias("y"), F.col("freq").alias("fy"))
    rules = z.join(xs, [*g, "antecedent"]).join(ys, [*g, "y"])
    rules = rules.join(broadcast_if_small(thresholds.select(*g, "n_baskets")), g)
    conf = F.col("fz") / F.col("fx")
    return rules.where(conf >= F.lit(min_confidence)).select(
        *g, "antecedent", F.col("y").alias("consequent"), conf.alias("confidence"),
        (F.col("fz") / F.col("n_baskets")).alias("support"),
        (conf * F.col("n_baskets") / F.col("fy")).alias("lift"))


def rank_rules(rules: DataFrame, groups: list[str]) -> DataFrame:
    """Rank rules within each group: confidence descending, then antecedent (element by
    element, a prefix first), then consequent."""
    w = Window.partitionBy(*groups).orderBy(F.desc("confidence"), F.asc("antecedent"),
                                            F.asc("consequent"))
    return rules.withColumn("rank", F.row_number().over(w).cast("int"))


def mine_sliding_itemsets(baskets: DataFrame, window_us: int, slide_us: int,
                          min_support: float, lo_us: int, hi_us: int,
                          basket_id: str = "post_id", groups: tuple[str, ...] = (),
                          least_count: int = 1) -> tuple[DataFrame, DataFrame]:
    """Itemsets frequent in every sliding window ``[e - W, e)`` with ends e in
    [lo_us, hi_us], without copying baskets into the W/S windows that hold them.

    ``baskets`` has ``basket_id``, ``ts`` and ``items``, and is read several times. Counting happens once per
    (pane, itemset), and pane counts are summed into windows. A basket extends an itemset
    only while that itemset is frequent in some window covering the basket's pane. If an
    itemset is frequent in window e, all its items and prefixes are frequent in e, so
    every basket of e holding it generates it and its window count is exact; itemsets
    frequent nowhere are discarded by the threshold.

    With ``groups``, columns of ``baskets``, each group's windows are mined apart. An itemset
    needs ``least_count`` baskets even where the support asks for fewer.

    Returns (itemsets (groups..., e, items, freq), thresholds (groups..., e, n_baskets, min_count)).
    """
    from feedlens.functions.time import slot_end_us
    from feedlens.operators.windows import pane_length, window_ends_of_pane

    checkpoint_root(baskets.sparkSession)
    g, own = pane_length(window_us, slide_us), list(groups)
    b = baskets.select(*own, basket_id, "items", slot_end_us("ts", g).alias("p"))

    def to_windows(df: DataFrame, cols: list[str]) -> DataFrame:
        ex = df.select(*own, *cols, "freq", F.explode(window_ends_of_pane(F.col("p"), window_us,
                                                                    slide_us)).alias("e"))
        ex = ex.where((F.col("e") >= F.lit(lo_us)) & (F.col("e") <= F.lit(hi_us)))
        return ex.groupBy("e", *own, *cols).agg(F.sum("freq").alias("freq"))

    def to_panes(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.select(*own, *cols, F.explode(F.sequence(
            F.col("e") - F.lit(window_us - g), F.col("e"), F.lit(g))).alias("p")).distinct()

    per_pane = b.groupBy(*own, "p").agg(F.count("*").alias("freq"))
    thr = to_windows(per_pane, []).select(
        *own, "e", F.col("freq").alias("n_baskets"),
        F.greatest(F.ceil(F.lit(float(min_support)) * F.col("freq")), F.lit(least_count)).cast("long").alias("min_count")) \
        .checkpoint(eager=True)

    limits = broadcast_if_small(thr.select(*own, "e", "min_count"))

    def frequent(counts: DataFrame, col: str) -> DataFrame:
        return to_windows(counts, [col]).join(limits, [*own, "e"]) \
            .where(F.col("freq") >= F.col("min_count")).select(*own, "e", col, "freq") \
            .checkpoint(eager=True)

    single = b.select(*own, "p", basket_id, F.explode("items").alias("item"))
    f1 = frequent(single.groupBy(*own, "p", "item").agg(F.count("*").alias("freq")), "item")
    results = [f1.select(*own, "e", F.array("item").alias("items"), "freq")]

    kept = _frequent_part(b, to_panes(f1, ["item"]).checkpoint(eager=True), [*own, "p"], basket_id, "items")
    cur = kept.select(*own, basket_id, "p", F.posexplode("fitems").alias("pos", "item"), "fitems") \
        .select(*own, basket_id, "p", F.array("item").alias("itemset"),
                F.slice("fitems", F.col("pos") + 2, F.size("fitems")).alias("rest")) \
        .where(F.size("rest") > 0).checkpoint(eager=True)
    while True:
        cand = cur.select(*own, basket_id, "p", "itemset", F.posexplode("rest").alias("j", "y"), "rest") \
            .select(*own, basket_id, "p", F.concat("itemset", F.array("y")).alias("itemset"),
                    F.slice("rest", F.col("j") + 2, F.size("rest")).alias("rest"))
        fk = frequent(cand.groupBy(*own, "p", "itemset").agg(F.count("*").alias("freq")), "itemset")
        if fk.isEmpty():
            break
        results.append(fk.withColumnRenamed("itemset", "items"))
        cur = cand.where(F.size("rest") > 0) \
            .join(broadcast_if_small(to_panes(fk, ["itemset"])), [*own, "p", "itemset"], "left_semi").checkpoint(eager=True)
        if cur.isEmpty():
            break
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out, thr
