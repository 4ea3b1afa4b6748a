"""Repost network jobs: edges, sliding edge counts, leaderboards and whole-feed summaries.

An edge is one repost: ``retweeter`` (the poster) -> ``retweeted`` (the original author),
at the repost's ``created_at``. Windows are 60 minutes sliding by one minute unless given.

Skew: one account can be the reposted author of a large share of all rows. Every
aggregate keyed by author is a hash aggregate with a map-side partial step, and every
per-author top-k is a ``WindowGroupLimit``; no job collects an author's reposts into a
single group.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.time import duration_us, slot_end_us, to_ts, utc_date
from feedlens.operators.broadcasts import broadcast_if_small
from feedlens.operators.keywords import tag_term_sets
from feedlens.operators.posts import AUTHOR, RETWEETED_AUTHOR, repost_edges, unique_posts
from feedlens.operators.topk import global_rank, top_k
from feedlens.operators.windows import (
    add_pane, distinct_in_windows, pane_length, sliding_sums, time_bounds,
)
from feedlens.session import written
from feedlens.sources.tables import read_posts, read_track_terms

HOUR, MINUTE = "60 minutes", "1 minute"
EDGE = ["retweeter", "retweeted"]
LEADERBOARD_SCHEMA = ("window_end timestamp, rank int, retweeted string, n_retweeters bigint, "
                      "top array<struct<retweeter:string,n:bigint>>")


def edge_panes(edges: DataFrame, window_us: int, slide_us: int,
               keys: list[str] = EDGE) -> DataFrame:
    """Edges counted per (keys, pane): the partial aggregate all sliding jobs start from."""
    return add_pane(edges, "ts", window_us, slide_us) \
        .groupBy(*keys, "pane_end").agg(F.count("*").alias("n"))


def _nested_top(rows: DataFrame, group: list[str], top_n: int) -> DataFrame:
    """Per group, the ``top_n`` retweeters by n desc then name, as an ordered array."""
    ranked = top_k(rows, group, [F.desc("n"), F.asc("retweeter")], top_n, rank_col="_r")
    return ranked.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("_r", "retweeter", "n"))).alias("_top")) \
        .select(*group, F.transform("_top", lambda x: F.struct(
            x["retweeter"].alias("retweeter"), x["n"].alias("n"))).alias("top"))


# ---------------------------------------------------------------------------- edges


def retweet_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repost as a directed edge from reposter to original author."""
    return repost_edges(read_posts(spark, data_dir))


def sliding_edge_counts(spark: SparkSession, data_dir: str, window: str = HOUR,
                        slide: str = MINUTE) -> DataFrame:
    """Reposts per (reposter, author) pair in every sliding window holding the pair."""
    w, s = duration_us(window), duration_us(slide)
    # few reposts share a pair, so each is shuffled to its pair once and counted there
    edges = repost_edges(read_posts(spark, data_dir)).select(*EDGE, "ts").repartition(*EDGE)
    live = sliding_sums(edge_panes(edges, w, s), EDGE, ["n"], w, s)
    return live.select(to_ts(F.col("window_end_us")).alias("window_end"), *EDGE, "n")


def sliding_edge_counts_expired(spark: SparkSession, data_dir: str, window: str = HOUR,
                                slide: str = MINUTE) -> DataFrame:
    """Sliding pair counts from the first to the last window of the feed, keeping every
    pair seen so far, at 0 when it has no repost in the window."""
    w, s = duration_us(window), duration_us(slide)
    edges = written(repost_edges(read_posts(spark, data_dir)).select(*EDGE, "ts"))
    bounds = time_bounds(edges, "ts", s)
    if bounds is None:
        return spark.createDataFrame([], "window_end timestamp, retweeter string, "
                                         "retweeted string, n bigint")
    lo, hi = bounds
    counts = sliding_sums(edge_panes(edges.repartition(*EDGE), w, s), EDGE, ["n"], w, s, lo_us=lo, hi_us=hi, keep_expired=True)
    return counts.select(to_ts(F.col("window_end_us")).alias("window_end"), *EDGE, "n")


def heaviest_edges_per_window(spark: SparkSession, data_dir: str, window: str = HOUR,
                              slide: str = MINUTE, k: int = 10) -> DataFrame:
    """The k pairs with the most reposts in each sliding window.

    How many pairs have which count tells the least count among the first k of a window, so
    that only pairs with as many are sorted."""
    w, s = duration_us(window), duration_us(slide)
    edges = repost_edges(read_posts(spark, data_dir)).select(*EDGE, "ts").repartition(*EDGE)
    counts = sliding_sums(written(edge_panes(edges, w, s)), EDGE, ["n"], w, s)
    at_least = F.sum("n_pairs").over(Window.partitionBy("window_end_us").orderBy(F.desc("n")))
    least = counts.groupBy("window_end_us", "n").agg(F.count("*").alias("n_pairs")).withColumn("n_pairs", at_least) \
        .where(F.col("n_pairs") >= k).groupBy("window_end_us").agg(F.max("n").alias("least"))
    leading = counts.join(broadcast_if_small(written(least)), "window_end_us", "left").where("least IS NULL OR n >= least")
    ranked = top_k(leading, ["window_end_us"], [F.desc("n"), F.asc("retweeted"), F.asc("retweeter")], k)
    return ranked.select(to_ts(F.col("window_end_us")).alias("window_end"), F.col("rank").cast("int"), "retweeter", "retweeted", "n")


def retweeted_in_degree_windows(spark: SparkSession, data_dir: str, window: str = HOUR,
                                slide: str = MINUTE) -> DataFrame:
    """Per sliding window and author: distinct reposters and reposts received.

    Both come from one sweep over the panes of each pair, so no (pair, window) row is ever
    materialised."""
    w, s = duration_us(window), duration_us(slide)
    edges = repost_edges(read_posts(spark, data_dir)).select(*EDGE, "ts").repartition("retweeted", "retweeter")
    counts = distinct_in_windows(edge_panes(edges, w, s), ["retweeted"], "retweeter", w, s, out_col="n_retweeters", sums=("n",))
    return counts.select(to_ts(F.col("window_end_us")).alias("window_end"), "retweeted", "n_retweeters", F.col("n").alias("n_reposts"))


# ---------------------------------------------------------------------- leaderboards


def live_leaderboard(edges: DataFrame, window: str = HOUR, slide: str = MINUTE, k: int = 10,
                     top_n: int = 5) -> DataFrame:
    """Per window end: the k authors with most distinct reposters inside the window, each
    with its ``top_n`` heaviest reposters of the window. Ends run from the first above the
    earliest edge to the first above the latest.

    Distinct reposters per (end, author) come from the run/delta sweep over pair panes;
    per-reposter window counts are then computed only for the authors that ever lead.
    """
    spark = edges.sparkSession
    w, s = duration_us(window), duration_us(slide)
    panes = edge_panes(edges, w, s).checkpoint(eager=True)
    pane_bounds = panes.agg(F.min("pane_end"), F.max("pane_end")).collect()[0]
    if pane_bounds[0] is None:
        return spark.createDataFrame([], LEADERBOARD_SCHEMA)
    g = pane_length(w, s)
    # first and last window end above the earliest and latest edge
    lo = pane_bounds[0] - g + s - (pane_bounds[0] - g) % s
    hi = pane_bounds[1] - g + s - (pane_bounds[1] - g) % s
    authors = distinct_in_windows(panes, ["retweeted"], "retweeter", w, s, lo_us=lo, hi_us=hi,
                                  end_col="e", out_col="n_retweeters")
    leaders = top_k(authors, ["e"], [F.desc("n_retweeters"), F.asc("retweeted")], k) \
        .checkpoint(eager=True)
    lb_panes = panes.join(broadcast_if_small(leaders.select("retweeted").distinct()), "retweeted",
                          "left_semi")
    live = sliding_sums(lb_panes, EDGE, ["n"], w, s, lo_us=lo, hi_us=hi) \
        .withColumnRenamed("window_end_us", "e") \
        .join(leaders.select("e", "retweeted"), ["e", "retweeted"], "left_semi")
    tops = _nested_top(live, ["e", "retweeted"], top_n)
    return leaders.join(tops, ["e", "retweeted"]).select(
        to_ts(F.col("e")).alias("window_end"), F.col("rank").cast("int"), "retweeted",
        "n_retweeters", "top")


def retweet_leaderboard_live(spark: SparkSession, data_dir: str, window: str = HOUR,
                             slide: str = MINUTE, keywords: Iterable[str] = ()) -> DataFrame:
    """Every minute, authors ranked by distinct reposters within the last hour only."""
    return live_leaderboard(repost_edges(read_posts(spark, data_dir), keywords), window, slide)


def first_reposts(edges: DataFrame) -> DataFrame:
    """(retweeted, retweeter, first_ts): each pair's earliest repost."""
    return edges.groupBy("retweeted", "retweeter").agg(F.min("ts").alias("first_ts"))


def _running_values(pairs: DataFrame, slide_us: int, lo: int, hi: int) -> DataFrame:
    """Each author's distinct-reposter count as a step function of the window end.

    Rows (retweeted, first_end, v, next_end): from end ``first_end`` (inclusive) to
    ``next_end`` (exclusive) the author has had ``v`` distinct reposters. Pairs are first
    reduced to their first repost, then counted per (author, end), so an author has at
    most one row per window end however many reposters it has. Reposters from before ``lo``
    all count from ``lo`` on.
    """
    pairs = pairs.withColumn("first_end", F.greatest(slot_end_us("first_ts", slide_us), F.lit(lo)))
    inc = pairs.groupBy("retweeted", "first_end").agg(F.count("*").alias("c"))
    w = Window.partitionBy("retweeted").orderBy("first_end")
    return inc.select(
        "retweeted", "first_end",
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("v"),
        F.coalesce(F.lead("first_end").over(w), F.lit(hi + slide_us)).alias("next_end"))


def all_time_leaders(pairs: DataFrame, lo: int, hi: int, slide_us: int, k: int = 10,
                     probe: int = 64, board: Column | None = None) -> DataFrame:
    """Per window end e in [lo, hi]: the k authors with most distinct reposters before e.

    ``board``, a function of ``retweeted``, gives each of its values a ranking of its own.

    Expanding every author's step function to every end would cost authors x ends. Values
    only grow, so the k-th best value among a few ``probe`` authors (the ones with the
    largest final counts) is a non-decreasing lower bound L(e) of the true k-th value. An
    author can only be in the top k at e when its value reaches L(e), so each step is cut
    at the first end where L exceeds its value (an equi-join on the value against a table
    with one row per value below the highest level, bounded by the k-th best final count)
    and only the remaining ends are materialised and ranked.
    """
    steps = _running_values(pairs, slide_us, lo, hi) \
        .withColumn("board", F.lit("") if board is None else board).checkpoint(eager=True)
    finals = steps.groupBy("board", "retweeted").agg(F.max("v").alias("vmax"))
    probes = top_k(finals, ["board"], [F.desc("vmax"), F.asc("retweeted")], probe).select("retweeted")
    probe_grid = steps.join(F.broadcast(probes), "retweeted").select(
        "board", "retweeted", "v", F.explode(F.sequence("first_end", F.col("next_end") - F.lit(slide_us),
                                               F.lit(slide_us))).alias("e"))
    kth = top_k(probe_grid.where(F.col("e") <= F.lit(hi)), ["board", "e"],
                [F.desc("v"), F.asc("retweeted")], k).where(F.col("rank") == F.lit(k))
    # L(e): running maximum of the probes' k-th value; one row per end where it rises
    by_end = Window.partitionBy("board").orderBy("e")
    lw = by_end.rowsBetween(Window.unboundedPreceding, 0)
    levels = kth.where((F.col("e") >= F.lit(lo)) & (F.col("e") <= F.lit(hi))) \
        .select("board", "e", F.max("v").over(lw).alias("level"))
    rises = levels.withColumn("prev", F.lag("level").over(by_end)) \
        .where(F.col("prev").isNull() | (F.col("level") > F.col("prev"))) \
        .withColumn("below", F.coalesce(F.lag("level").over(by_end), F.lit(0)))
    # cut(v): the first end where L exceeds v, for every v under the highest level
    cuts = rises.select("board", F.explode(F.sequence("below", F.col("level") - F.lit(1))).alias("v"),
                        F.col("e").alias("cut")).where(F.col("v") >= F.lit(0))
    kept = steps.join(broadcast_if_small(cuts), ["board", "v"], "left") \
        .withColumn("stop", F.least("next_end", F.coalesce("cut", F.lit(hi + slide_us))))
    kept = kept.withColumn("start", F.greatest("first_end", F.lit(lo))) \
        .withColumn("stop", F.least("stop", F.lit(hi + slide_us))) \
        .where(F.col("start") < F.col("stop"))
    grid = kept.select("board", "retweeted", "v", F.explode(F.sequence(
        "start", F.col("stop") - F.lit(slide_us), F.lit(slide_us))).alias("e"))
    return top_k(grid, ["board", "e"], [F.desc("v"), F.asc("retweeted")], k) \
        .drop("board").withColumnRenamed("v", "n_retweeters")


def _smallest_names_running(pairs: DataFrame, keep: int) -> DataFrame:
    """Per author, the ``keep`` alphabetically smallest reposter names seen up to each end.

    Input rows (retweeted, retweeter, first_end). Only the ``keep`` smallest names first
    seen at each end can ever be among the running smallest, so the input is cut to those
    (a WindowGroupLimit) and a small per-author pass emits a row each time the set
    changes: (retweeted, from_end, names). An author's rows number at most ``keep`` per
    window end, independent of how many reposters it has.
    """
    small = top_k(pairs, ["retweeted", "first_end"], [F.asc("retweeter")], keep, "_r") \
        .select("retweeted", "first_end", "retweeter")

    def running(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["first_end", "retweeter"])
        current: list[str] = []
        out_end, out_names = [], []
        for end, grp in pdf.groupby("first_end", sort=True):
            merged = sorted(set(current).union(grp["retweeter"]))[:keep]
            if merged != current:
                current = merged
                out_end.append(end)
                out_names.append(list(current))
        return pd.DataFrame({"retweeted": pdf["retweeted"].iloc[0] if len(pdf) else None,
                             "from_end": out_end, "names": out_names})

    return small.groupBy("retweeted").applyInPandas(
        running, "retweeted string, from_end bigint, names array<string>")


def all_time_leaderboard(edges: DataFrame, window: str = HOUR, slide: str = MINUTE,
                         k: int = 10, top_n: int = 5,
                         bounds: tuple[int, int] | None = None,
                         pairs: DataFrame | None = None, board: Column | None = None) -> DataFrame:
    """Per window end: the k authors with most distinct reposters since the feed began,
    each with up to ``top_n`` of its reposters seen so far, by reposts inside the window
    (0 for reposters absent from it), ties by name.

    Window ends run over ``bounds`` (micros, inclusive), by default from the first end
    above the earliest edge to the first end above the latest. ``pairs`` (each pair's
    first repost, as from ``first_reposts``) may be given when ``edges`` holds only the
    edges inside the windows, as an incremental job keeps it. For ``board`` see
    ``all_time_leaders``."""
    spark = edges.sparkSession
    w, s = duration_us(window), duration_us(slide)
    # the edges feed several actions (bounds, pairs, window counts); materialise them once
    edges = edges.checkpoint(eager=True)
    bounds = bounds or time_bounds(edges, "ts", s)
    if bounds is None or bounds[0] > bounds[1]:
        return spark.createDataFrame([], LEADERBOARD_SCHEMA)
    lo, hi = bounds
    pairs = first_reposts(edges) if pairs is None else pairs
    leaders = all_time_leaders(pairs, lo, hi, s, k, board=board).checkpoint(eager=True)
    lb_authors = broadcast_if_small(leaders.select("retweeted").distinct())
    lb_edges = edges.join(lb_authors, "retweeted", "left_semi")

    # reposts inside each window, for leader rows only
    live = sliding_sums(edge_panes(lb_edges, w, s), EDGE, ["n"], w, s, lo_us=lo, hi_us=hi) \
        .withColumnRenamed("window_end_us", "e") \
        .join(leaders.select("e", "retweeted"), ["e", "retweeted"], "left_semi")
    live_top = top_k(live, ["e", "retweeted"], [F.desc("n"), F.asc("retweeter")], top_n, "_r") \
        .groupBy("e", "retweeted").agg(
            F.array_sort(F.collect_list(F.struct("_r", "retweeter", "n"))).alias("_live"))

    # reposters seen earlier but absent from the window fill up the list at n = 0
    board = leaders.join(live_top, ["e", "retweeted"], "left") \
        .withColumn("_live", F.coalesce("_live", F.array().cast(
            "array<struct<_r:int,retweeter:string,n:bigint>>")))
    need = board.where(F.size("_live") < F.lit(top_n)).select("e", "retweeted")
    lb_pairs = pairs.join(lb_authors, "retweeted", "left_semi") \
        .withColumn("first_end", F.greatest(slot_end_us("first_ts", s), F.lit(lo)))
    changes = _smallest_names_running(lb_pairs, 2 * top_n)
    wc = Window.partitionBy("retweeted").orderBy("from_end")
    spans = changes.withColumn("to_end", F.coalesce(F.lead("from_end").over(wc),
                                                    F.lit(hi + s)))
    spans = spans.withColumn("from_end", F.greatest("from_end", F.lit(lo))) \
        .where(F.col("from_end") < F.col("to_end"))
    seen = spans.select("retweeted", "names", F.explode(F.sequence(
        "from_end", F.col("to_end") - F.lit(s), F.lit(s))).alias("e")) \
        .where(F.col("e") <= F.lit(hi)) \
        .join(need, ["e", "retweeted"], "left_semi")
    board = board.join(seen, ["e", "retweeted"], "left")
    live_names = F.transform("_live", lambda x: x["retweeter"])
    fill = F.slice(F.filter(F.coalesce("names", F.array().cast("array<string>")),
                            lambda nm: ~F.array_contains(live_names, nm)),
                   1, F.greatest(F.lit(top_n) - F.size("_live"), F.lit(0)))
    top = F.concat(
        F.transform("_live", lambda x: F.struct(x["retweeter"].alias("retweeter"),
                                                x["n"].alias("n"))),
        F.transform(fill, lambda nm: F.struct(nm.alias("retweeter"),
                                              F.lit(0).cast("long").alias("n"))))
    return board.select(to_ts(F.col("e")).alias("window_end"), F.col("rank").cast("int"),
                        "retweeted", F.col("n_retweeters").cast("long"), top.alias("top"))


def retweet_leaderboard(spark: SparkSession, data_dir: str, window: str = HOUR,
                        slide: str = MINUTE, keywords: Iterable[str] = ()) -> DataFrame:
    """Every minute, authors ranked by distinct reposters so far, with their five heaviest
    reposters of the last hour. ``keywords`` restricts the reposts to tracked terms."""
    return all_time_leaderboard(repost_edges(read_posts(spark, data_dir), keywords), window, slide)


def leaderboard_rank_changes(spark: SparkSession, data_dir: str, slide: str = MINUTE,
                             k: int = 10) -> DataFrame:
    """Authors entering or leaving the all-time top k from one window end to the next."""
    s = duration_us(slide)
    edges = repost_edges(read_posts(spark, data_dir))
    bounds = time_bounds(edges, "ts", s)
    if bounds is None:
        return spark.createDataFrame([], "window_end timestamp, retweeted string, change string, "
                                         "rank_now int, rank_before int")
    lo, hi = bounds
    top = all_time_leaders(first_reposts(edges), lo, hi, s, k).select("e", "retweeted", "rank")
    now = top.select("e", "retweeted", F.col("rank").alias("rank_now"))
    before = top.select((F.col("e") + F.lit(s)).alias("e"), "retweeted",
                        F.col("rank").alias("rank_before"))
    both = now.join(before, ["e", "retweeted"], "full_outer") \
        .where((F.col("e") > F.lit(lo)) & (F.col("e") <= F.lit(hi))) \
        .where(F.col("rank_now").isNull() | F.col("rank_before").isNull())
    return both.select(
        to_ts(F.col("e")).alias("window_end"), "retweeted",
        F.when(F.col("rank_before").isNull(), F.lit("entered")).otherwise(F.lit("left"))
        .alias("change"),
        F.col("rank_now").cast("int"), F.col("rank_before").cast("int"))


def tracked_retweet_leaderboard(spark: SparkSession, data_dir: str, window: str = HOUR,
                                slide: str = MINUTE, k: int = 10) -> DataFrame:
    """Per tracked keyword set and window end: the k authors with most distinct reposters
    in the window, counting only reposts whose text mentions the set.

    Window ends run per set from the first above its earliest edge to the first above its
    latest; the per-set bounds are one row per set, broadcast once their size is checked."""
    w, s = duration_us(window), duration_us(slide)
    edges = repost_edges(read_posts(spark, data_dir), with_text=True)
    tagged = tag_term_sets(edges, "text", read_track_terms(spark, data_dir)).drop("text")
    bounds = tagged.groupBy("term_set").agg(
        (F.max(F.unix_micros("ts")) - F.pmod(F.max(F.unix_micros("ts")), F.lit(s)) + F.lit(s))
        .alias("hi"),
        (F.min(F.unix_micros("ts")) - F.pmod(F.min(F.unix_micros("ts")), F.lit(s)) + F.lit(s))
        .alias("lo"))
    panes = add_pane(tagged, "ts", w, s).select("term_set", "retweeted", "retweeter", "pane_end")
    counts = distinct_in_windows(panes, ["term_set", "retweeted"], "retweeter", w, s,
                                 end_col="e", out_col="n_retweeters") \
        .join(broadcast_if_small(bounds), "term_set") \
        .where((F.col("e") >= F.col("lo")) & (F.col("e") <= F.col("hi")))
    ranked = top_k(counts, ["term_set", "e"], [F.desc("n_retweeters"), F.asc("retweeted")], k)
    return ranked.select("term_set", to_ts(F.col("e")).alias("window_end"),
                         F.col("rank").cast("int"), "retweeted", "n_retweeters")


def daily_retweet_leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day, the k authors with most distinct reposters that day."""
    edges = repost_edges(read_posts(spark, data_dir)).withColumn("day", utc_date("ts"))
    per_pair = edges.groupBy("day", "retweeted", "retweeter").agg(F.count("*").alias("c"))
    per_author = per_pair.groupBy("day", "retweeted").agg(
        F.count("*").alias("n_retweeters"), F.sum("c").cast("long").alias("n_reposts"))
    ranked = top_k(per_author, ["day"], [F.desc("n_retweeters"), F.desc("n_reposts"),
                                         F.asc("retweeted")], k)
    return ranked.select("day", F.col("rank").cast("int"), "retweeted", "n_retweeters", "n_reposts")


# ----------------------------------------------------------------- whole-feed summaries


def retweet_edge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (reposter, author) pair: reposts, first and last repost time, originals."""
    edges = repost_edges(read_posts(spark, data_dir))
    return edges.groupBy(*EDGE).agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct("original_post_id").alias("n_originals"))


def self_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that reposted their own posts (exact, case-sensitive names) and how often."""
    edges = repost_edges(read_posts(spark, data_dir))
    return edges.where(F.col("retweeter") == F.col("retweeted")) \
        .groupBy(F.col("retweeter").alias("account")).agg(F.count("*").alias("n"))


def mutual_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different accounts that reposted each other, with counts each way."""
    edges = repost_edges(read_posts(spark, data_dir)) \
        .where(F.col("retweeter") != F.col("retweeted"))
    counts = edges.groupBy(*EDGE).agg(F.count("*").alias("n"))
    ab = counts.where(F.col("retweeter") < F.col("retweeted")).select(
        F.col("retweeter").alias("a"), F.col("retweeted").alias("b"), F.col("n").alias("n_ab"))
    ba = counts.where(F.col("retweeter") > F.col("retweeted")).select(
        F.col("retweeted").alias("a"), F.col("retweeter").alias("b"), F.col("n").alias("n_ba"))
    return ab.join(ba, ["a", "b"])


def most_retweeted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reposted originals ranked by reposts, with reposters and repost time span."""
    posts = unique_posts(read_posts(spark, data_dir), ts="created_at", reposter=AUTHOR,
                         original_post_id="retweeted_status.id",
                         original_author=RETWEETED_AUTHOR,
                         is_repost=F.col("retweeted_status").isNotNull())
    reposts = posts.where("is_repost")
    agg = reposts.groupBy("original_post_id").agg(
        F.min("original_author").alias("original_author"),
        F.count("*").alias("n_reposts"),
        F.countDistinct("reposter").alias("n_reposters"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return global_rank(agg, [F.desc("n_reposts"), F.asc("original_post_id")]) \
        .select("original_post_id", "original_author", "n_reposts", "n_reposters",
                "first_ts", "last_ts", "rank")


def retweet_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account on any edge: distinct accounts reposted / reposting it, and edge counts."""
    pairs = repost_edges(read_posts(spark, data_dir)).groupBy(*EDGE).agg(F.count("*").alias("c"))
    out_side = pairs.groupBy(F.col("retweeter").alias("account")).agg(
        F.count("*").alias("out_degree"), F.sum("c").alias("out_edges"))
    in_side = pairs.groupBy(F.col("retweeted").alias("account")).agg(
        F.count("*").alias("in_degree"), F.sum("c").alias("in_edges"))
    zero = F.lit(0).cast("long")
    both = out_side.select("account", "out_degree", "out_edges", zero.alias("in_degree"),
                           zero.alias("in_edges")) \
        .unionByName(in_side.select("account", zero.alias("out_degree"), zero.alias("out_edges"),
                                    "in_degree", "in_edges"))
    return both.groupBy("account").agg(
        *[F.sum(c).cast("long").alias(c) for c in
          ["out_degree", "in_degree", "out_edges", "in_edges"]])


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account name: originals, reposts made, reposts received, distinct reposters."""
    posts = unique_posts(read_posts(spark, data_dir), author=AUTHOR,
                         retweeted=RETWEETED_AUTHOR,
                         is_repost=F.col("retweeted_status").isNotNull())
    made = posts.where(F.col("author").isNotNull()).groupBy(F.col("author").alias("account")).agg(
        F.count_if(~F.col("is_repost")).alias("n_originals"),
        F.count_if(F.col("is_repost")).alias("n_reposts_made"))
    received = posts.where(F.col("is_repost") & F.col("retweeted").isNotNull()) \
        .groupBy(F.col("retweeted").alias("account")).agg(
            F.count("*").alias("n_reposts_received"),
            F.countDistinct("author").alias("n_retweeters"))
    zero = F.lit(0).cast("long")
    both = made.select("account", "n_originals", "n_reposts_made",
                       zero.alias("n_reposts_received"), zero.alias("n_retweeters")) \
        .unionByName(received.select("account", zero.alias("n_originals"),
                                     zero.alias("n_reposts_made"), "n_reposts_received",
                                     "n_retweeters"))
    return both.groupBy("account").agg(
        *[F.sum(c).cast("long").alias(c) for c in
          ["n_originals", "n_reposts_made", "n_reposts_received", "n_retweeters"]])


# Reference SQL (DuckDB dialect, tables registered as views) stating what the jobs above
# return with their default parameters. Used by the test suite.

UNIQUE_POSTS_CTE = """
p AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn
        FROM posts) WHERE rn = 1)"""

EDGES_CTE = UNIQUE_POSTS_CTE + """,
edges AS (SELECT post_id, created_at AS ts, epoch_us(created_at) AS us,
                 "user".screen_name AS retweeter, retweeted_status."user".screen_name AS retweeted,
                 retweeted_status.id AS original_post_id, text
          FROM p WHERE retweeted_status IS NOT NULL AND created_at IS NOT NULL
            AND "user".screen_name IS NOT NULL
            AND retweeted_status."user".screen_name IS NOT NULL)"""

_M = "60000000"
_LIVE_EDGES = f"""
live AS (SELECT (us // {_M} + k) * {_M} AS e, retweeted, retweeter, count(*) AS n
         FROM edges, range(1, 61) r(k) GROUP BY ALL)"""
_BOUNDS = f"""
bounds AS (SELECT (min(us) // {_M} + 1) * {_M} AS lo, (max(us) // {_M} + 1) * {_M} AS hi FROM edges)"""

RETWEET_EDGES_SQL = f"""
WITH {EDGES_CTE}
SELECT post_id, ts, retweeter, retweeted, original_post_id FROM edges
"""

SLIDING_EDGE_COUNTS_SQL = f"""
WITH {EDGES_CTE}, {_LIVE_EDGES}
SELECT make_timestamp(e) AS window_end, retweeter, retweeted, CAST(n AS BIGINT) AS n FROM live
"""

SLIDING_EDGE_COUNTS_EXPIRED_SQL = f"""
WITH {EDGES_CTE}, {_LIVE_EDGES}, {_BOUNDS},
pairs AS (SELECT retweeter, retweeted, (min(us) // {_M} + 1) * {_M} AS first_end
          FROM edges GROUP BY ALL),
grid AS (SELECT p.retweeter, p.retweeted, g.e FROM pairs p, bounds b,
         LATERAL (SELECT unnest(range(p.first_end, b.hi + 1, {_M})) AS e) g)
SELECT make_timestamp(g.e) AS window_end, g.retweeter, g.retweeted,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN live l USING (e, retweeter, retweeted)
"""

HEAVIEST_EDGES_PER_WINDOW_SQL = f"""
WITH {EDGES_CTE}, {_LIVE_EDGES}
SELECT make_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, retweeter, retweeted,
       CAST(n AS BIGINT) AS n
FROM (SELECT *, row_number() OVER (PARTITION BY e ORDER BY n DESC, retweeted, retweeter) AS rank
      FROM live) WHERE rank <= 10
"""

RETWEETED_IN_DEGREE_WINDOWS_SQL = f"""
WITH {EDGES_CTE}, {_LIVE_EDGES}
SELECT make_timestamp(e) AS window_end, retweeted, CAST(count(*) AS BIGINT) AS n_retweeters,
       CAST(sum(n) AS BIGINT) AS n_reposts
FROM live GROUP BY e, retweeted
"""

RETWEET_LEADERBOARD_LIVE_SQL = f"""
WITH {EDGES_CTE}, {_LIVE_EDGES}, {_BOUNDS},
authors AS (SELECT e, retweeted, count(*) AS n_retweeters FROM live, bounds
            WHERE e BETWEEN lo AND hi GROUP BY e, retweeted),
lb AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY n_retweeters DESC, retweeted) AS rank
       FROM authors QUALIFY rank <= 10),
topr AS (SELECT live.*, row_number() OVER (PARTITION BY live.e, live.retweeted
                                           ORDER BY n DESC, retweeter) AS r
         FROM live JOIN lb USING (e, retweeted) QUALIFY r <= 5),
tops AS (SELECT e, retweeted, list({{'retweeter': retweeter, 'n': CAST(n AS BIGINT)}} ORDER BY r) AS top
         FROM topr GROUP BY ALL)
SELECT make_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, retweeted,
       CAST(n_retweeters AS BIGINT) AS n_retweeters, top
FROM lb JOIN tops USING (e, retweeted)
"""

_ALL_TIME_LB = f"""
ends AS (SELECT unnest(range(lo, hi + 1, {_M})) AS e FROM bounds),
pairs AS (SELECT retweeted, retweeter, (min(us) // {_M} + 1) * {_M} AS first_end
          FROM edges GROUP BY ALL),
cum AS (SELECT ends.e, pairs.retweeted, count(*) AS n_retweeters
        FROM ends JOIN pairs ON pairs.first_end <= ends.e GROUP BY ALL),
lb AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY n_retweeters DESC, retweeted) AS rank
       FROM cum QUALIFY rank <= 10)"""

RETWEET_LEADERBOARD_SQL = f"""
WITH {EDGES_CTE}, {_LIVE_EDGES}, {_BOUNDS}, {_ALL_TIME_LB},
cand AS (SELECT lb.e, lb.retweeted, pairs.retweeter, coalesce(live.n, 0) AS n
         FROM lb JOIN pairs ON pairs.retweeted = lb.retweeted AND pairs.first_end <= lb.e
         LEFT JOIN live ON live.e = lb.e AND live.retweeted = lb.retweeted
                       AND live.retweeter = pairs.retweeter),
topr AS (SELECT *, row_number() OVER (PARTITION BY e, retweeted ORDER BY n DESC, retweeter) AS r
         FROM cand QUALIFY r <= 5),
tops AS (SELECT e, retweeted, list({{'retweeter': retweeter, 'n': CAST(n AS BIGINT)}} ORDER BY r) AS top
         FROM topr GROUP BY ALL)
SELECT make_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, retweeted,
       CAST(n_retweeters AS BIGINT) AS n_retweeters, top
FROM lb JOIN tops USING (e, retweeted)
"""

LEADERBOARD_RANK_CHANGES_SQL = f"""
WITH {EDGES_CTE}, {_BOUNDS}, {_ALL_TIME_LB},
prev AS (SELECT e + {_M} AS e, retweeted, rank AS rank_before FROM lb),
j AS (SELECT coalesce(lb.e, prev.e) AS e, coalesce(lb.retweeted, prev.retweeted) AS retweeted,
             lb.rank AS rank_now, prev.rank_before
      FROM lb FULL OUTER JOIN prev ON lb.e = prev.e AND lb.retweeted = prev.retweeted)
SELECT make_timestamp(e) AS window_end, retweeted,
       CASE WHEN rank_before IS NULL THEN 'entered' ELSE 'left' END AS change,
       CAST(rank_now AS INTEGER) AS rank_now, CAST(rank_before AS INTEGER) AS rank_before
FROM j, bounds WHERE e > lo AND e <= hi AND (rank_now IS NULL OR rank_before IS NULL)
"""

TRACKED_RETWEET_LEADERBOARD_SQL = f"""
WITH {EDGES_CTE},
terms AS (SELECT DISTINCT post_id, lower(t) AS term
          FROM (SELECT post_id, unnest(regexp_split_to_array(text, '[^\\p{{L}}\\p{{N}}_]+')) AS t
                FROM edges) WHERE t <> ''),
tagged AS (SELECT DISTINCT k.term_set, e.* FROM edges e JOIN terms USING (post_id)
           JOIN (SELECT term_set, lower(term) AS term FROM track_terms) k USING (term)),
b AS (SELECT term_set, (min(us) // {_M} + 1) * {_M} AS lo, (max(us) // {_M} + 1) * {_M} AS hi
      FROM tagged GROUP BY term_set),
win AS (SELECT DISTINCT t.term_set, (us // {_M} + k) * {_M} AS e, retweeted, retweeter
        FROM tagged t, range(1, 61) r(k)),
cnt AS (SELECT w.term_set, w.e, retweeted, count(*) AS n_retweeters FROM win w JOIN b USING (term_set)
        WHERE w.e BETWEEN b.lo AND b.hi GROUP BY ALL)
SELECT term_set, make_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, retweeted,
       CAST(n_retweeters AS BIGINT) AS n_retweeters
FROM (SELECT *, row_number() OVER (PARTITION BY term_set, e ORDER BY n_retweeters DESC, retweeted)
      AS rank FROM cnt) WHERE rank <= 10
"""

DAILY_RETWEET_LEADERBOARD_SQL = f"""
WITH {EDGES_CTE},
a AS (SELECT CAST(ts AS DATE) AS day, retweeted, count(DISTINCT retweeter) AS n_retweeters,
             count(*) AS n_reposts FROM edges GROUP BY ALL)
SELECT day, CAST(rank AS INTEGER) AS rank, retweeted, CAST(n_retweeters AS BIGINT) AS n_retweeters,
       CAST(n_reposts AS BIGINT) AS n_reposts
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_retweeters DESC, n_reposts DESC,
                                   retweeted) AS rank FROM a) WHERE rank <= 10
"""

RETWEET_EDGE_TOTALS_SQL = f"""
WITH {EDGES_CTE}
SELECT retweeter, retweeted, CAST(count(*) AS BIGINT) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(count(DISTINCT original_post_id) AS BIGINT) AS n_originals
FROM edges GROUP BY ALL
"""

SELF_RETWEETS_SQL = f"""
WITH {EDGES_CTE}
SELECT retweeter AS account, CAST(count(*) AS BIGINT) AS n FROM edges
WHERE retweeter = retweeted GROUP BY 1
"""

MUTUAL_RETWEETS_SQL = f"""
WITH {EDGES_CTE},
c AS (SELECT retweeter, retweeted, count(*) AS n FROM edges WHERE retweeter <> retweeted GROUP BY ALL)
SELECT x.retweeter AS a, x.retweeted AS b, CAST(x.n AS BIGINT) AS n_ab, CAST(y.n AS BIGINT) AS n_ba
FROM c x JOIN c y ON x.retweeter = y.retweeted AND x.retweeted = y.retweeter
WHERE x.retweeter < x.retweeted
"""

MOST_RETWEETED_POSTS_SQL = f"""
WITH {UNIQUE_POSTS_CTE}
SELECT retweeted_status.id AS original_post_id,
       min(retweeted_status."user".screen_name) AS original_author,
       CAST(count(*) AS BIGINT) AS n_reposts,
       CAST(count(DISTINCT "user".screen_name) AS BIGINT) AS n_reposters,
       min(created_at) AS first_ts, max(created_at) AS last_ts,
       CAST(row_number() OVER (ORDER BY count(*) DESC, retweeted_status.id) AS BIGINT) AS rank
FROM p WHERE retweeted_status IS NOT NULL GROUP BY retweeted_status.id
"""

RETWEET_DEGREES_SQL = f"""
WITH {EDGES_CTE},
names AS (SELECT retweeter AS account FROM edges UNION SELECT retweeted FROM edges)
SELECT account,
       CAST((SELECT count(DISTINCT retweeted) FROM edges WHERE retweeter = account) AS BIGINT) AS out_degree,
       CAST((SELECT count(DISTINCT retweeter) FROM edges WHERE retweeted = account) AS BIGINT) AS in_degree,
       CAST((SELECT count(*) FROM edges WHERE retweeter = account) AS BIGINT) AS out_edges,
       CAST((SELECT count(*) FROM edges WHERE retweeted = account) AS BIGINT) AS in_edges
FROM names
"""

AUTHOR_ACTIVITY_SQL = f"""
WITH {UNIQUE_POSTS_CTE},
q AS (SELECT "user".screen_name AS author, retweeted_status."user".screen_name AS rt,
             retweeted_status IS NOT NULL AS is_repost FROM p),
names AS (SELECT author AS account FROM q WHERE author IS NOT NULL
          UNION SELECT rt FROM q WHERE is_repost AND rt IS NOT NULL)
SELECT account,
  CAST((SELECT count(*) FROM q WHERE author = account AND NOT is_repost) AS BIGINT) AS n_originals,
  CAST((SELECT count(*) FROM q WHERE author = account AND is_repost) AS BIGINT) AS n_reposts_made,
  CAST((SELECT count(*) FROM q WHERE is_repost AND rt = account) AS BIGINT) AS n_reposts_received,
  CAST((SELECT count(DISTINCT author) FROM q WHERE is_repost AND rt = account) AS BIGINT) AS n_retweeters
FROM names
"""
