"""Whole-network jobs on the repost graph: PageRank, connected components and communities.

All are iterative DataFrame jobs: each round is a join of the link table with the
current per-node values and a partially aggregated group-by on the target node (so a hub
with millions of in-links is summed map-side first). The per-node table is written
to the shared checkpoint folder after every round, which keeps the query plan flat and
makes a lost executor cost at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.communities import BLOCK_LINKS, modularity_groups
from feedlens.operators.components import connected_components
from feedlens.operators.posts import network_links
from feedlens.operators.topk import global_rank
from feedlens.session import checkpoint_root, written
from feedlens.sources.tables import read_posts


def _keep(df: DataFrame) -> DataFrame:
    """Write this round's per-node table to the checkpoint folder.

    Every round reads the previous table twice (for the join and for the update), so
    without truncation the query plan would double in size each round; a reliable
    checkpoint per round keeps the plan flat and makes each round restartable.
    """
    return df.checkpoint(eager=True)


def pagerank(links: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank scores (summing to 1) of the nodes of ``links`` (src, dst).

    Nodes are all names on any link, self-links included; a self-link or repeated link
    adds no edge. Rank held by nodes without out-links is spread evenly over all nodes.
    Power iteration runs until the L1 change of a round is below ``tol``, or no longer falls
    because only rounding is left.

    Nodes are numbered, and links and ranks stay partitioned by node, so that a round shuffles
    only what each node receives.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    links = written(links.distinct())
    names = links.select(F.col("src").alias("name")).union(links.select("dst")).distinct()
    names = written(names.withColumn("node", F.monotonically_increasing_id()))
    # plans that adapt don't tell how checkpointed rows are partitioned; all links would be shuffled in each round
    setting = "spark.sql.adaptive.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        ranks = _ranks(links, names, damping, tol)
        return written(names.join(ranks, "node").select(F.col("name").alias("node"), "score"))
    finally:
        spark.conf.set(setting, before)


def _ranks(links: DataFrame, names: DataFrame, damping: float, tol: float) -> DataFrame:
    """(node, score) for the numbered ``names``."""
    n = names.count()
    edges = links.where(F.col("src") != F.col("dst")).join(names.toDF("src", "u"), "src").join(names.toDF("dst", "v"), "dst")
    weighted = edges.groupBy(F.col("u").alias("node")).agg(F.collect_list("v").alias("targets")).checkpoint(eager=True)
    has_out = F.col("targets").isNotNull()
    ranks = names.select("node").repartition("node").join(weighted.hint("merge"), "node", "left") \
        .select("node", has_out.alias("has_out"), F.lit(1.0 / max(n, 1)).alias("r")).checkpoint(eager=True)
    base = (1.0 - damping) / max(n, 1)
    dangling = ranks.where(~F.col("has_out")).count() / max(n, 1)
    before = float("inf")
    while True:
        flow = weighted.join(ranks.select("node", "r").hint("merge"), "node") \
            .select(F.explode("targets").alias("node"), (F.col("r") / F.size("targets")).alias("part")) \
            .groupBy("node").agg(F.sum("part").alias("inflow"))
        new = ranks.join(flow.hint("merge"), "node", "left").select(
            "node", "has_out",
            (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0))
                                             + F.lit(dangling / max(n, 1)))).alias("r"),
            F.col("r").alias("r_old"))
        new = _keep(new)
        stats = new.agg(F.sum(F.abs(F.col("r") - F.col("r_old"))).alias("change"),
                        F.sum(F.when(~F.col("has_out"), F.col("r")).otherwise(F.lit(0.0)))
                        .alias("dangling")).collect()[0]
        ranks = new.select("node", "has_out", "r")
        dangling = stats["dangling"]
        if stats["change"] is None or stats["change"] < tol or stats["change"] >= before:
            break
        before = stats["change"]
    return ranks.select("node", F.col("r").alias("score"))


def retweet_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of accounts over the repost network (a repost passes influence to the
    original author), ranked by score then name."""
    links = network_links(read_posts(spark, data_dir)).select(
        F.col("retweeter").alias("src"), F.col("retweeted").alias("dst"))
    scores = pagerank(links).withColumnRenamed("node", "account")
    return global_rank(scores, [F.desc("score"), F.asc("account")])


def retweet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of accounts in the repost network, ignoring direction."""
    links = network_links(read_posts(spark, data_dir)).select(
        F.col("retweeter").alias("src"), F.col("retweeted").alias("dst"))
    checkpoint_root(spark)
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("account"), "component", "size")


def repost_communities(spark: SparkSession, data_dir: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Groups of accounts that repost each other far more than they repost outsiders."""
    links = network_links(read_posts(spark, data_dir)).groupBy(
        F.col("retweeter").alias("src"), F.col("retweeted").alias("dst")).agg(F.count("*").alias("weight"))
    groups = written(modularity_groups(written(links), block_links))
    sizes = groups.groupBy("community").agg(F.count("*").alias("size"))
    return groups.join(sizes, "community").select(F.col("node").alias("account"), "community", "size")


# Reference SQL (DuckDB dialect): connected components by iterating minimum labels to a
# fixed point with a recursive CTE. Used by the test suite.

RETWEET_COMPONENTS_SQL = """
WITH RECURSIVE p AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn
        FROM posts) WHERE rn = 1),
e AS (SELECT "user".screen_name AS a, retweeted_status."user".screen_name AS b FROM p
      WHERE retweeted_status IS NOT NULL AND "user".screen_name IS NOT NULL
        AND retweeted_status."user".screen_name IS NOT NULL),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, lab) AS (SELECT a, a FROM u UNION SELECT u.b, reach.lab FROM reach JOIN u ON u.a = reach.node),
c AS (SELECT node, min(lab) AS component FROM reach GROUP BY node)
SELECT node AS account, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size
FROM c
"""
