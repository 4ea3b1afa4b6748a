"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst), direction ignored.

    A component is named by its smallest node. Each pass hangs a node's larger neighbours on
    the smallest node around it, then does the same for its smaller ones, so even a long chain
    folds up in a logarithmic number of passes. Passes go on until no edge changes. Rows with
    a null end are ignored; a node that only links to itself is its own component.
    """
    edges = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    alone = edges.where("src = dst").select(F.col("src").alias("node")).distinct()
    links = edges.where("src <> dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low"))
    links, state = links.distinct().checkpoint(), None
    while True:
        both = links.union(links.select("low", "node"))
        nearest = both.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
        # a node in the smaller role keeps its larger neighbours, now under its own smallest one
        hung = both.join(nearest, "node").where(F.col("low") > F.col("node")).select(F.col("low").alias("node"), F.col("least").alias("low"))
        hung = hung.distinct()
        lowest = hung.groupBy("node").agg(F.min("low").alias("least"))
        moved = hung.join(lowest, "node").where(F.col("low") > F.col("least")).select(F.col("low").alias("node"), F.col("least").alias("low"))
        links = lowest.withColumnRenamed("least", "low").union(moved).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node")).distinct()
    singles = alone.join(links.select("node").union(roots).distinct(), "node", "left_anti")
    named = links.withColumnRenamed("low", "component").union(roots.withColumn("component", F.col("node")))
    return named.union(singles.withColumn("component", F.col("node")))
