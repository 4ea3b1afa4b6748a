"""Delivery and replay deduplication.

The post collector may deliver a post several times; the earliest delivery (smallest
``received_at``) is the one that counts. Deliveries of one post with the same
``received_at`` are exact copies, so the pick is deterministic.

Implemented as ``min(struct(received_at, ...))`` per ``post_id``. Rows are shuffled by post
before they are grouped: nearly every post is delivered once, so combining deliveries before the
shuffle would sort everything twice to save almost nothing. Only the values the caller needs are
shuffled. Post ids are close to unique, so the key is never skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def earliest_delivery(posts: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """One row per ``post_id`` with ``columns`` taken from its earliest delivery.

    ``columns`` maps output names to expressions over the raw post row (nested fields
    allowed); ``received_at`` is always included.
    """
    exprs = [F.col("received_at").alias("received_at")]
    for name, expr in columns.items():
        if name == "received_at":
            continue
        exprs.append((F.col(expr) if isinstance(expr, str) else expr).alias(name))
    picked = posts.select("post_id", F.struct(*exprs).alias("_d")).repartition("post_id") \
        .groupBy("post_id").agg(F.min("_d").alias("_d"))
    return picked.select("post_id", "_d.*")


def distinct_lines(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Line-feed rows with replays removed: one row per ``seq`` (replays are exact copies)."""
    cols = ["seq"] + [c for c in columns if c != "seq"]
    return feed.select(*cols).dropDuplicates(["seq"])
