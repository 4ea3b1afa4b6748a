"""Flattened views of the post feed, each built on the earliest delivery of every post.

The feed is deduplicated first (``earliest_delivery``) and filtered afterwards, because a
post's fields are judged on its earliest delivery. Only the columns a view needs are
carried through the dedup shuffle; the Parquet scan reads just those (nested) fields.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import basket_items, match_terms
from feedlens.operators.dedup import earliest_delivery

AUTHOR = "user.screen_name"
RETWEETED_AUTHOR = "retweeted_status.user.screen_name"


def unique_posts(posts: DataFrame, **columns) -> DataFrame:
    """One row per post (earliest delivery) with the named columns."""
    return earliest_delivery(posts, columns)


def keyword_match(text_col: str, keywords: Iterable[str]):
    """True when a term of the text equals one of ``keywords``, ignoring case."""
    keys = sorted({k.lower() for k in keywords})
    return F.exists(match_terms(text_col), lambda t: t.isin(keys))


def repost_edges(posts: DataFrame, keywords: Iterable[str] = (), with_text: bool = False) -> DataFrame:
    """One edge per repost: ``retweeter`` (poster) -> ``retweeted`` (original author).

    Reposts with a null ``created_at`` or either screen name are dropped; self-reposts and
    repeated pairs stay. With ``keywords``, only reposts whose text has a matching term
    are kept (no keywords keeps all).
    """
    cols = dict(ts="created_at", retweeter=AUTHOR, retweeted=RETWEETED_AUTHOR,
                original_post_id="retweeted_status.id",
                is_repost=F.col("retweeted_status").isNotNull())
    keywords = list(keywords)
    if with_text:
        cols["text"] = "text"
    if keywords:
        cols["tracked"] = keyword_match("text", keywords)
    d = unique_posts(posts, **cols)
    d = d.where(F.col("is_repost") & F.col("ts").isNotNull() & F.col("retweeter").isNotNull()
                & F.col("retweeted").isNotNull())
    if keywords:
        d = d.where("tracked")
    out = ["post_id", "ts", "retweeter", "retweeted", "original_post_id"]
    return d.select(*out, *(["text"] if with_text else []))


def network_links(posts: DataFrame) -> DataFrame:
    """Reposts as (retweeter, retweeted) name pairs, without the ``created_at`` condition."""
    d = unique_posts(posts, retweeter=AUTHOR, retweeted=RETWEETED_AUTHOR,
                     is_repost=F.col("retweeted_status").isNotNull())
    return d.where(F.col("is_repost") & F.col("retweeter").isNotNull()
                   & F.col("retweeted").isNotNull()).select("retweeter", "retweeted")


def original_posts(posts: DataFrame, keywords: Iterable[str] = (), **extra) -> DataFrame:
    """Originals (no ``retweeted_status``) with non-null ``created_at`` and author."""
    d = unique_posts(posts, ts="created_at", author=AUTHOR, text="text",
                     is_repost=F.col("retweeted_status").isNotNull(), **extra)
    d = d.where(~F.col("is_repost") & F.col("ts").isNotNull() & F.col("author").isNotNull())
    keywords = list(keywords)
    if keywords:
        d = d.where(keyword_match("text", keywords))
    return d.drop("is_repost")


def post_baskets_of(originals: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """(post_id, ts, items): each original's author plus its distinct non-stop tokens."""
    return originals.select("post_id", "ts",
                            basket_items("author", "text", stop_words).alias("items"))
