"""What posts link to: other accounts and web pages.

Reposts and replies stand in the post itself, mentions in its text. Quoted posts and the pages
behind short links come with it in ``post_entities``. That table has one row per post at most, so
it is joined on the key by which deliveries are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.time import duration_us, to_ts
from feedlens.operators.posts import AUTHOR, RETWEETED_AUTHOR, unique_posts
from feedlens.operators.topk import top_k
from feedlens.operators.windows import add_pane, distinct_in_windows, time_bounds
from feedlens.session import written
from feedlens.sources.tables import read_post_entities, read_posts

MENTION = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]++)"
KINDS = ("reposts", "quotes", "replies", "mentions")


def mentions(text: Column | str) -> Column:
    """The different accounts that a text mentions as ``@name``, outside of words."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(MENTION), F.lit(1)))


def count_interactions(posts: DataFrame, entities: DataFrame) -> DataFrame:
    """(source, target, n_reposts, n_quotes, n_replies, n_mentions) for every pair that interacts.

    Quotes and mentions count in originals only: a repost carries those of the original.
    """
    original = F.col("retweeted_status").isNull()
    posts = unique_posts(posts, source=AUTHOR, reposted=RETWEETED_AUTHOR, original=original,
                         replied="in_reply_to_screen_name", mentioned=F.when(original, mentions("text")))
    quoted = entities.select("post_id", F.col("quoted_status.user.screen_name").alias("quoted"))
    posts = posts.where("source IS NOT NULL").join(quoted, "post_id", "left")

    def one(target: Column, kind: str) -> Column:
        return F.struct(target.alias("target"), F.lit(kind).alias("kind"))

    found = F.concat(
        F.array(one(F.col("reposted"), "reposts"), one(F.when(F.col("original"), F.col("quoted")), "quotes"), one(F.col("replied"), "replies")),
        F.coalesce(F.transform("mentioned", lambda name: one(name, "mentions")), F.array().cast("array<struct<target: string, kind: string>>")))
    each = posts.select("source", F.explode(found).alias("x")).select("source", "x.*").where("target IS NOT NULL")
    return each.groupBy("source", "target").agg(*(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS))


def interaction_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who interacts with whom: reposts, quotes, replies and mentions of every pair of accounts."""
    return count_interactions(read_posts(spark, data_dir), read_post_entities(spark, data_dir))


def shared_pages(posts: DataFrame, entities: DataFrame) -> DataFrame:
    """(ts, account, page): every page that a post shares, once per post."""
    posts = unique_posts(posts, ts="created_at", account=AUTHOR).where("ts IS NOT NULL AND account IS NOT NULL")
    pages = F.array_distinct(F.filter("urls.expanded_url", lambda x: x.isNotNull()))
    shared = entities.select("post_id", pages.alias("pages")).where(F.size("pages") > 0)
    return posts.join(shared, "post_id").select("ts", "account", F.explode("pages").alias("page"))


def popular_links(spark: SparkSession, data_dir: str, window: str = "60 minutes", slide: str = "1 minute", k: int = 10) -> DataFrame:
    """Every slide, the ``k`` web pages that most accounts shared within the last window."""
    w, s = duration_us(window), duration_us(slide)
    shares = written(shared_pages(read_posts(spark, data_dir), read_post_entities(spark, data_dir)))
    low, high = time_bounds(shares, "ts", s) or (None, None)
    panes = add_pane(shares, "ts", w, s).groupBy("page", "account", "pane_end").agg(F.count("*").alias("n_posts"))
    counts = distinct_in_windows(panes, ["page"], "account", w, s, lo_us=low, hi_us=high, out_col="n_accounts", sums=("n_posts",))
    ranked = top_k(counts, ["window_end_us"], [F.desc("n_accounts"), F.asc("page")], k)
    return ranked.select(to_ts(F.col("window_end_us")).alias("window_end"), F.col("rank").cast("int"), "page", "n_accounts", "n_posts")


# Reference SQL (DuckDB dialect, tables registered as views) stating what the jobs return with
# their default parameters. Used by the test suite.

_UNIQUE = """
p AS (SELECT post_id, created_at, text, "user".screen_name AS source, retweeted_status IS NULL AS original,
             retweeted_status."user".screen_name AS reposted, in_reply_to_screen_name AS replied
      FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn FROM posts) WHERE rn = 1)"""

INTERACTION_NETWORK_SQL = f"""
WITH {_UNIQUE},
i AS (SELECT post_id, source, reposted AS target, 'r' AS kind FROM p
      UNION ALL SELECT post_id, source, replied, 'a' FROM p
      UNION ALL SELECT post_id, source, quoted_status."user".screen_name, 'q' FROM p JOIN post_entities USING (post_id) WHERE original
      UNION SELECT post_id, source, unnest(regexp_extract_all(text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1)), 'm' FROM p WHERE original)
SELECT source, target, count_if(kind = 'r')::BIGINT AS n_reposts, count_if(kind = 'q')::BIGINT AS n_quotes,
       count_if(kind = 'a')::BIGINT AS n_replies, count_if(kind = 'm')::BIGINT AS n_mentions
FROM i WHERE source IS NOT NULL AND target IS NOT NULL GROUP BY ALL
"""

POPULAR_LINKS_SQL = f"""
WITH {_UNIQUE},
s AS (SELECT DISTINCT post_id, epoch_us(created_at) // 60000000 AS minute, source, u.expanded_url AS page
      FROM (SELECT *, unnest(urls) AS u FROM p JOIN post_entities USING (post_id))
      WHERE created_at IS NOT NULL AND source IS NOT NULL AND u.expanded_url IS NOT NULL),
c AS (SELECT minute + k AS e, page, count(DISTINCT source) AS n_accounts, count(*) AS n_posts FROM s, range(1, 61) r(k)
      WHERE minute + k <= (SELECT max(minute) + 1 FROM s) GROUP BY ALL)
SELECT make_timestamp(e * 60000000) AS window_end, rank::INTEGER AS rank, page, n_accounts::BIGINT AS n_accounts, n_posts::BIGINT AS n_posts
FROM (SELECT *, row_number() OVER (PARTITION BY e ORDER BY n_accounts DESC, page) AS rank FROM c) WHERE rank <= 10
"""
