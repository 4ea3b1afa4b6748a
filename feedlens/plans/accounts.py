"""What sets accounts apart: the words they write, the audience they reach, the threads they start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import letter_tokens, long_tokens, without_words
from feedlens.operators.posts import AUTHOR, network_links, unique_posts
from feedlens.operators.topk import top_k
from feedlens.plans.feed import LINK
from feedlens.plans.rules import load_stop_words
from feedlens.session import written
from feedlens.sources.tables import read_post_entities, read_posts, read_stop_terms


def account_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that tell most about what an account writes: it uses them often, few others do."""
    text = F.regexp_replace("text", LINK, " ")
    words = F.array_distinct(without_words(long_tokens(letter_tokens(text)), load_stop_words(read_stop_terms(spark, data_dir))))
    posts = unique_posts(read_posts(spark, data_dir), account=AUTHOR, words=words, is_repost=F.col("retweeted_status").isNotNull())
    posts = posts.where(~F.col("is_repost") & F.col("account").isNotNull())
    used = written(posts.select("account", F.explode("words").alias("word")).groupBy("account", "word").agg(F.count("*").alias("n")))
    accounts = used.select("account").distinct().count()
    spread = used.groupBy("word").agg(F.count("*").alias("d"))
    scored = used.join(spread, "word").withColumn("score", F.col("n") * F.ln(F.lit(float(accounts)) / F.col("d"))).where("score > 0")
    return top_k(scored, ["account"], [F.desc("score"), F.asc("word")], k).select("account", F.col("rank").cast("int"), "word", "n", "score")


def joint_reach(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` authors who together are reposted by as many different accounts as possible.

    Each choice adds the author with most accounts not reached yet, and takes these accounts out.
    """
    pairs = network_links(read_posts(spark, data_dir)).where("retweeter <> retweeted").distinct()
    left = pairs = written(pairs.select(F.col("retweeted").alias("author"), F.col("retweeter").alias("account")))
    chosen, total = [], 0
    while len(chosen) < k:
        best = left.groupBy("author").count().orderBy(F.desc("count"), "author").first()
        if best is None:
            break
        total += best["count"]
        chosen.append((len(chosen) + 1, best.author, best["count"], total))
        reached = left.where(F.col("author") == best.author).select("account")
        left = written(left.join(reached, "account", "left_anti"))
    rows = spark.createDataFrame(chosen, "rank int, author string, n_new long, n_total long")
    reach = pairs.where(F.col("author").isin([x[1] for x in chosen])).groupBy("author").agg(F.count("*").alias("n_reached"))
    return rows.join(F.broadcast(reach), "author").select("rank", "author", "n_reached", "n_new", "n_total")


def quote_chains(quotes: DataFrame) -> DataFrame:
    """(post_id, root_id, steps): where the chain of quotes from each post ends, and its length.

    ``quotes`` has each ``post_id`` once with the ``quoted_id``. Every pass lets a post skip to where
    its target points, so chains halve. Once a pass settles nothing, what is left runs in circles
    and is dropped.
    """
    ahead = written(quotes.select("post_id", F.col("quoted_id").alias("root_id"), F.lit(1).cast("long").alias("steps")))
    settled, before = None, -1
    while True:
        further = ahead.select(F.col("post_id").alias("root_id"), F.col("root_id").alias("next_id"), F.col("steps").alias("more"))
        if settled is not None:  # a target may have been settled already
            further = further.union(settled.select("post_id", "root_id", "steps"))
        moved = written(ahead.join(further, "root_id", "left"))
        ends = moved.where("next_id IS NULL").select("post_id", "root_id", "steps")
        settled = written(ends if settled is None else settled.union(ends))
        ahead = written(moved.where("next_id IS NOT NULL").select("post_id", F.col("next_id").alias("root_id"), (F.col("steps") + F.col("more")).alias("steps")))
        left = ahead.count()
        if left in (0, before):
            return settled
        before = left


def quote_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discussions of posts that quote each other: size, direct quotes, longest chain, accounts."""
    posts = unique_posts(read_posts(spark, data_dir), account=AUTHOR, is_repost=F.col("retweeted_status").isNotNull())
    quoted = read_post_entities(spark, data_dir).select("post_id", F.col("quoted_status.id").alias("quoted_id")).where("quoted_id IS NOT NULL")
    quotes = written(posts.where(~F.col("is_repost")).join(quoted, "post_id").select("post_id", "quoted_id", "account"))
    return quote_chains(quotes).join(quotes.select("post_id", "account"), "post_id").groupBy("root_id").agg(
        F.count("*").alias("n_quotes"), F.count_if(F.col("steps") == 1).alias("n_direct"), F.max("steps").cast("int").alias("depth"),
        F.count_distinct("account").alias("n_accounts"))


# Reference SQL (DuckDB dialect, tables registered as views) stating what the jobs return with
# their default parameters. Used by the test suite.

_UNIQUE = """
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn FROM posts) WHERE rn = 1)"""

ACCOUNT_KEYWORDS_SQL = rf"""
WITH {_UNIQUE},
w AS (SELECT DISTINCT post_id, "user".screen_name AS account, lower(unnest(regexp_split_to_array(
        regexp_replace(text, '(?i)https?://[^ {chr(160)}\t\r\n]*', ' ', 'g'), '\P{{L}}+'))) AS word
      FROM p WHERE retweeted_status IS NULL AND text IS NOT NULL AND "user".screen_name IS NOT NULL),
c AS (SELECT account, word, count(*) AS n FROM w WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_terms) GROUP BY ALL),
s AS (SELECT *, n * ln((SELECT count(DISTINCT account) FROM c)::DOUBLE / count(*) OVER (PARTITION BY word)) AS score FROM c)
SELECT account, (row_number() OVER (PARTITION BY account ORDER BY score DESC, word))::INTEGER AS rank, word, n, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""

QUOTE_THREADS_SQL = f"""
WITH RECURSIVE {_UNIQUE},
q AS (SELECT post_id, quoted_status.id AS quoted_id, "user".screen_name AS account FROM p JOIN post_entities USING (post_id)
      WHERE retweeted_status IS NULL AND quoted_status.id IS NOT NULL),
t AS (SELECT post_id, account, quoted_id AS root_id, 1 AS steps FROM q WHERE quoted_id NOT IN (SELECT post_id FROM q)
      UNION ALL SELECT q.post_id, q.account, t.root_id, t.steps + 1 FROM q JOIN t ON q.quoted_id = t.post_id)
SELECT root_id, count(*) AS n_quotes, count_if(steps = 1)::BIGINT AS n_direct, max(steps)::INTEGER AS depth,
       count(DISTINCT account) AS n_accounts
FROM t GROUP BY root_id
"""
