"""Feed ingestion, data-quality monitoring, activity statistics and keyword tracking.

Most jobs work on the earliest delivery of every post (``unique_posts``); the delivery
monitors (duplicates, lateness) look at the raw deliveries instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.text import match_terms
from feedlens.functions.time import MICROS, duration_us, floor_ts, slot_end_us, to_ts, utc_date
from feedlens.operators.dedup import distinct_lines
from feedlens.operators.keywords import tag_term_sets
from feedlens.operators.posts import AUTHOR, RETWEETED_AUTHOR, unique_posts
from feedlens.operators.topk import top_k
from feedlens.operators.windows import (
    add_pane, distinct_in_windows, sliding_sums, window_ends_of_pane,
)
from feedlens.session import scratch_path, written
from feedlens.sources.tables import read_line_feed, read_post_entities, read_posts, read_track_terms

HOUR_US, MINUTE_US = MICROS["hour"], MICROS["minute"]


def _seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, at microsecond precision."""
    return (F.unix_micros(F.col(end) if isinstance(end, str) else end)
            - F.unix_micros(F.col(start) if isinstance(start, str) else start)) / F.lit(1e6)


# ------------------------------------------------------------------------ ingestion

def invalid_reason() -> Column:
    """Why a delivery cannot be used, or null for a valid one."""
    rs = F.col("retweeted_status")
    return (F.when(F.col("created_at").isNull(), F.lit("null created_at"))
            .when(F.col("user").isNull(), F.lit("null user"))
            .when(F.col("user.screen_name").isNull(), F.lit("null user.screen_name"))
            .when(rs.isNotNull() & F.col("retweeted_status.user").isNull(),
                  F.lit("repost with null original user"))
            .when(rs.isNotNull() & F.col("retweeted_status.user.screen_name").isNull(),
                  F.lit("repost with null original screen_name")))


CLEAN_POST_COLUMNS = ["post_id", "ts", "author", "author_id", "text", "lang", "is_retweet",
                      "retweeted_author", "retweeted_post_id", "received_at", "n_deliveries"]
# The clean post table as stored (partitioned by the UTC day of ts).
CLEAN_POST_SCHEMA = ("post_id bigint, ts timestamp, author string, author_id bigint, text string, "
                     "lang string, is_retweet boolean, retweeted_author string, "
                     "retweeted_post_id bigint, received_at timestamp, n_deliveries bigint, "
                     "day date")


def clean_posts(deliveries: DataFrame) -> DataFrame:
    """Valid deliveries flattened to one row per post, from its earliest valid delivery;
    ``n_deliveries`` counts its distinct valid deliveries."""
    valid = deliveries.where(invalid_reason().isNull())
    picked = valid.groupBy("post_id").agg(
        F.min(F.struct(
            F.col("received_at"), F.col("created_at").alias("ts"),
            F.col(AUTHOR).alias("author"), F.col("user.id").alias("author_id"),
            F.col("text"), F.col("lang"),
            F.col("retweeted_status").isNotNull().alias("is_retweet"),
            F.col(RETWEETED_AUTHOR).alias("retweeted_author"),
            F.col("retweeted_status.id").alias("retweeted_post_id"))).alias("d"),
        F.countDistinct("received_at").alias("n_deliveries"))
    return picked.select("post_id", "d.ts", "d.author", "d.author_id", "d.text", "d.lang",
                         "d.is_retweet", "d.retweeted_author", "d.retweeted_post_id",
                         "d.received_at", "n_deliveries")


def quarantined(deliveries: DataFrame) -> DataFrame:
    """Invalid deliveries as stored, with the reason they were rejected."""
    return deliveries.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def write_post_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Write ``<out>/posts`` (partitioned by UTC day of ts) and ``<out>/quarantine``.

    Both are written in overwrite mode, so a rerun replaces the previous output.
    """
    raw = read_posts(spark, data_dir)
    posts_path, quarantine_path = f"{out_dir}/posts", f"{out_dir}/quarantine"
    clean_posts(raw).withColumn("day", utc_date("ts")).write.mode("overwrite") \
        .partitionBy("day").parquet(posts_path)
    quarantined(raw).write.mode("overwrite").parquet(quarantine_path)
    return posts_path, quarantine_path


def post_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and flatten the feed into the clean post table (and a quarantine table),
    then return the clean table as written."""
    out_dir = out_dir or scratch_path(spark, "post_ingest")
    posts_path, _ = write_post_ingest(spark, data_dir, out_dir)
    return spark.read.schema(CLEAN_POST_SCHEMA).parquet(posts_path).select(*CLEAN_POST_COLUMNS)


# ------------------------------------------------------------------ delivery monitors


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts stored more than once, with row and distinct-delivery counts and spread."""
    raw = read_posts(spark, data_dir).select("post_id", "received_at")
    agg = raw.groupBy("post_id").agg(
        F.count("*").alias("n_rows"), F.countDistinct("received_at").alias("n_distinct"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    return agg.where(F.col("n_rows") > 1).withColumn(
        "spread_s", _seconds_between("first_received", "last_received"))


def late_deliveries(spark: SparkSession, data_dir: str, late_s: float = 300.0) -> DataFrame:
    """Deliveries more than ``late_s`` seconds after creation ('late') or before it ('skew')."""
    raw = read_posts(spark, data_dir).select("post_id", "received_at", "created_at") \
        .where(F.col("created_at").isNotNull())
    lag = _seconds_between("created_at", "received_at")
    flagged = raw.withColumn("lag_s", lag).where((F.col("lag_s") > late_s) | (F.col("lag_s") < 0))
    return flagged.dropDuplicates(["post_id", "received_at"]).select(
        "post_id", "received_at", "created_at", "lag_s",
        F.when(F.col("lag_s") > late_s, F.lit("late")).otherwise(F.lit("skew")).alias("kind"))


def screen_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (account id, screen name) pair with the period it was seen and its version."""
    posts = unique_posts(read_posts(spark, data_dir), ts="created_at", user_id="user.id",
                         screen_name=AUTHOR)
    posts = posts.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()
                        & F.col("screen_name").isNotNull())
    names = posts.groupBy("user_id", "screen_name").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count("*").alias("n_posts"))
    w = Window.partitionBy("user_id").orderBy("first_seen", "screen_name")
    return names.withColumn("version", F.row_number().over(w).cast("int"))


def account_state(deliveries: DataFrame) -> DataFrame:
    """Per account id: attributes of the latest delivery (greatest created_at, then
    post_id, then received_at), first and last seen, and distinct posts."""
    d = deliveries.where(F.col("user.id").isNotNull() & F.col("created_at").isNotNull())
    agg = d.groupBy(F.col("user.id").alias("user_id")).agg(
        F.max(F.struct("created_at", "post_id", "received_at",
                       F.col("user.screen_name").alias("screen_name"),
                       F.col("user.name").alias("name"),
                       F.col("user.followers_count").alias("followers_count"),
                       F.col("user.verified").alias("verified"))).alias("latest"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
        F.countDistinct("post_id").alias("n_posts"))
    return agg.select("user_id", "latest.screen_name", "latest.name", "latest.followers_count",
                      "latest.verified", "first_seen", "last_seen", "n_posts")


def copied_texts(spark: SparkSession, data_dir: str, min_authors: int = 3) -> DataFrame:
    """Original texts posted verbatim by at least ``min_authors`` different accounts."""
    posts = unique_posts(read_posts(spark, data_dir), ts="created_at", author=AUTHOR, text="text",
                         is_repost=F.col("retweeted_status").isNotNull())
    orig = posts.where(~F.col("is_repost") & F.col("text").isNotNull()
                       & F.col("author").isNotNull())
    agg = orig.groupBy("text").agg(
        F.countDistinct("author").alias("n_authors"), F.count("*").alias("n_posts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return agg.where(F.col("n_authors") >= min_authors)


# --------------------------------------------------------------------- activity stats


def _dated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = unique_posts(read_posts(spark, data_dir), ts="created_at", author=AUTHOR,
                         lang="lang", is_repost=F.col("retweeted_status").isNotNull())
    return posts.where(F.col("ts").isNotNull())


def repost_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: posts, reposts, originals and the share of reposts."""
    posts = _dated_posts(spark, data_dir).withColumn("hour", floor_ts("ts", HOUR_US))
    agg = posts.groupBy("hour").agg(F.count("*").alias("n_posts"),
                                    F.count_if("is_repost").alias("n_reposts"))
    return agg.select("hour", "n_posts", "n_reposts",
                      (F.col("n_posts") - F.col("n_reposts")).alias("n_originals"),
                      (F.col("n_reposts") / F.col("n_posts")).alias("repost_share"))


def posts_per_lang_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and language tag (null kept as a group): posts, reposts, authors."""
    posts = _dated_posts(spark, data_dir).withColumn("day", utc_date("ts"))
    return posts.groupBy("day", "lang").agg(
        F.count("*").alias("n_posts"), F.count_if("is_repost").alias("n_reposts"),
        F.countDistinct("author").alias("n_authors"))


def _author_panes(spark: SparkSession, data_dir: str, w: int, s: int) -> DataFrame:
    posts = _dated_posts(spark, data_dir).where(F.col("author").isNotNull())
    return add_pane(posts, "ts", w, s)


def distinct_authors_per_window(spark: SparkSession, data_dir: str, window: str = "60 minutes",
                                slide: str = "1 minute") -> DataFrame:
    """Per sliding window holding posts: distinct posting accounts and posts.

    Posts per window are pane totals summed into windows; distinct accounts come from the
    run/delta sweep over (account, pane), one running sum over the window ends."""
    w, s = duration_us(window), duration_us(slide)
    panes = _author_panes(spark, data_dir, w, s).groupBy("author", "pane_end") \
        .agg(F.count("*").alias("n")).checkpoint(eager=True)
    totals = panes.groupBy("pane_end").agg(F.sum("n").alias("n_posts"))
    posts = sliding_sums(totals.withColumn("k", F.lit(0)), ["k"], ["n_posts"], w, s)
    authors = distinct_in_windows(panes.withColumn("k", F.lit(0)), ["k"], "author", w, s,
                                  out_col="n_authors")
    return posts.join(authors, ["window_end_us", "k"]).select(
        to_ts(F.col("window_end_us")).alias("window_end"), "n_authors", "n_posts")


def approx_distinct_authors_per_window(spark: SparkSession, data_dir: str,
                                       window: str = "60 minutes", slide: str = "1 minute",
                                       lg_k: int = 14) -> DataFrame:
    """Per sliding window: estimated distinct accounts (HLL, relative error about
    1.04 / sqrt(2^lg_k)) and exact posts.

    One mergeable HLL sketch per pane is built with a partial aggregate; each window
    unions the sketches of its panes, so no window ever touches individual posts.
    """
    w, s = duration_us(window), duration_us(slide)
    panes = _author_panes(spark, data_dir, w, s).groupBy("pane_end").agg(
        F.hll_sketch_agg("author", lg_k).alias("sk"), F.count("*").alias("n"))
    per_window = panes.select("sk", "n", F.explode(window_ends_of_pane(
        F.col("pane_end"), w, s)).alias("e"))
    agg = per_window.groupBy("e").agg(F.hll_union_agg("sk").alias("sk"),
                                      F.sum("n").cast("long").alias("n_posts"))
    est = F.least(F.hll_sketch_estimate("sk").cast("double"), F.col("n_posts").cast("double"))
    return agg.select(to_ts(F.col("e")).alias("window_end"), est.alias("n_authors_est"), "n_posts")


def approx_text_length_quantiles(spark: SparkSession, data_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: posts and approximate 50th, 90th and 99th percentile of text length
    in code points (rank error at most n / accuracy)."""
    posts = unique_posts(read_posts(spark, data_dir), ts="created_at", len=F.length("text"))
    posts = posts.where(F.col("ts").isNotNull() & F.col("len").isNotNull()) \
        .select(utc_date("ts").alias("day"), "len")
    agg = posts.groupBy("day").agg(
        F.count("*").alias("n_posts"),
        F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("day", "n_posts", *[F.col("q")[i].cast("double").alias(name)
                                          for i, name in enumerate(["p50", "p90", "p99"])])


def sliding_text_length_quantiles(spark: SparkSession, data_dir: str, window: str = "10 minutes",
                                  slide: str = "1 minute") -> DataFrame:
    """Every slide, the median, 90th and 99th percentile of text length over the last window.

    Texts are counted by length per pane and the counts summed into windows. A window has as many
    rows as different lengths, however many posts it holds, and its percentiles are exact.
    """
    w, s = duration_us(window), duration_us(slide)
    texts = _texts(spark, data_dir).where(F.col("ts").isNotNull())
    panes = add_pane(texts.select("ts", F.length("text").alias("length")), "ts", w, s)
    panes = panes.groupBy("length", "pane_end").agg(F.count("*").alias("n"))
    counts = sliding_sums(panes, ["length"], ["n"], w, s)
    end = Window.partitionBy("window_end_us")
    upto = counts.select("window_end_us", "length", F.sum("n").over(end).alias("n_posts"),
                         F.sum("n").over(end.orderBy("length")).alias("upto"))
    reached = [F.min(F.when(F.col("upto") * 100 >= F.col("n_posts") * p, F.col("length"))).cast("double").alias(f"p{p}")
               for p in (50, 90, 99)]
    return upto.groupBy("window_end_us", "n_posts").agg(*reached).select(
        to_ts(F.col("window_end_us")).alias("window_end"), "n_posts", "p50", "p90", "p99")


def repost_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reposted original and minute with reposts: reposts then, and the running total.

    Reposts are counted per (original, minute) first, so the running-total window sees
    at most one row per minute for each original, however viral it is.
    """
    posts = unique_posts(read_posts(spark, data_dir), ts="created_at",
                         original_post_id="retweeted_status.id",
                         is_repost=F.col("retweeted_status").isNotNull())
    reposts = posts.where(F.col("is_repost") & F.col("ts").isNotNull())
    per_min = reposts.groupBy("original_post_id", floor_ts("ts", MINUTE_US).alias("minute")) \
        .agg(F.count("*").alias("n"))
    w = Window.partitionBy("original_post_id").orderBy("minute") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return per_min.withColumn("cumulative", F.sum("n").over(w).cast("long"))


def first_repost_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per original with reposts: delay to its first repost, reposts in its first hour and
    in total.

    Reposts are first counted per (original, minute), so a viral original contributes at
    most one row per minute to the join with the originals. Minutes lying wholly inside
    an original's first hour are summed from those counts; only the two boundary minutes
    (holding its creation time and creation time + 1 h) are resolved from individual
    reposts, through an equi-join on (original, minute). Both kinds of rows are added up
    together, so that no task sorts for more than one join.
    """
    posts = unique_posts(read_posts(spark, data_dir), ts="created_at",
                         original_post_id="retweeted_status.id",
                         is_repost=F.col("retweeted_status").isNotNull())
    dated = written(posts.where(F.col("ts").isNotNull()).select("post_id", "ts", "original_post_id", "is_repost"))
    originals = dated.where(~F.col("is_repost")).select("post_id", F.unix_micros("ts").alias("c_us"))
    reposts = dated.where("is_repost").select(
        F.col("original_post_id").alias("post_id"), F.unix_micros("ts").alias("r_us"),
        slot_end_us("ts", MINUTE_US).alias("slot"))
    per_min = reposts.groupBy("post_id", "slot").agg(
        F.count("*").alias("n"), F.min("r_us").alias("first"))
    c_slot, h_slot = (at - F.pmod(at, F.lit(MINUTE_US)) + F.lit(MINUTE_US)
                      for at in (F.col("c_us"), F.col("c_us") + F.lit(HOUR_US)))
    interior = (F.col("slot") > c_slot) & (F.col("slot") < h_slot)
    minutes = per_min.join(originals, "post_id").select(
        "post_id", "c_us", "first", "n", F.when(interior, F.col("n")).otherwise(F.lit(0)).alias("n_hour"))
    # the two boundary minutes of each original, resolved repost by repost
    edges = originals.select("post_id", "c_us", F.explode(F.array(c_slot, h_slot)).alias("slot"))
    in_hour = (F.col("r_us") >= F.col("c_us")) & (F.col("r_us") < F.col("c_us") + F.lit(HOUR_US))
    boundary = reposts.join(edges, ["post_id", "slot"]).where(in_hour).select(
        "post_id", "c_us", F.col("r_us").alias("first"), F.lit(0).cast("long").alias("n"), F.lit(1).cast("long").alias("n_hour"))
    out = minutes.unionByName(boundary).groupBy("post_id", "c_us").agg(
        F.min("first").alias("first"), F.sum("n").alias("n_total"), F.sum("n_hour").alias("n_first_hour"))
    return out.select(
        "post_id", ((F.col("first") - F.col("c_us")) / F.lit(1e6)).alias("delay_s"), "n_first_hour", "n_total")


# ----------------------------------------------------------------------- line feed


def feed_idle_gaps(spark: SparkSession, data_dir: str, min_gap: str = "60 seconds") -> DataFrame:
    """Periods longer than ``min_gap`` in which a feed source sent no line.

    Arrival times are reduced to their first and last value per (source, slot of length
    ``min_gap``). A gap longer than a slot can only run from the last arrival of one
    occupied slot to the first arrival of the next occupied slot, so the ordering window
    per source sees at most one row per slot of the time span.
    """
    g = duration_us(min_gap)
    lines = distinct_lines(read_line_feed(spark, data_dir), ["source", "received_at"])
    slots = lines.groupBy("source", slot_end_us("received_at", g).alias("slot")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    w = Window.partitionBy("source").orderBy("slot")
    nxt = slots.withColumn("gap_end", F.lead("first").over(w))
    gaps = nxt.where(F.col("gap_end").isNotNull()).select(
        "source", F.col("last").alias("gap_start"), "gap_end",
        _seconds_between("last", "gap_end").alias("gap_s"))
    return gaps.where(F.unix_micros("gap_end") - F.unix_micros("gap_start") > F.lit(g))


# ------------------------------------------------------------------ keyword tracking


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = unique_posts(read_posts(spark, data_dir), ts="created_at", text="text",
                         author=AUTHOR, is_repost=F.col("retweeted_status").isNotNull())
    return posts.where(F.col("text").isNotNull())


def keyword_filter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked keyword set, the posts mentioning one of its keywords as a whole term."""
    tagged = tag_term_sets(_texts(spark, data_dir), "text", read_track_terms(spark, data_dir))
    return tagged.select("term_set", "post_id", F.col("ts").alias("created_at"))


def keyword_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked keyword set and hour: matching posts, reposts among them, authors."""
    texts = _texts(spark, data_dir).where(F.col("ts").isNotNull())
    tagged = tag_term_sets(texts, "text", read_track_terms(spark, data_dir))
    return tagged.groupBy("term_set", floor_ts("ts", HOUR_US).alias("hour")).agg(
        F.count("*").alias("n_posts"), F.count_if("is_repost").alias("n_reposts"),
        F.countDistinct("author").alias("n_authors"))


HASHTAG = r"(?:^|[^\p{L}\p{N}_/])#([\p{L}\p{N}_]+)"


def post_hashtags(text: Column | str) -> Column:
    """Distinct lowercased hashtags of a text: '#' followed by letters, digits or '_',
    and not inside a word or link."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(HASHTAG), 1),
                                        lambda t: F.lower(t)))


def popular_hashtags(spark: SparkSession, data_dir: str, window: str = "60 minutes",
                     slide: str = "1 minute", k: int = 10) -> DataFrame:
    """Every slide, the k hashtags used by most posts of the last window (ties by tag).

    Posts per (hashtag, pane) are counted with a partial aggregate and summed into the
    windows; the per-window top k is a ``WindowGroupLimit``."""
    w, s = duration_us(window), duration_us(slide)
    posts = _texts(spark, data_dir).where(F.col("ts").isNotNull())
    tags = add_pane(posts.select("ts", F.explode(post_hashtags("text")).alias("hashtag")),
                    "ts", w, s)
    panes = tags.groupBy("hashtag", "pane_end").agg(F.count("*").alias("n_posts"))
    counts = sliding_sums(panes, ["hashtag"], ["n_posts"], w, s)
    ranked = top_k(counts, ["window_end_us"], [F.desc("n_posts"), F.asc("hashtag")], k)
    return ranked.select(to_ts(F.col("window_end_us")).alias("window_end"),
                         F.col("rank").cast("int"), "hashtag", "n_posts")


LINK = r"(?i)https?://[^ \u00A0\t\r\n]*"
_TAG = r"(?<![\p{L}\p{Nd}_])#([\p{L}\p{Nd}_]++)"


def hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the hashtags whose share of all hashtag uses rose against the hour before.

    A post counts once per hashtag. Hashtags inside links don't count, nor does one that a
    repost cuts off. Hourly counts are small, so only they are joined and ranked.
    """
    text = F.regexp_replace("text", LINK, " ")
    whole = F.regexp_extract_all(text, F.lit(_TAG + "(?!\u2026)"), F.lit(1))
    tags = F.when(F.col("is_repost"), whole).otherwise(F.regexp_extract_all(text, F.lit(_TAG), F.lit(1)))
    used = _texts(spark, data_dir).where(F.col("ts").isNotNull()).select(
        floor_ts("ts", HOUR_US).alias("hour"),
        F.explode(F.array_distinct(F.transform(tags, lambda t: F.lower(t)))).alias("hashtag"))
    counts = used.groupBy("hour", "hashtag").agg(F.count("*").alias("n"))
    totals = counts.groupBy("hour").agg(F.sum("n").alias("total"))
    later = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    before = counts.select(later.alias("hour"), "hashtag", F.col("n").alias("n_prev"))
    total_before = totals.select(later.alias("hour"), F.col("total").alias("total_prev"))
    rows = counts.join(totals, "hour").join(total_before, "hour", "left") \
        .join(before, ["hour", "hashtag"], "left").fillna({"n_prev": 0, "total_prev": 1})
    # the rise in shares, times both totals: exact, and in the same order within an hour
    rise = F.col("n") * F.col("total_prev") - F.col("n_prev") * F.col("total")
    order = Window.partitionBy("hour").orderBy(F.desc("rise"), "hashtag")
    return rows.withColumn("rise", rise).where("rise > 0").select(
        "hour", F.row_number().over(order).cast("long").alias("rank"), "hashtag", "n", "n_prev",
        (F.col("n") / F.col("total")).alias("share"),
        (F.col("n_prev") / F.col("total_prev")).alias("share_prev"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and UTC day: replies received and distinct accounts that replied."""
    posts = unique_posts(read_posts(spark, data_dir), ts="created_at", author=AUTHOR,
                         account="in_reply_to_screen_name")
    replies = posts.where(F.col("ts").isNotNull() & F.col("account").isNotNull())
    return replies.groupBy("account", utc_date("ts").alias("day")).agg(
        F.count("*").alias("n_replies"), F.countDistinct("author").alias("n_repliers"))


def service_terms(posts: DataFrame, entities: DataFrame) -> DataFrame:
    """``posts`` with ``terms``, everything a post service looks at when it tracks keywords.

    Besides the text these are the pages behind the links, the quoted post, and the names of
    the original's and the quoted post's authors.
    """
    names = F.array(F.lower(F.col(RETWEETED_AUTHOR)), F.lower("quoted_status.user.screen_name"))
    links = F.flatten(F.transform("urls", lambda u: F.array(u["expanded_url"], u["display_url"])))
    seen = F.concat_ws(" ", "text", "quoted_status.text", links)
    return posts.join(entities.select("post_id", "urls", "quoted_status"), "post_id", "left").withColumn(
        "terms", F.array_distinct(F.concat(match_terms(seen), F.filter(names, lambda n: n.isNotNull()))))


def service_side_track_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword tracking a post service applies before delivery, per delivery.

    A tracked phrase is one or more space-separated words; a post matches when every
    word of the phrase is one of its ``service_terms``, in any order and ignoring case.
    Hashtags (``#word``), mentions (``@name``) and words inside links count. Returns every
    delivery that passes, once per matching set; stored copies of a delivery count once.
    """
    track = read_track_terms(spark, data_dir).select(
        "term_set", F.split(F.lower(F.trim("term")), " +").alias("words"))
    sets: dict[str, list[list[str]]] = {}
    for r in track.collect():
        sets.setdefault(r.term_set, []).append([w for w in r.words if w])
    posts = service_terms(read_posts(spark, data_dir), read_post_entities(spark, data_dir))
    matched = F.array(*[F.when(_any_phrase(phrases), F.lit(name))
                        for name, phrases in sorted(sets.items())])
    tagged = posts.withColumn("term_set", F.explode(F.filter(matched, lambda x: x.isNotNull())))
    return tagged.select("term_set", "post_id", "received_at", "created_at").distinct()


def _any_phrase(phrases: list[list[str]]) -> Column:
    cond = F.lit(False)
    for words in phrases:
        if not words:
            continue
        phrase = F.lit(True)
        for word in words:
            phrase = phrase & F.array_contains("terms", word)
        cond = cond | phrase
    return cond


# Reference SQL (DuckDB dialect, tables registered as views) stating what the jobs above
# return with their default parameters. Used by the test suite.

_UNIQUE = """
p AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn
        FROM posts) WHERE rn = 1)"""

_TAGGED = _UNIQUE + r""",
t AS (SELECT * FROM p WHERE text IS NOT NULL),
terms AS (SELECT DISTINCT post_id, lower(x) AS term
          FROM (SELECT post_id, unnest(regexp_split_to_array(text, '[^\p{L}\p{N}_]+')) AS x FROM t)
          WHERE x <> ''),
tagged AS (SELECT DISTINCT k.term_set, t.* FROM t JOIN terms USING (post_id)
           JOIN (SELECT term_set, lower(term) AS term FROM track_terms) k USING (term))"""

POST_INGEST_SQL = """
WITH v AS (SELECT * FROM posts WHERE created_at IS NOT NULL AND "user" IS NOT NULL
             AND "user".screen_name IS NOT NULL
             AND (retweeted_status IS NULL OR (retweeted_status."user" IS NOT NULL
                  AND retweeted_status."user".screen_name IS NOT NULL))),
r AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn,
             count(DISTINCT received_at) OVER (PARTITION BY post_id) AS nd FROM v)
SELECT post_id, created_at AS ts, "user".screen_name AS author, "user".id AS author_id, text, lang,
       retweeted_status IS NOT NULL AS is_retweet,
       retweeted_status."user".screen_name AS retweeted_author,
       retweeted_status.id AS retweeted_post_id, received_at, CAST(nd AS BIGINT) AS n_deliveries
FROM r WHERE rn = 1
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT post_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT received_at) AS BIGINT) AS n_distinct,
       min(received_at) AS first_received, max(received_at) AS last_received,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS spread_s
FROM posts GROUP BY post_id HAVING count(*) > 1
"""

LATE_DELIVERIES_SQL = """
SELECT DISTINCT post_id, received_at, created_at,
       (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS lag_s,
       CASE WHEN (epoch_us(received_at) - epoch_us(created_at)) / 1e6 > 300 THEN 'late' ELSE 'skew' END
         AS kind
FROM posts WHERE created_at IS NOT NULL
  AND ((epoch_us(received_at) - epoch_us(created_at)) / 1e6 > 300
       OR (epoch_us(received_at) - epoch_us(created_at)) < 0)
"""

SCREEN_NAME_HISTORY_SQL = f"""
WITH {_UNIQUE},
n AS (SELECT "user".id AS user_id, "user".screen_name AS screen_name, min(created_at) AS first_seen,
             max(created_at) AS last_seen, count(*) AS n_posts
      FROM p WHERE "user" IS NOT NULL AND "user".id IS NOT NULL AND "user".screen_name IS NOT NULL
        AND created_at IS NOT NULL GROUP BY ALL)
SELECT user_id, screen_name, first_seen, last_seen, CAST(n_posts AS BIGINT) AS n_posts,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY first_seen, screen_name) AS INTEGER)
         AS version
FROM n
"""

ACCOUNT_DIRECTORY_SQL = """
WITH d AS (SELECT * FROM posts WHERE "user".id IS NOT NULL AND created_at IS NOT NULL),
r AS (SELECT "user".id AS user_id, "user".screen_name AS screen_name, "user".name AS name,
             "user".followers_count AS followers_count, "user".verified AS verified,
             row_number() OVER (PARTITION BY "user".id
                                ORDER BY created_at DESC, post_id DESC, received_at DESC) AS rn,
             min(created_at) OVER (PARTITION BY "user".id) AS first_seen,
             max(created_at) OVER (PARTITION BY "user".id) AS last_seen,
             count(DISTINCT post_id) OVER (PARTITION BY "user".id) AS n_posts
      FROM d)
SELECT user_id, screen_name, name, followers_count, verified, first_seen, last_seen,
       CAST(n_posts AS BIGINT) AS n_posts
FROM r WHERE rn = 1
"""

COPIED_TEXTS_SQL = f"""
WITH {_UNIQUE}
SELECT text, CAST(count(DISTINCT "user".screen_name) AS BIGINT) AS n_authors,
       CAST(count(DISTINCT post_id) AS BIGINT) AS n_posts, min(created_at) AS first_ts,
       max(created_at) AS last_ts
FROM p WHERE retweeted_status IS NULL AND text IS NOT NULL AND "user".screen_name IS NOT NULL
GROUP BY text HAVING count(DISTINCT "user".screen_name) >= 3
"""

REPOST_SHARE_HOURLY_SQL = f"""
WITH {_UNIQUE}
SELECT make_timestamp(epoch_us(created_at) // 3600000000 * 3600000000) AS hour,
       CAST(count(*) AS BIGINT) AS n_posts,
       CAST(count_if(retweeted_status IS NOT NULL) AS BIGINT) AS n_reposts,
       CAST(count_if(retweeted_status IS NULL) AS BIGINT) AS n_originals,
       count_if(retweeted_status IS NOT NULL) / count(*) AS repost_share
FROM p WHERE created_at IS NOT NULL GROUP BY 1
"""

POSTS_PER_LANG_DAY_SQL = f"""
WITH {_UNIQUE}
SELECT CAST(created_at AS DATE) AS day, lang, CAST(count(*) AS BIGINT) AS n_posts,
       CAST(count_if(retweeted_status IS NOT NULL) AS BIGINT) AS n_reposts,
       CAST(count(DISTINCT "user".screen_name) AS BIGINT) AS n_authors
FROM p WHERE created_at IS NOT NULL GROUP BY ALL
"""

DISTINCT_AUTHORS_PER_WINDOW_SQL = f"""
WITH {_UNIQUE},
q AS (SELECT epoch_us(created_at) AS us, "user".screen_name AS author FROM p
      WHERE created_at IS NOT NULL AND "user".screen_name IS NOT NULL)
SELECT make_timestamp((us // 60000000 + k) * 60000000) AS window_end,
       CAST(count(DISTINCT author) AS BIGINT) AS n_authors, CAST(count(*) AS BIGINT) AS n_posts
FROM q, range(1, 61) r(k) GROUP BY 1
"""

SLIDING_TEXT_LENGTH_QUANTILES_SQL = f"""
WITH {_UNIQUE},
w AS (SELECT epoch_us(created_at) // 60000000 + k AS e, list_sort(list(length(text))) AS lengths, count(*) AS n
      FROM p, range(1, 11) r(k) WHERE created_at IS NOT NULL AND text IS NOT NULL GROUP BY 1)
SELECT make_timestamp(e * 60000000) AS window_end, n AS n_posts, lengths[(50 * n + 99) // 100]::DOUBLE AS p50,
       lengths[(90 * n + 99) // 100]::DOUBLE AS p90, lengths[(99 * n + 99) // 100]::DOUBLE AS p99
FROM w
"""

REPOST_TIMELINE_SQL = f"""
WITH {_UNIQUE},
m AS (SELECT retweeted_status.id AS original_post_id,
             make_timestamp(epoch_us(created_at) // 60000000 * 60000000) AS minute, count(*) AS n
      FROM p WHERE retweeted_status IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL)
SELECT original_post_id, minute, CAST(n AS BIGINT) AS n,
       CAST(sum(n) OVER (PARTITION BY original_post_id ORDER BY minute) AS BIGINT) AS cumulative
FROM m
"""

FIRST_REPOST_DELAY_SQL = f"""
WITH {_UNIQUE},
o AS (SELECT post_id, created_at FROM p WHERE retweeted_status IS NULL AND created_at IS NOT NULL),
r AS (SELECT retweeted_status.id AS oid, created_at FROM p
      WHERE retweeted_status IS NOT NULL AND created_at IS NOT NULL)
SELECT o.post_id, (epoch_us(min(r.created_at)) - epoch_us(o.created_at)) / 1e6 AS delay_s,
       CAST(count_if(r.created_at >= o.created_at
                     AND epoch_us(r.created_at) < epoch_us(o.created_at) + 3600000000) AS BIGINT)
         AS n_first_hour,
       CAST(count(*) AS BIGINT) AS n_total
FROM o JOIN r ON r.oid = o.post_id GROUP BY o.post_id, o.created_at
"""

FEED_IDLE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT source, received_at FROM line_feed),
n AS (SELECT source, received_at AS gap_start,
             lead(received_at) OVER (PARTITION BY source ORDER BY received_at) AS gap_end FROM d)
SELECT source, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM n WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 60000000
"""

KEYWORD_FILTER_POSTS_SQL = f"""
WITH {_TAGGED}
SELECT term_set, post_id, created_at FROM tagged
"""

KEYWORD_VOLUME_HOURLY_SQL = f"""
WITH {_TAGGED}
SELECT term_set, make_timestamp(epoch_us(created_at) // 3600000000 * 3600000000) AS hour,
       CAST(count(*) AS BIGINT) AS n_posts,
       CAST(count_if(retweeted_status IS NOT NULL) AS BIGINT) AS n_reposts,
       CAST(count(DISTINCT "user".screen_name) AS BIGINT) AS n_authors
FROM tagged WHERE created_at IS NOT NULL GROUP BY ALL
"""

POPULAR_HASHTAGS_SQL = f"""
WITH {_UNIQUE},
t AS (SELECT post_id, epoch_us(created_at) AS us,
             unnest(list_distinct(list_transform(
               regexp_extract_all(text, '(?:^|[^\\p{{L}}\\p{{N}}_/])#([\\p{{L}}\\p{{N}}_]+)', 1), lambda x: lower(x)))) AS hashtag
      FROM p WHERE created_at IS NOT NULL AND text IS NOT NULL),
c AS (SELECT (us // 60000000 + k) * 60000000 AS e, hashtag, count(*) AS n_posts
      FROM t, range(1, 61) r(k) GROUP BY ALL)
SELECT make_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, hashtag,
       CAST(n_posts AS BIGINT) AS n_posts
FROM (SELECT *, row_number() OVER (PARTITION BY e ORDER BY n_posts DESC, hashtag) AS rank FROM c)
WHERE rank <= 10
"""

REPLY_THREADS_SQL = f"""
WITH {_UNIQUE}
SELECT in_reply_to_screen_name AS account, CAST(created_at AS DATE) AS day,
       count(*) AS n_replies, count(DISTINCT "user".screen_name) AS n_repliers
FROM p WHERE created_at IS NOT NULL AND in_reply_to_screen_name IS NOT NULL GROUP BY ALL
"""

HASHTAG_TRENDS_SQL = f"""
WITH {_UNIQUE},
x AS (SELECT post_id, date_trunc('hour', created_at) AS hour,
        regexp_replace(text, '(?i)https?://[^ \u00A0\\t\\r\\n]*', ' ', 'g') AS t, retweeted_status IS NOT NULL AS r
      FROM p WHERE created_at IS NOT NULL AND text IS NOT NULL),
h AS (SELECT post_id, hour, r, unnest(regexp_extract_all(t, '(?:^|[^\\p{{L}}\\p{{Nd}}_])(#[\\p{{L}}\\p{{Nd}}_]+\u2026?)', 1)) AS tag FROM x),
c AS (SELECT hour, lower(rtrim(substr(tag, 2), '\u2026')) AS hashtag, count(DISTINCT post_id) AS n
      FROM h WHERE NOT (r AND ends_with(tag, '\u2026')) GROUP BY ALL),
s AS (SELECT *, sum(n) OVER (PARTITION BY hour) AS total FROM c),
b AS (SELECT DISTINCT hour + INTERVAL 1 HOUR AS hour, total AS total_prev FROM s),
j AS (SELECT s.*, coalesce(c.n, 0) AS n_prev, coalesce(total_prev, 1) AS total_prev
      FROM s LEFT JOIN b USING (hour) LEFT JOIN c ON c.hour + INTERVAL 1 HOUR = s.hour AND c.hashtag = s.hashtag)
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY n * total_prev - n_prev * total DESC, hashtag) AS rank,
       hashtag, n, n_prev, CAST(n AS DOUBLE) / CAST(total AS DOUBLE) AS share,
       CAST(n_prev AS DOUBLE) / CAST(total_prev AS DOUBLE) AS share_prev
FROM j WHERE n * total_prev > n_prev * total
"""
