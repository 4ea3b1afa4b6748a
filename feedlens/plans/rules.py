"""Item baskets of original posts and the association rules mined from them.

A basket is an original post's author plus its distinct non-stop-word tokens
(``feedlens.functions.basket_items``). Rules are mined over all baskets, per tracked
keyword set, or per sliding 10-minute window every minute, always with support 0.05
(``ceil(0.05 * B)`` baskets) and confidence 0.5 unless given.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import basket_items, letter_tokens, long_tokens
from feedlens.functions.time import duration_us, slot_start_us, to_ts
from feedlens.operators.broadcasts import broadcast_if_small
from feedlens.operators.keywords import tag_term_sets
from feedlens.operators.mining import (
    association_rules as derive_rules, basket_thresholds, mine_itemsets,
    mine_sliding_itemsets, rank_rules,
)
from feedlens.operators.posts import original_posts, post_baskets_of, unique_posts
from feedlens.operators.topk import global_rank
from feedlens.operators.windows import time_bounds, window_ends_of_ts
from feedlens.session import written
from feedlens.sources.tables import read_posts, read_stop_terms, read_track_terms

WINDOW, SLIDE = "10 minutes", "1 minute"
SUPPORT, CONFIDENCE = 0.05, 0.5

RULE_COLUMNS = ["antecedent", "consequent", "confidence", "support", "lift"]


def load_stop_words(stop_terms: DataFrame) -> list[str]:
    """All words of all stop lists, to be compiled into the query as a literal set."""
    return [r.word for r in stop_terms.select("word").distinct().collect()]


def baskets(spark: SparkSession, data_dir: str, keywords: Iterable[str] = ()) -> DataFrame:
    """(post_id, ts, items) for every original post, optionally only keyword matches."""
    stop = load_stop_words(read_stop_terms(spark, data_dir))
    return post_baskets_of(original_posts(read_posts(spark, data_dir), keywords), stop)


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's text as lowercase runs of letters, repeats kept."""
    posts = unique_posts(read_posts(spark, data_dir), text="text")
    return posts.where(F.col("text").isNotNull()) \
        .select("post_id", letter_tokens("text").alias("tokens"))


def post_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item basket of every original post."""
    return baskets(spark, data_dir)


def windowed(b: DataFrame, window: str = WINDOW, slide: str = SLIDE,
             bounds: tuple[int, int] | None = None) -> tuple[DataFrame, int, int] | None:
    """Baskets assigned to every sliding window holding them, ends cut to the feed span
    (or to ``bounds``, inclusive micros)."""
    w, s = duration_us(window), duration_us(slide)
    bounds = bounds or time_bounds(b, "ts", s)
    if bounds is None or bounds[0] > bounds[1]:
        return None
    lo, hi = bounds
    wb = b.select("post_id", "items", F.explode(window_ends_of_ts("ts", w, s)).alias("e")) \
        .where((F.col("e") >= F.lit(lo)) & (F.col("e") <= F.lit(hi)))
    return wb, lo, hi


def window_baskets(spark: SparkSession, data_dir: str, window: str = WINDOW,
                   slide: str = SLIDE) -> DataFrame:
    """(window_end, post_id, n_items) for every window holding an original post."""
    res = windowed(baskets(spark, data_dir), window, slide)
    if res is None:
        return spark.createDataFrame([], "window_end timestamp, post_id bigint, n_items int")
    wb = res[0]
    return wb.select(to_ts(F.col("e")).alias("window_end"), "post_id",
                     F.size("items").cast("int").alias("n_items"))


def window_mining_load(spark: SparkSession, data_dir: str, window: str = WINDOW,
                       slide: str = SLIDE, min_support: float = SUPPORT) -> DataFrame:
    """Per window: baskets, the support count mining needs, largest and mean basket."""
    res = windowed(baskets(spark, data_dir), window, slide)
    if res is None:
        return spark.createDataFrame([], "window_end timestamp, n_baskets bigint, "
                                         "min_count bigint, max_items int, avg_items double")
    wb = res[0].withColumn("k", F.size("items"))
    return wb.groupBy("e").agg(F.count("*").alias("n_baskets"), F.max("k").alias("max_items"),
                               F.avg("k").alias("avg_items")) \
        .select(to_ts(F.col("e")).alias("window_end"), "n_baskets",
                F.ceil(F.lit(min_support) * F.col("n_baskets")).cast("long").alias("min_count"),
                F.col("max_items").cast("int"), F.col("avg_items").cast("double"))


def _global_group(b: DataFrame) -> DataFrame:
    """All baskets as one group, stored because mining reads them several times."""
    return b.select(F.lit(0).alias("g"), F.col("post_id").alias("basket_id"), "items").checkpoint()


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = SUPPORT) -> DataFrame:
    """Every itemset present in at least ``ceil(min_support * B)`` of all B baskets."""
    items = mine_itemsets(_global_group(baskets(spark, data_dir)), ["g"], min_support)
    return items.select("items", "freq", F.size("items").cast("int").alias("n_items"))


def association_rules(spark: SparkSession, data_dir: str, min_support: float = SUPPORT,
                      min_confidence: float = CONFIDENCE) -> DataFrame:
    """Rules among the itemsets frequent over all baskets, ranked by confidence."""
    b = _global_group(baskets(spark, data_dir))
    thr = basket_thresholds(b, ["g"], min_support).checkpoint(eager=True)
    items = mine_itemsets(b, ["g"], thresholds=thr)
    rules = derive_rules(items, thr, ["g"], min_confidence).select(*RULE_COLUMNS)
    return global_rank(rules, [F.desc("confidence"), F.asc("antecedent"), F.asc("consequent")])


def mine_windows(b: DataFrame, window: str = WINDOW, slide: str = SLIDE,
                 min_support: float = SUPPORT, bounds: tuple[int, int] | None = None,
                 groups: tuple[str, ...] = (), least_count: int = 1):
    """(itemsets, thresholds) of every sliding window of baskets ``b`` (post_id, ts,
    items), keyed by window end ``e`` in micros; None when there is no window. The baskets are
    read several times, so they should be stored."""
    w, s = duration_us(window), duration_us(slide)
    bounds = bounds or time_bounds(b, "ts", s)
    if bounds is None or bounds[0] > bounds[1]:
        return None
    return mine_sliding_itemsets(b, w, s, min_support, bounds[0], bounds[1], groups=groups, least_count=least_count)


def ranked_window_rules(b: DataFrame, window: str = WINDOW, slide: str = SLIDE,
                        min_support: float = SUPPORT, min_confidence: float = CONFIDENCE,
                        bounds: tuple[int, int] | None = None, groups: tuple[str, ...] = (),
                        least_count: int = 1) -> DataFrame | None:
    """Ranked rules of every sliding window of baskets ``b``, with ``window_end``; with ``groups``,
    columns of ``b``, those of each group's own windows."""
    res = mine_windows(b, window, slide, min_support, bounds, groups, least_count)
    if res is None:
        return None
    rules = derive_rules(res[0], res[1], [*groups, "e"], min_confidence)
    return rank_rules(rules, [*groups, "e"]).select(*groups, to_ts(F.col("e")).alias("window_end"), "rank",
                                           *RULE_COLUMNS)


def _windowed_itemsets(spark: SparkSession, data_dir: str, window: str, slide: str,
                       min_support: float, keywords: Iterable[str] = ()):
    return mine_windows(baskets(spark, data_dir, keywords).checkpoint(), window, slide, min_support)


def windowed_frequent_itemsets(spark: SparkSession, data_dir: str, window: str = WINDOW,
                               slide: str = SLIDE, min_support: float = SUPPORT) -> DataFrame:
    """Every minute, the itemsets frequent in the original posts of the last ten minutes."""
    res = _windowed_itemsets(spark, data_dir, window, slide, min_support)
    if res is None:
        return spark.createDataFrame([], "window_end timestamp, items array<string>, freq bigint")
    return res[0].select(to_ts(F.col("e")).alias("window_end"), "items", "freq")


def window_rules(spark: SparkSession, data_dir: str, window: str = WINDOW, slide: str = SLIDE,
                 min_support: float = SUPPORT, min_confidence: float = CONFIDENCE,
                 keywords: Iterable[str] = ()) -> DataFrame | None:
    res = _windowed_itemsets(spark, data_dir, window, slide, min_support, keywords)
    if res is None:
        return None
    items, thr = res
    return derive_rules(items, thr, ["e"], min_confidence)


def windowed_association_rules(spark: SparkSession, data_dir: str, window: str = WINDOW,
                               slide: str = SLIDE, min_support: float = SUPPORT,
                               min_confidence: float = CONFIDENCE,
                               keywords: Iterable[str] = ()) -> DataFrame:
    """Every minute, the ranked rules mined from the original posts of the last ten
    minutes. ``keywords`` keeps only posts mentioning one of them (none keeps all)."""
    rules = window_rules(spark, data_dir, window, slide, min_support, min_confidence, keywords)
    if rules is None:
        return spark.createDataFrame([], "window_end timestamp, rank int, antecedent array<string>, "
                                         "consequent string, confidence double, support double, "
                                         "lift double")
    return rank_rules(rules, ["e"]).select(to_ts(F.col("e")).alias("window_end"), "rank",
                                           *RULE_COLUMNS)


def rule_churn(spark: SparkSession, data_dir: str, window: str = WINDOW,
               slide: str = SLIDE) -> DataFrame:
    """Rules that appeared ('new') or disappeared ('gone') since the window one slide
    earlier, for every window end after the first."""
    s = duration_us(slide)
    b = baskets(spark, data_dir).checkpoint()
    mined = mine_windows(b, window, slide)
    if mined is None:
        return spark.createDataFrame([], "window_end timestamp, antecedent array<string>, "
                                         "consequent string, status string")
    rules = derive_rules(*mined, ["e"], CONFIDENCE).checkpoint()
    lo, hi = time_bounds(b, "ts", s)
    keys = ["e", "antecedent", "consequent"]
    now = rules.select(*keys, F.lit(True).alias("now"))
    before = rules.select((F.col("e") + F.lit(s)).alias("e"), "antecedent", "consequent",
                          F.lit(True).alias("before"))
    both = now.join(before, keys, "full_outer") \
        .where((F.col("e") > F.lit(lo)) & (F.col("e") <= F.lit(hi))) \
        .where(F.col("now").isNull() | F.col("before").isNull())
    return both.select(to_ts(F.col("e")).alias("window_end"), "antecedent", "consequent",
                       F.when(F.col("before").isNull(), F.lit("new")).otherwise(F.lit("gone"))
                       .alias("status"))


def _applications(rules: DataFrame, tested: DataFrame) -> DataFrame:
    """(e, antecedent, consequent, n_applied, n_hit): how often rules hold in the baskets of their ``e``.

    Baskets are cut to the items of their minute's rules, and equal ones counted together. Each
    rule then meets only those that hold its antecedent's rarest item.
    """
    used = rules.select("e", F.explode(F.concat("antecedent", F.array("consequent"))).alias("item")).distinct()
    listed = used.groupBy("e").agg(F.collect_set("item").alias("listed"))
    cut = tested.join(broadcast_if_small(written(listed)), "e") \
        .select("e", F.array_sort(F.array_intersect("items", "listed")).alias("held")).where(F.size("held") > 0)
    cut = written(cut.groupBy("e", "held").agg(F.count("*").alias("n")))
    each = cut.select("e", F.explode("held").alias("item"), "held", "n")
    often = each.groupBy("e", "item").agg(F.sum("n").alias("times"))
    # an item that no basket holds is the rarest: its rules meet none
    rarest = rules.select("e", "antecedent", F.explode("antecedent").alias("item")).distinct() \
        .join(often, ["e", "item"], "left").fillna({"times": 0}) \
        .groupBy("e", "antecedent").agg(F.min(F.struct("times", "item"))["item"].alias("item"))
    fits = F.size(F.array_except("antecedent", "held")) == 0
    # per antecedent, so that rules with the same one don't repeat the search
    held = rarest.join(each, ["e", "item"]).where(fits).select("e", "antecedent", "held", "n")
    applied = written(held)
    totals = applied.groupBy("e", "antecedent").agg(F.sum("n").alias("n_applied"))
    hits = applied.select("e", "antecedent", F.explode("held").alias("consequent"), "n") \
        .groupBy("e", "antecedent", "consequent").agg(F.sum("n").alias("n_hit"))
    return rules.join(totals, ["e", "antecedent"], "left").join(hits, ["e", "antecedent", "consequent"], "left") \
        .fillna({"n_applied": 0, "n_hit": 0})


def rule_forecasts(spark: SparkSession, data_dir: str, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Each window's rules, tested on the original posts of the slide that follows it.

    ``n_applied`` counts the tested posts with the whole antecedent, ``n_hit`` those that also
    have the consequent. The last window's rules are left out, since nothing follows them.
    """
    s = duration_us(slide)
    b = written(baskets(spark, data_dir))
    mined = mine_windows(b, window, slide)
    if mined is None:
        return spark.createDataFrame([], "window_end timestamp, antecedent array<string>, consequent string, "
                                         "confidence double, n_applied bigint, n_hit bigint")
    last = time_bounds(b, "ts", s)[1]
    rules = written(derive_rules(*mined, ["e"], CONFIDENCE).where(F.col("e") < F.lit(last)).select("e", *RULE_COLUMNS[:3]))
    tested = b.select(slot_start_us("ts", s).alias("e"), "items")
    return _applications(rules, tested).select(
        to_ts(F.col("e")).alias("window_end"), "antecedent", "consequent", "confidence", "n_applied", "n_hit")


def tracked_association_rules(spark: SparkSession, data_dir: str, min_support: float = SUPPORT,
                              min_confidence: float = CONFIDENCE) -> DataFrame:
    """Per tracked keyword set, the rules mined from the original posts mentioning it."""
    stop = load_stop_words(read_stop_terms(spark, data_dir))
    orig = original_posts(read_posts(spark, data_dir))
    tagged = tag_term_sets(orig, "text", read_track_terms(spark, data_dir))
    b = tagged.select("term_set", F.col("post_id").alias("basket_id"),
                      basket_items("author", "text", stop).alias("items")).checkpoint()
    thr = basket_thresholds(b, ["term_set"], min_support).checkpoint(eager=True)
    items = mine_itemsets(b, ["term_set"], thresholds=thr)
    return derive_rules(items, thr, ["term_set"], min_confidence).select(*RULE_COLUMNS, "term_set")


def cooccurring_pairs(spark: SparkSession, data_dir: str, min_posts: int = 50) -> DataFrame:
    """Pairs of basket items found together in at least ``min_posts`` baskets."""
    b = _global_group(baskets(spark, data_dir))
    items = mine_itemsets(b, ["g"], min_count=min_posts, max_size=2)
    singles = items.where(F.size("items") == 1).select(F.col("items")[0].alias("x"), "freq")
    pairs = items.where(F.size("items") == 2).select(
        F.col("items")[0].alias("a"), F.col("items")[1].alias("b"), F.col("freq").alias("n"))
    return pairs.join(singles.select(F.col("x").alias("a"), F.col("freq").alias("n_a")), "a") \
        .join(singles.select(F.col("x").alias("b"), F.col("freq").alias("n_b")), "b") \
        .select("a", "b", "n", "n_a", "n_b")


def stop_word_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stop-word list: its size, how many of its words can match a token, and how many
    token occurrences of original posts it removes."""
    orig = original_posts(read_posts(spark, data_dir))
    tokens = orig.select(F.explode(long_tokens(F.coalesce(
        letter_tokens("text"), F.array().cast("array<string>")))).alias("word"))
    counts = tokens.groupBy("word").agg(F.count("*").alias("c"))
    total = counts.agg(F.sum("c")).collect()[0][0] or 0
    lists = read_stop_terms(spark, data_dir).select("list", "word").distinct()
    sizes = lists.groupBy("list").agg(
        F.count("*").alias("n_words"),
        F.count_if((F.length("word") >= 3) & F.col("word").rlike(r"^\p{L}+$")).alias("n_matchable"))
    removed = lists.join(counts, "word").groupBy("list").agg(F.sum("c").alias("n_removed"))
    out = sizes.join(removed, "list", "left")
    n_removed = F.coalesce("n_removed", F.lit(0)).cast("long")
    share = n_removed / F.lit(total) if total else F.lit(None)
    return out.select("list", "n_words", "n_matchable", n_removed.alias("n_removed"),
                      share.cast("double").alias("share"))


# Reference SQL (DuckDB dialect, tables registered as views) stating what the jobs above
# return with their default parameters. Itemsets are enumerated per basket over its
# frequent single items with a recursive CTE and then counted. Used by the test suite.

_ORIGINAL_BASKETS = r"""
p AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn
        FROM posts) WHERE rn = 1),
orig AS (SELECT post_id, created_at AS ts, "user".screen_name AS author, text FROM p
         WHERE retweeted_status IS NULL AND created_at IS NOT NULL
           AND "user".screen_name IS NOT NULL),
split AS (SELECT post_id, regexp_split_to_array(text, '\P{L}+') AS parts FROM orig
          WHERE text IS NOT NULL),
tok AS (SELECT post_id, lower(unnest(parts)) AS t, generate_subscripts(parts, 1) AS i FROM split),
kept AS (SELECT post_id, t, min(i) AS i FROM tok
         WHERE length(t) >= 3 AND t NOT IN (SELECT word FROM stop_terms) GROUP BY post_id, t),
lists AS (SELECT post_id, list(t ORDER BY i) AS toks FROM kept GROUP BY post_id),
baskets AS (SELECT o.post_id, o.ts, o.text, epoch_us(o.ts) AS us,
                   CASE WHEN list_contains(coalesce(l.toks, []::VARCHAR[]), o.author)
                        THEN l.toks ELSE list_prepend(o.author, coalesce(l.toks, []::VARCHAR[])) END
                   AS items
            FROM orig o LEFT JOIN lists l USING (post_id))"""

_WINDOWED = """
bounds AS (SELECT (min(us) // 60000000 + 1) * 60000000 AS lo,
                  (max(us) // 60000000 + 1) * 60000000 AS hi FROM baskets),
grouped AS (SELECT (us // 60000000 + k) * 60000000 AS g, post_id, items
            FROM baskets, range(1, 11) r(k), bounds
            WHERE (us // 60000000 + k) * 60000000 BETWEEN lo AND hi)"""

_MINE = """
thr AS (SELECT g, count(*) AS nb, ceil(0.05::DOUBLE * count(*)) AS mc FROM grouped GROUP BY g),
it AS (SELECT g, post_id, unnest(items) AS item FROM grouped),
f1 AS (SELECT g, item FROM it JOIN thr USING (g) GROUP BY g, item, mc HAVING count(*) >= mc),
fit AS (SELECT it.g, it.post_id, it.item FROM it JOIN f1 USING (g, item)),
rec AS (SELECT g, post_id, [item] AS s, item AS last FROM fit
        UNION ALL
        SELECT r.g, r.post_id, list_append(r.s, f.item), f.item
        FROM rec r JOIN fit f ON f.g = r.g AND f.post_id = r.post_id AND f.item > r.last),
fi AS (SELECT g, s AS items, count(*) AS freq FROM rec JOIN thr USING (g)
       GROUP BY g, s, mc HAVING count(*) >= mc),
zy AS (SELECT g, items, freq, unnest(items) AS y FROM fi WHERE len(items) >= 2),
rules AS (SELECT zy.g, list_filter(zy.items, lambda x: x <> zy.y) AS antecedent, zy.y AS consequent,
                 zy.freq / x.freq AS confidence, zy.freq / thr.nb AS support,
                 (zy.freq / x.freq) * thr.nb / s1.freq AS lift
          FROM zy JOIN fi x ON x.g = zy.g AND x.items = list_filter(zy.items, lambda x: x <> zy.y)
          JOIN fi s1 ON s1.g = zy.g AND s1.items = [zy.y]
          JOIN thr ON thr.g = zy.g
          WHERE zy.freq / x.freq >= 0.5)"""

POST_TOKENS_SQL = r"""
WITH p AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn
        FROM posts) WHERE rn = 1)
SELECT post_id, list_transform(list_filter(regexp_split_to_array(text, '\P{L}+'),
                                           lambda t: t <> ''), lambda t: lower(t)) AS tokens
FROM p WHERE text IS NOT NULL
"""

POST_BASKETS_SQL = f"""
WITH RECURSIVE {_ORIGINAL_BASKETS}
SELECT post_id, ts, items FROM baskets
"""

WINDOW_BASKETS_SQL = f"""
WITH RECURSIVE {_ORIGINAL_BASKETS}, {_WINDOWED}
SELECT make_timestamp(g) AS window_end, post_id, CAST(len(items) AS INTEGER) AS n_items FROM grouped
"""

WINDOW_MINING_LOAD_SQL = f"""
WITH RECURSIVE {_ORIGINAL_BASKETS}, {_WINDOWED}
SELECT make_timestamp(g) AS window_end, CAST(count(*) AS BIGINT) AS n_baskets,
       CAST(ceil(0.05::DOUBLE * count(*)) AS BIGINT) AS min_count,
       CAST(max(len(items)) AS INTEGER) AS max_items, avg(len(items)) AS avg_items
FROM grouped GROUP BY g
"""

FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {_ORIGINAL_BASKETS},
grouped AS (SELECT 0 AS g, post_id, items FROM baskets), {_MINE}
SELECT items, CAST(freq AS BIGINT) AS freq, CAST(len(items) AS INTEGER) AS n_items FROM fi
"""

ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {_ORIGINAL_BASKETS},
grouped AS (SELECT 0 AS g, post_id, items FROM baskets), {_MINE}
SELECT antecedent, consequent, confidence, support, lift,
       CAST(row_number() OVER (ORDER BY confidence DESC, antecedent, consequent) AS BIGINT) AS rank
FROM rules
"""

WINDOWED_FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {_ORIGINAL_BASKETS}, {_WINDOWED}, {_MINE}
SELECT make_timestamp(g) AS window_end, items, CAST(freq AS BIGINT) AS freq FROM fi
"""

WINDOWED_ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {_ORIGINAL_BASKETS}, {_WINDOWED}, {_MINE}
SELECT make_timestamp(g) AS window_end,
       CAST(row_number() OVER (PARTITION BY g ORDER BY confidence DESC, antecedent, consequent)
            AS INTEGER) AS rank,
       antecedent, consequent, confidence, support, lift
FROM rules
"""

RULE_CHURN_SQL = f"""
WITH RECURSIVE {_ORIGINAL_BASKETS}, {_WINDOWED}, {_MINE},
prev AS (SELECT g + 60000000 AS g, antecedent, consequent FROM rules),
j AS (SELECT coalesce(r.g, q.g) AS g, coalesce(r.antecedent, q.antecedent) AS antecedent,
             coalesce(r.consequent, q.consequent) AS consequent,
             r.g IS NOT NULL AS now, q.g IS NOT NULL AS before
      FROM rules r FULL OUTER JOIN prev q
        ON r.g = q.g AND r.antecedent = q.antecedent AND r.consequent = q.consequent)
SELECT make_timestamp(g) AS window_end, antecedent, consequent,
       CASE WHEN now THEN 'new' ELSE 'gone' END AS status
FROM j, bounds WHERE g > lo AND g <= hi AND now <> before
"""

RULE_FORECASTS_SQL = f"""
WITH RECURSIVE {_ORIGINAL_BASKETS}, {_WINDOWED}, {_MINE}
SELECT make_timestamp(g) AS window_end, antecedent, consequent, any_value(confidence) AS confidence,
       CAST(count(b.post_id) AS BIGINT) AS n_applied,
       CAST(coalesce(count_if(list_contains(b.items, consequent)), 0) AS BIGINT) AS n_hit
FROM rules JOIN bounds ON g < hi
LEFT JOIN baskets b ON b.us // 60000000 * 60000000 = g AND list_has_all(b.items, antecedent)
GROUP BY g, antecedent, consequent
"""

TRACKED_ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {_ORIGINAL_BASKETS},
terms AS (SELECT DISTINCT post_id, lower(t) AS term
          FROM (SELECT post_id, unnest(regexp_split_to_array(text, '[^\\p{{L}}\\p{{N}}_]+')) AS t
                FROM baskets) WHERE t <> ''),
grouped AS (SELECT DISTINCT k.term_set AS g, b.post_id, b.items
            FROM baskets b JOIN terms USING (post_id)
            JOIN (SELECT term_set, lower(term) AS term FROM track_terms) k USING (term)),
{_MINE}
SELECT antecedent, consequent, confidence, support, lift, g AS term_set FROM rules
"""

COOCCURRING_PAIRS_SQL = f"""
WITH RECURSIVE {_ORIGINAL_BASKETS},
it AS (SELECT post_id, unnest(items) AS item FROM baskets),
single AS (SELECT item, count(*) AS n FROM it GROUP BY item)
SELECT x.item AS a, y.item AS b, CAST(count(*) AS BIGINT) AS n,
       CAST(any_value(sa.n) AS BIGINT) AS n_a, CAST(any_value(sb.n) AS BIGINT) AS n_b
FROM it x JOIN it y ON x.post_id = y.post_id AND x.item < y.item
JOIN single sa ON sa.item = x.item JOIN single sb ON sb.item = y.item
GROUP BY x.item, y.item HAVING count(*) >= 50
"""

STOP_WORD_COVERAGE_SQL = f"""
WITH RECURSIVE {_ORIGINAL_BASKETS},
alltok AS (SELECT t FROM tok WHERE length(t) >= 3),
total AS (SELECT count(*) AS n FROM alltok),
stoplists AS (SELECT DISTINCT list, word FROM stop_terms)
SELECT l.list, CAST(count(DISTINCT l.word) AS BIGINT) AS n_words,
       CAST(count(DISTINCT l.word) FILTER (WHERE length(l.word) >= 3
            AND regexp_full_match(l.word, '\\p{{L}}+')) AS BIGINT) AS n_matchable,
       CAST((SELECT count(*) FROM alltok a JOIN stoplists l2 ON a.t = l2.word WHERE l2.list = l.list)
            AS BIGINT) AS n_removed,
       (SELECT count(*) FROM alltok a JOIN stoplists l2 ON a.t = l2.word WHERE l2.list = l.list)
            / (SELECT n FROM total) AS share
FROM stoplists l GROUP BY l.list
"""
