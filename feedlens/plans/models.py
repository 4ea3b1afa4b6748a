"""Models learnt from the post feed: a language tagger, a repost predictor and topics.

The two supervised models are Spark ML pipelines. Both use the same distributed text featurization: letter-run tokens
(``RegexTokenizer``), hashed term frequencies (``HashingTF``, no vocabulary to collect on
the driver) and IDF weights, followed by logistic regression. Training and scoring are
Spark jobs; nothing but model coefficients ever reaches the driver.

Held-out rows are the posts with ``post_id % 7 == 0``; the model is trained on the rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import letter_tokens, long_tokens, without_words
from feedlens.functions.time import duration_us
from feedlens.operators.broadcasts import broadcast_if_small
from feedlens.operators.posts import AUTHOR, unique_posts
from feedlens.operators.topics import learn_topics
from feedlens.plans.rules import load_stop_words
from feedlens.session import written
from feedlens.sources.tables import read_posts, read_stop_terms

HELD_OUT_MOD = 7


def _held_out() -> F.Column:
    return F.pmod(F.col("post_id"), F.lit(HELD_OUT_MOD)) == F.lit(0)


TEXT_FEATURES = 1 << 15


def _text_features(text_col: str = "text") -> list:
    """Lowercase letter-run tokens, hashed into ``TEXT_FEATURES`` buckets, IDF-weighted.

    The hashed space is fixed, so the model and the per-iteration gradient that the
    optimizer aggregates stay the same size however much text is trained on."""
    tok = RegexTokenizer(inputCol=text_col, outputCol="tokens", pattern=r"\P{L}+",
                         toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TEXT_FEATURES)
    idf = IDF(inputCol="tf", outputCol="idf", minDocFreq=2)
    return [tok, tf, idf]


def lang_examples(posts: DataFrame) -> DataFrame:
    """Original posts tagged 'es' or 'en' with text: (post_id, text, lang, label)."""
    d = unique_posts(posts, text="text", lang="lang",
                     is_repost=F.col("retweeted_status").isNotNull())
    d = d.where(~F.col("is_repost") & F.col("text").isNotNull() & F.col("lang").isin("es", "en"))
    return d.select("post_id", "text", "lang",
                    F.when(F.col("lang") == "en", 1.0).otherwise(0.0).alias("label"))


def lang_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Spanish/English classifier on post text and label the held-out posts."""
    examples = lang_examples(read_posts(spark, data_dir)).checkpoint(eager=True)
    train = examples.where(~_held_out())
    test = examples.where(_held_out())
    if train.isEmpty():
        return spark.createDataFrame([], "post_id bigint, lang string, predicted string, "
                                         "p_en double")
    stages = _text_features() + [
        LogisticRegression(featuresCol="idf", labelCol="label", maxIter=30, regParam=1e-3)]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test).withColumn("p_en", vector_to_array("probability")[1])
    return scored.select(
        "post_id", "lang",
        F.when(F.col("p_en") >= 0.5, F.lit("en")).otherwise(F.lit("es")).alias("predicted"),
        F.col("p_en").cast("double").alias("p_en"))


def repost_examples(posts: DataFrame, within: str = "1 hour") -> DataFrame:
    """Original posts with a label: reposted at least once within ``within`` of creation.

    Reposts are linked to their original by ``retweeted_status.id``; they are reduced to
    one row per (original, slot of length ``within``) before the join, so a viral original
    never brings all its reposts to one task. A slot's [first, last] repost range meets
    [created, created + within) exactly when one of its reposts lies inside: a slot spans
    less than ``within``, so its range cannot jump over the interval.
    """
    d = unique_posts(posts, ts="created_at", text="text", author=AUTHOR,
                     followers="user.followers_count", verified="user.verified",
                     original_post_id="retweeted_status.id",
                     is_repost=F.col("retweeted_status").isNotNull())
    d = d.where(F.col("ts").isNotNull())
    originals = d.where(~F.col("is_repost") & F.col("author").isNotNull())
    window_us = duration_us(within)
    # reposts per (original, slot of length ``within``) with their first and last time:
    # enough to decide whether any repost falls in [created, created + within)
    reposts = d.where("is_repost").select(
        F.col("original_post_id").alias("post_id"), F.unix_micros("ts").alias("r_us"))
    per_min = reposts.groupBy("post_id", (F.col("r_us") - F.pmod("r_us", F.lit(window_us)))
                              .alias("slot")).agg(F.min("r_us").alias("r_min"),
                                                  F.max("r_us").alias("r_max"))
    starts = originals.select("post_id", F.unix_micros("ts").alias("c_us"))
    hits = per_min.join(starts, "post_id") \
        .where((F.col("r_max") >= F.col("c_us"))
               & (F.col("r_min") < F.col("c_us") + F.lit(window_us))) \
        .select("post_id").distinct()
    labelled = originals.join(hits.withColumn("hit", F.lit(1.0)), "post_id", "left")
    return labelled.select(
        "post_id", F.coalesce("text", F.lit("")).alias("text"), "author",
        F.log1p(F.coalesce("followers", F.lit(0)).cast("double")).alias("log_followers"),
        F.coalesce("verified", F.lit(False)).cast("double").alias("verified"),
        F.coalesce("hit", F.lit(0.0)).alias("label"))


def repost_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from an original post's text and author whether it is reposted within an
    hour; returns the held-out originals with label, prediction and probability."""
    examples = repost_examples(read_posts(spark, data_dir)).checkpoint(eager=True)
    train = examples.where(~_held_out())
    test = examples.where(_held_out())
    if train.isEmpty():
        return spark.createDataFrame([], "post_id bigint, author string, reposted boolean, "
                                         "predicted boolean, p_repost double")
    author_tok = SQLTransformer(statement="SELECT *, array(author) AS author_tokens FROM __THIS__")
    author_tf = HashingTF(inputCol="author_tokens", outputCol="author_tf", numFeatures=1 << 12)
    stages = [author_tok, author_tf] + _text_features() + [
        VectorAssembler(inputCols=["idf", "author_tf", "log_followers", "verified"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=1e-2)]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test).withColumn("p_repost", vector_to_array("probability")[1])
    return scored.select("post_id", "author", F.col("label").cast("boolean").alias("reposted"),
                         (F.col("p_repost") >= 0.5).alias("predicted"),
                         F.col("p_repost").cast("double"))


def topic_texts(posts: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """(text_id, words): the different words of each original post, at least three letters long."""
    words = F.array_distinct(without_words(long_tokens(letter_tokens("text")), load_stop_words(stop_terms)))
    d = unique_posts(posts, words=words, is_repost=F.col("retweeted_status").isNotNull())
    return d.where(~F.col("is_repost") & F.col("words").isNotNull()).select(F.col("post_id").alias("text_id"), "words")


def post_topics(spark: SparkSession, data_dir: str, topics: int = 10, min_posts: int = 5) -> DataFrame:
    """Topics of the original posts, each described by the weights of its words.

    Held-out posts aren't learnt from, nor are words found in fewer than ``min_posts`` others.
    """
    texts = topic_texts(read_posts(spark, data_dir), read_stop_terms(spark, data_dir))
    texts = written(texts.where(F.pmod("text_id", F.lit(HELD_OUT_MOD)) != 0))
    each = texts.select("text_id", F.explode("words").alias("word"))
    common = each.groupBy("word").count().where(F.col("count") >= min_posts).select("word")
    known = each.join(broadcast_if_small(written(common)), "word").groupBy("text_id").agg(F.collect_list("word").alias("words"))
    weights = learn_topics(known, topics)
    return weights.select(F.posexplode("weights").alias("topic", "weight"), "word").select("topic", "word", "weight")
