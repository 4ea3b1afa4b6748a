"""Batch readers for the feed tables, with explicit schemas.

Every reader returns the table exactly as stored; cleaning (dedup of deliveries and
replays, null handling) is the job of ``feedlens.operators``. Readers select no columns:
callers project what they need and Catalyst prunes the Parquet scan to those columns,
nested fields included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens.session import table_path

USER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("verified", T.BooleanType()),
])

RETWEETED_STATUS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
    ])),
])

# One row per delivery of a post by the collector.
POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", USER_SCHEMA),
    T.StructField("retweeted_status", RETWEETED_STATUS_SCHEMA),
    T.StructField("in_reply_to_screen_name", T.StringType()),
])

# Links and quoted post that the service sends along with a post; at most one row per post.
POST_ENTITIES_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("urls", T.ArrayType(T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("expanded_url", T.StringType()),
        T.StructField("display_url", T.StringType()),
    ]))),
    T.StructField("quoted_status", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("screen_name", T.StringType()),
        ])),
    ])),
])

# One row per line received on a text feed.
LINE_FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
])

# One row per line of a text file.
DOC_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STOP_TERMS_SCHEMA = T.StructType([
    T.StructField("list", T.StringType()),
    T.StructField("word", T.StringType()),
])

TRACK_TERMS_SCHEMA = T.StructType([
    T.StructField("term_set", T.StringType()),
    T.StructField("term", T.StringType()),
])

SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "post_entities": POST_ENTITIES_SCHEMA,
    "line_feed": LINE_FEED_SCHEMA,
    "doc_lines": DOC_LINES_SCHEMA,
    "stop_terms": STOP_TERMS_SCHEMA,
    "track_terms": TRACK_TERMS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def read_post_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_entities")


def read_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "line_feed")


def read_doc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_lines")


def read_stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_terms")


def read_track_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_terms")


def read_text_files(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read plain text files line by line into the ``doc_lines`` shape (path, line_no, line),
    or, if not ``numbered``, into (path, line) in a plain scan.

    Lines split at ``\n`` only, so a Windows line end leaves its ``\r`` in the line.
    Large files are split across tasks; a line's number is the count of lines in the
    file's earlier splits (one small aggregate per split) plus its position in its own
    split, so no file is ever read whole into one row or one task.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("mono"),
                   F.col("value").alias("line")))
    if not numbered:
        return raw.select("path", "line")
    blocks = raw.groupBy("path", "block").agg(F.count("*").alias("n"), F.min("mono").alias("m0"))
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)))
    return raw.join(blocks.select("path", "block", "offset", "m0"), ["path", "block"]) \
        .select("path", (F.col("offset") + F.col("mono") - F.col("m0") + 1).cast("long")
                .alias("line_no"), "line")
