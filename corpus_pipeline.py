"""Prepare a text corpus for training: a chain of stages over a ``documents`` table.

Each stage takes (spark, docs, data_dir) and returns what it keeps. ``run`` writes every
stage's result to the shared checkpoint folder and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.decontamination import drop_contaminated
from feedlens.llm.language import UNKNOWN, learn_trees, predict_language
from feedlens.llm.near_duplicates import drop_near_duplicates
from feedlens.llm.pieces import encode_texts
from feedlens.llm.pii import mask_personal_data
from feedlens.llm.stored import stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang``; drop documents without letters, and those that their most likely language
    encodes in more bits than plain bytes take. Where no document is labelled, there is nothing
    to judge by, and all stay."""
    trees = learn_trees(docs)
    if trees is None:
        return docs
    # the other columns travel in one, so that their names can't clash with those of the prediction
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others")
    found = predict_language(docs.select(others, "text"), trees, "others", "text")
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("bits_per_byte") < 8))
    own = {"text": F.col("text"), "lang": F.col("lang_pred")}
    return kept.select(*(own.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data; every document stays."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The texts as ids of ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", keep_one_copy),
    ("benchmark", remove_benchmarks),
    ("personal data", mask_private),
    ("pieces", encode),
]


#: Documents sent to a Python worker at once. They are long, and each task holds a batch on both sides.
BATCH_ROWS = 1000


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), BATCH_ROWS) if int(before) > 0 else BATCH_ROWS)
    try:
        docs = spark.read.parquet(f"{data_dir}/documents.parquet")
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, data_dir))
        return docs
    finally:
        spark.conf.set(setting, before)
