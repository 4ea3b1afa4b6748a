"""Topics of short texts: each text belongs to one topic, each topic is a distribution of words.

Texts start in random topics. A pass learns every topic's word weights from its texts, then moves
each text to the topic that makes its words most likely, until hardly any text moves. Posts are a
handful of words long, so one topic a post says more than a mixture. Weights lean on the words'
overall shares, so no word is impossible in a topic.

A pass reads the texts where they are and shuffles only the counts of words, as long as the weights
are small enough to be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.broadcasts import is_small
from feedlens.session import written

#: Texts that a topic is given from the overall shares, as a share of the vocabulary's size.
LEAN = 0.2
#: Learning ends when a smaller share of the texts moves.
MOVING = 0.01


def word_weights(texts: DataFrame, topics: int, lean: float = LEAN) -> DataFrame:
    """(word, weights): every word's weight in each topic. A topic's weights sum to 1.

    ``texts`` has the array ``words`` and the ``topic`` of each text.
    """
    per_topic = [F.count_if(F.col("topic") == k).alias(f"n{k}") for k in range(topics)]
    counts = written(texts.select("topic", F.explode("words").alias("word")).groupBy("word").agg(*per_topic))
    size, *totals = counts.agg(F.count("*"), *(F.sum(f"n{k}") for k in range(topics))).first()
    share = reduce(lambda a, b: a + b, (F.col(f"n{k}") for k in range(topics))) / F.lit(float(sum(x or 0 for x in totals)))
    given = lean * size
    return counts.select("word", F.array(*((F.col(f"n{k}") + given * share) / F.lit(given + n) for k, n in enumerate(x or 0 for x in totals))).alias("weights"))


def _fitted_in_place(texts: DataFrame, weights: DataFrame, topics: int) -> DataFrame:
    """``_fitted`` for weights that every task can hold."""
    rows = weights.select("word", "weights").collect()
    logs = np.log(np.array([r.weights for r in rows], dtype=float).reshape(-1, topics))
    held = texts.sparkSession.sparkContext.broadcast((np.array([r.word for r in rows], dtype=object), logs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, logs = held.value
        place = pd.Index(words, dtype=object)
        for batch in batches:
            lists = batch.column(1)
            each = lists.flatten()
            at = place.get_indexer(pd.Index(each.to_numpy(zero_copy_only=False), dtype=object))
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())[at >= 0]
            many = np.bincount(text, minlength=len(lists))
            fits = np.stack([np.bincount(text, column[at[at >= 0]], len(lists)) for column in logs.T], 1)
            best = topics - 1 - fits[:, ::-1].argmax(1)  # the last one of equal topics
            known = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(many))), pa.int32()), each.filter(pa.array(at >= 0)))
            found = [batch.column(0), known, batch.column(2), pa.array(best, pa.int32()), pa.array(fits.max(1))]
            yield pa.RecordBatch.from_arrays(found, ["text_id", "words", "before", "topic", "fit"]).filter(pa.array(many > 0))

    kind = texts.schema["text_id"].dataType.simpleString()
    return texts.select("text_id", "words", "before").mapInArrow(run, f"text_id {kind}, words array<string>, before int, topic int, fit double")


def _fitted(texts: DataFrame, weights: DataFrame, topics: int) -> DataFrame:
    """(text_id, words, before, topic, fit): ``likeliest_topic`` of texts that come with the topic ``before``."""
    if is_small(weights):
        return _fitted_in_place(texts, weights, topics)
    each = texts.select("text_id", "before", F.explode("words").alias("word")).join(weights, "word")
    fits = each.groupBy("text_id", "before").agg(F.collect_list("word").alias("words"), *(F.sum(F.ln(F.col("weights")[k])).alias(f"f{k}") for k in range(topics)))
    best = F.array_max(F.array(*(F.struct(F.col(f"f{k}").alias("fit"), F.lit(k).alias("topic")) for k in range(topics))))
    return fits.select("text_id", "words", "before", best["topic"].alias("topic"), best["fit"].alias("fit"))


def likeliest_topic(texts: DataFrame, weights: DataFrame, topics: int) -> DataFrame:
    """(text_id, words, topic, fit): each text's best topic, and how likely it makes the words, as a
    logarithm. Words without weights are left out, and with them texts that have no other."""
    return _fitted(texts.withColumn("before", F.lit(None).cast("int")), weights, topics).drop("before")


def learn_topics(texts: DataFrame, topics: int = 10, moving: float = MOVING) -> DataFrame:
    """(word, weights) of the topics learnt from ``texts`` (text_id, words), words without repeats."""
    placed = written(texts.select("text_id", "words", F.pmod(F.xxhash64("text_id"), F.lit(topics)).cast("int").alias("topic")))
    while True:
        weights = written(word_weights(placed, topics))
        now = written(_fitted(placed.withColumnRenamed("topic", "before"), weights, topics).drop("fit"))
        share = now.agg(F.avg((F.col("topic") != F.col("before")).cast("int"))).first()[0]
        placed = now.select("text_id", "words", "topic")
        if share is None or share < moving:
            return word_weights(placed, topics)
