"""Topics: word distributions that predict held-out posts better than overall word shares."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from feedlens.operators import broadcasts
from feedlens.operators.topics import learn_topics, likeliest_topic
from feedlens.plans import models
from feedlens.sources.tables import read_posts, read_stop_terms


def test_post_topics_predict_held_out_posts(spark, sf_mid):
    rows = models.post_topics(spark, sf_mid).collect()
    weights = defaultdict(dict)
    for r in rows:
        weights[r.topic][r.word] = r.weight
    texts = models.topic_texts(read_posts(spark, sf_mid), read_stop_terms(spark, sf_mid)).collect()
    learnt = Counter(w for t in texts if t.text_id % 7 for w in t.words)
    words = {w for w, n in learnt.items() if n >= 5}
    assert sorted(weights) == list(range(10)) and all(set(w) == words for w in weights.values())
    assert all(min(w.values()) > 0 and sum(w.values()) == pytest.approx(1) for w in weights.values())
    total, plain, many = sum(learnt[w] for w in words), 0.0, 0
    fit = 0.0
    for t in texts:
        known = [w for w in t.words if w in words]
        if t.text_id % 7 == 0 and known:
            many += len(known)
            plain += sum(math.log(learnt[w] / total) for w in known)
            fit += max(sum(math.log(weights[k][w]) for w in known) for k in weights)
    assert (fit - plain) / many >= 0.3


def test_separate_vocabularies_become_topics(spark):
    kinds = ["red green blue pink gray".split(), "dog cat cow hen pig".split()]
    rows = [(k, random.Random(k).sample(kinds[k % 2], 3)) for k in range(300)] + [(900, []), (901, ["cat"])]
    texts = spark.createDataFrame(rows, "text_id long, words array<string>")
    weights = learn_topics(texts, 2)
    found = {r.text_id: r.topic for r in likeliest_topic(texts, weights, 2).collect()}
    assert 900 not in found and len({found[k] for k in range(0, 300, 2)}) == len({found[k] for k in range(1, 300, 2)}) == 1
    assert found[0] != found[1] == found[901]
    assert learn_topics(texts.limit(0), 2).count() == 0


def test_topics_are_found_where_the_texts_are(spark, monkeypatch):
    texts = spark.createDataFrame([(1, ["cat", "dog"]), (2, ["red", None, "new"]), (3, ["new"]), (4, None)], "text_id long, words array<string>")
    weights = spark.createDataFrame([("cat", [0.6, 0.1]), ("dog", [0.2, 0.3]), ("red", [0.2, 0.6])], "word string, weights array<double>")

    def found():
        frame = likeliest_topic(texts, weights, 2)
        plan = frame._jdf.queryExecution().executedPlan().toString()
        return plan, sorted((r.text_id, sorted(r.words), r.topic, round(r.fit, 9)) for r in frame.collect())

    plan, rows = found()
    assert "Exchange" not in plan
    assert rows == [(1, ["cat", "dog"], 0, round(math.log(0.12), 9)), (2, ["red"], 1, round(math.log(0.6), 9))]
    monkeypatch.setattr(broadcasts, "BROADCAST_BYTES", 0)  # weights that no task can hold
    plan, shuffled = found()
    assert "Exchange" in plan and shuffled == rows
