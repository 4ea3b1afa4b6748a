"""Shards on the given tables and on small odd ones."""

import random

from feedlens.llm import sharding


def check(rows, texts, shards):
    """Every row once, slots without gaps, sizes as defined and nearly equal."""
    assert sorted(r.doc_id for r in rows) == sorted(k for k, _ in texts)
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
    assert set(by_shard) <= set(range(shards))
    for members in by_shard.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    assert sum(r.size for r in rows) == sum(len((t or "").encode()) + 16 for _, t in texts)
    totals = [sum(r.size for r in by_shard.get(k, [])) for k in range(shards)]
    return max(totals) - min(totals), by_shard


def test_shards_of_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").collect()
    rows = sharding.document_shards(spark, sf_mid).collect()
    spread, by_shard = check(rows, [(d.doc_id, d.text) for d in docs], 40)
    assert len(by_shard) == 40 and spread <= 0.05 * sum(r.size for r in rows) / 40  # 25 documents each
    # shards are boxes: each holds far fewer of the languages and sources than chance would give
    lang = {d.doc_id: (d.lang, d.source) for d in docs}
    kinds = sum(len({lang[r.doc_id] for r in members}) for members in by_shard.values())
    random.Random(1).shuffle(rows)
    assert kinds < 0.8 * sum(len({lang[r.doc_id] for r in rows[k::40]}) for k in range(40))


def test_odd_rows(spark):
    texts = [(k % 90, None if k % 7 == 0 else "" if k % 7 == 1 else "é" * (k % 40)) for k in range(1000)]
    docs = spark.createDataFrame([(k, t, None if k % 5 else "s", None, "x", 1) for k, t in texts], "doc_id long, text string, source string, lang string, node string, size int")
    spread, _ = check(sharding.shard_documents(docs, 7).collect(), texts, 7)
    assert spread <= 60
    by_bytes = sharding.shard_documents(docs, target_bytes=5000, dimensions=["source"], kept=["lang"])
    assert by_bytes.columns == ["doc_id", "lang", "size", "shard", "slot"]
    few = docs.limit(3)
    assert sorted(r.slot for r in sharding.shard_documents(few, 40).collect()) == [0, 0, 0]
    assert sharding.shard_documents(docs.limit(0), 40).count() == 0


def test_one_value_in_all_rows(spark):
    texts = [(k, "same text") for k in range(5000)]
    docs = spark.createDataFrame([(k, t, "s", "en") for k, t in texts], "doc_id long, text string, source string, lang string")
    spread, _ = check(sharding.shard_documents(docs, 16).collect(), texts, 16)
    assert spread <= 25
