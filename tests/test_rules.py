"""Basket and mining jobs against reference SQL; the miner against brute force."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from feedlens.functions.text import basket_items
from feedlens.operators import mining
from feedlens.operators.mining import association_rules, basket_thresholds, mine_itemsets
from feedlens.plans import rules
from tests.util import assert_same_rows, duck

CASES = [
    ("post_tokens", rules.POST_TOKENS_SQL),
    ("post_baskets", rules.POST_BASKETS_SQL),
    ("window_baskets", rules.WINDOW_BASKETS_SQL),
    ("window_mining_load", rules.WINDOW_MINING_LOAD_SQL),
    ("frequent_itemsets", rules.FREQUENT_ITEMSETS_SQL),
    ("association_rules", rules.ASSOCIATION_RULES_SQL),
    ("windowed_frequent_itemsets", rules.WINDOWED_FREQUENT_ITEMSETS_SQL),
    ("windowed_association_rules", rules.WINDOWED_ASSOCIATION_RULES_SQL),
    ("rule_churn", rules.RULE_CHURN_SQL),
    ("rule_forecasts", rules.RULE_FORECASTS_SQL),
    ("tracked_association_rules", rules.TRACKED_ASSOCIATION_RULES_SQL),
    ("cooccurring_pairs", rules.COOCCURRING_PAIRS_SQL),
    ("stop_word_coverage", rules.STOP_WORD_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(rules, name)(spark, sf_mid), duck(sf_mid, sql))


def test_basket_golden(spark):
    stop = ["el", "the", "del", "noticias", "rt", "https", "más", "co"]
    df = spark.createDataFrame([
        ("ana", "RT @Ana: ¡Más DATOS, más Spark! #BigData2016 https://t.co/AbcDe9xyz spark"),
        ("Ana", "ana spark"), ("eva", "el the 42"), ("bob_1", "Noticias del NIÑO"), ("zoe", None)],
        "author string, text string")
    got = [r[0] for r in df.select(basket_items("author", "text", stop)).collect()]
    assert got == [["ana", "datos", "spark", "bigdata", "abcde", "xyz"], ["Ana", "ana", "spark"],
                   ["eva"], ["bob_1", "niño"], ["zoe"]]


def _brute(baskets, support):
    mc = math.ceil(support * len(baskets))
    items = sorted({i for b in baskets for i in b})
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            f = sum(1 for b in baskets if set(combo) <= set(b))
            if f >= mc:
                out[combo] = f
                found = True
        if not found:
            break
    return out


@pytest.mark.parametrize("listed", [mining.LISTED_ITEMS, 0])
def test_miner_matches_brute_force_per_group(spark, monkeypatch, listed):
    monkeypatch.setattr(mining, "LISTED_ITEMS", listed)
    rnd = random.Random(7)
    rows, expect = [], {}
    for g, (n, support) in enumerate([(4, 0.5), (12, 0.2), (30, 0.1), (1, 0.05)]):
        bs = [sorted(rnd.sample("abcdefg", rnd.randint(1, 5))) for _ in range(n)]
        rows += [(g, i, b) for i, b in enumerate(bs)]
        expect[g] = (_brute(bs, support), support)
    df = spark.createDataFrame(rows, "g int, basket_id int, items array<string>")
    for g, (want, support) in expect.items():
        got = mine_itemsets(df.where(f"g = {g}"), ["g"], support).collect()
        assert {tuple(r["items"]): r["freq"] for r in got} == want


def test_rules_golden(spark):
    df = spark.createDataFrame(
        [(0, 0, ["ana", "spark", "datos"]), (0, 1, ["Bob", "spark", "datos", "nube"]),
         (0, 2, ["ana", "spark"]), (0, 3, ["eva"])], "g int, basket_id int, items array<string>")
    thr = basket_thresholds(df, ["g"], 0.5)
    items = mine_itemsets(df, ["g"], thresholds=thr)
    got = {(tuple(r["items"]), r["freq"]) for r in items.collect()}
    assert got == {(("spark",), 3), (("ana",), 2), (("datos",), 2), (("ana", "spark"), 2),
                   (("datos", "spark"), 2)}
    r = association_rules(items, thr, ["g"], 0.5).collect()
    assert sorted((tuple(x.antecedent), x.consequent, round(x.confidence, 4)) for x in r) == [
        (("ana",), "spark", 1.0), (("datos",), "spark", 1.0),
        (("spark",), "ana", 0.6667), (("spark",), "datos", 0.6667)]
    low = mine_itemsets(df, ["g"], 0.05)
    assert low.count() == 20
    assert association_rules(low, basket_thresholds(df, ["g"], 0.05), ["g"], 0.5).count() == 33


def test_rules_apply_to_whole_antecedents(spark):
    mined = spark.createDataFrame([(1, ["a", "b"], "c", 0.5), (1, ["a"], "c", 0.7), (1, ["z"], "a", 1.0), (2, ["a"], "b", 0.6)],
                                  "e long, antecedent array<string>, consequent string, confidence double")
    tested = spark.createDataFrame([(1, ["b", "a", "c"]), (1, ["a", "b", "x"]), (1, ["a", "c"]), (1, ["b"]), (3, ["a", "b"])], "e long, items array<string>")
    found = {(r.e, *r.antecedent, r.consequent): (r.n_applied, r.n_hit) for r in rules._applications(mined, tested).collect()}
    assert found == {(1, "a", "b", "c"): (2, 1), (1, "a", "c"): (3, 2), (1, "z", "a"): (0, 0), (2, "a", "b"): (0, 0)}
