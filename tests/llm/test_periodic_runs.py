"""Lyndon words and periodic runs against their definitions."""

from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm import periodic_runs as runs

few = st.integers(0, 2)


@settings(max_examples=300, deadline=None)
@given(st.lists(few, max_size=25))
def test_lyndon_lengths(symbols):
    def longest(i):
        return next((j - i for j in range(i + 1, len(symbols)) if symbols[j:] < symbols[i:]), len(symbols) - i)

    assert runs.lyndon_lengths(symbols) == [longest(i) for i in range(len(symbols))]


def by_hand(words):
    """Every maximal stretch with its smallest period."""
    found = []
    for q in range(1, len(words) // runs.LEAST_PERIODS + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i : j + q]
            smaller = any(part[p:] == part[: len(part) - p] for p in range(1, q))
            if len(part) >= max(runs.LEAST_LENGTH, runs.LEAST_PERIODS * q) and not smaller:
                found.append((i, len(part), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(few, min_size=1, max_size=12), st.integers(1, 12), st.integers(0, 5)), max_size=8))
def test_runs(parts):
    words = [b"%d" % x for root, times, cut in parts for x in (root * times)[: len(root) * times - cut]]
    assert runs.periodic_runs(words) == by_hand(words)


def test_find_runs(spark):
    poem = " ".join(f"w{k}" for k in range(9))
    texts = [None, "", " \n", "one two", f"start {poem}\n{poem}  {poem} {poem} w0 end", "no " * 30, "x" * 50_000, "lá lá " * 4000]
    docs = spark.createDataFrame([(k, t, "r") for k, t in [*enumerate(texts), (4, texts[4])]], "doc_id long, text string, runs string")
    rows = runs.find_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    found = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert found[0] == found[1] == found[2] == (0, [], "") and found[3] == (2, [], "one two")
    assert found[4] == (39, [(1, 37, 9)], f"start {poem} end")
    assert found[5] == (30, [(0, 30, 1)], "no") and found[7] == (8000, [(0, 8000, 1)], "lá")
    figures = {r.doc_id: r for r in runs.summarise_runs(runs.find_runs(docs)).collect()}
    assert (figures[4].n_runs, figures[4].start, figures[4].length, figures[4].period, figures[4].exponent_milli) == (1, 1, 37, 9, 4111)
    assert figures[0].n_runs == 0 and figures[0].start is None
    assert runs.find_runs(docs.limit(0)).count() == 0
