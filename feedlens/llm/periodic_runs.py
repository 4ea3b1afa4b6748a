"""Find stretches of a text that repeat with a period, and collapse them to their first period.

A run is a stretch of words with smallest period q, at least ``LEAST_LENGTH`` words and
``LEAST_PERIODS`` periods long, that can't be extended without breaking the period. Every run
holds a Lyndon word of length q that is the longest one starting where it starts, under one of
two opposite orders of the words. The first phase of Baier's suffix sorter groups suffixes by
exactly that word, so it gives the longest Lyndon words of all positions; each is then extended
to both sides as far as the words q apart agree.

Words are runs of anything but ASCII white space and compared as they are. Null texts and texts
without a word have no runs and collapse to an empty text. Repeated rows give equal results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 24
LEAST_PERIODS = 3

#: Characters of text handled at once; a longer text is handled alone.
SLICE_CHARS = 1 << 20

Run = tuple[int, int, int]


def lyndon_lengths(symbols: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position; an end sorts first.

    Suffixes are kept in groups of one common beginning each, ordered by it. From the last group
    to the first, each suffix of a group finds the nearest suffix before it that is in an earlier
    group. That one's beginning grows by the group's, once for each suffix that found it.
    """
    size = len(symbols)
    order = sorted(range(size), key=symbols.__getitem__)
    place = [0] * size  # where a suffix stands in the order
    group = [0] * size  # where its group starts there
    ends, length = {}, {}
    start = 0
    for k, i in enumerate(order):
        if symbols[i] != symbols[order[start]]:
            start = k
        place[i], group[i], ends[start], length[start] = k, start, k + 1, 1
    earlier = [-1] * size
    result = [1] * size
    high = size
    while high:
        start = group[order[high - 1]]
        long = length[start]
        found: dict[int, int] = defaultdict(int)
        for i in sorted(order[start:high]):
            result[i] = long
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = earlier[j]
            earlier[i] = j
            k = i - 1
            while k > j:  # later searches skip what this one has passed
                earlier[k], k = j, earlier[k]
            if j >= 0:
                found[j] += 1
        by_times = defaultdict(list)
        for j, times in found.items():
            by_times[times].append(j)
        for times in sorted(by_times, reverse=True):
            old_ends = {}
            for j in by_times[times]:  # to the end of their group, which becomes a group of its own
                old = group[j]
                old_ends.setdefault(old, ends[old])
                ends[old] = last = ends[old] - 1
                other = order[last]
                order[place[j]], place[other] = other, place[j]
                order[last], place[j] = j, last
            for old, end in old_ends.items():
                new = ends[old]
                ends[new], length[new] = end, length[old] + times * long
                for k in range(new, end):
                    group[order[k]] = new
        high = start
    return result


def _agreeing(words: np.ndarray, left: int, right: int) -> int:
    """How many words from ``left`` on equal those from ``right`` on."""
    total, step = 0, 16
    while True:
        a, b = words[left + total : left + total + step], words[right + total : right + total + step]
        unlike = np.flatnonzero(a[: len(b)] != b)
        if len(unlike):
            return total + int(unlike[0])
        total += len(b)
        if len(b) < step:
            return total
        step *= 2


def _repeated_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches covered by short windows that occur twice or more; every run lies within one.

    Whatever its period, no window of a third of the least length fits into a run without fitting
    there one period earlier or later as well.
    """
    width = LEAST_LENGTH // LEAST_PERIODS
    many = len(words) - width + 1
    hashes = np.zeros(many, np.uint64)
    for k in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[k : k + many].view(np.uint64)
    hashes ^= hashes >> np.uint64(29)
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    at = np.flatnonzero(np.isin(hashes, twice))
    cut = np.flatnonzero(np.diff(at) > width)
    starts, ends = at[np.append(0, cut + 1)], at[np.append(cut, len(at) - 1)] + width
    return [(int(a), int(b)) for a, b in zip(starts, ends, strict=True) if b - a >= LEAST_LENGTH]


def periodic_runs(words: Sequence[bytes]) -> list[Run]:
    """(start, length, period) of all runs of the words, by start and period."""
    if len(words) < LEAST_LENGTH:
        return []
    found: set[Run] = set()
    stretches = _repeated_stretches(np.fromiter(map(hash, words), np.int64, len(words)))
    for begin, end in stretches:
        numbers: dict[bytes, int] = {}
        part = np.array([numbers.setdefault(w, len(numbers)) for w in words[begin:end]])
        back = part[::-1]
        for symbols in (part, len(numbers) - part):
            period = np.array(lyndon_lengths(symbols.tolist()))
            at = np.arange(len(part))
            fits = at + 2 * period <= len(part)
            at = at[fits][part[at[fits]] == part[at[fits] + period[fits]]]
            reached: dict[int, int] = {}  # by period, where its last run ends
            for i, q in zip(at.tolist(), period[at].tolist(), strict=True):
                if i + 2 * q <= reached.get(q, 0):
                    continue
                after = _agreeing(part, i, i + q)
                if after < q:
                    continue
                before = _agreeing(back, len(part) - i - q, len(part) - i)
                reached[q] = i + q + after
                if before + q + after >= max(LEAST_LENGTH, LEAST_PERIODS * q):
                    found.add((begin + i - before, before + q + after, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: Sequence[bytes], runs: Sequence[Run]) -> bytes:
    """The words that follow no run's first period, joined by spaces."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[k] for k in np.flatnonzero(kept)])


def find_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``documents`` (doc_id, text).

    ``runs`` are structs of start, length and period in words, by start, then period.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            row = 0
            while row < len(texts):
                counts, runs, short, room, first = [], [], [], SLICE_CHARS, row
                while row < len(texts) and room > 0:
                    text = texts[row].as_py() or b""
                    words = text.split()
                    found = periodic_runs(words)
                    counts.append(len(words))
                    runs.append([dict(zip(("start", "length", "period"), x, strict=True)) for x in found])
                    short.append(collapsed(words, found).decode())
                    room -= len(text)
                    row += 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, row - first), pa.array(counts, pa.int64()), pa.array(runs, kind), pa.array(short, pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row of figures per text: the number of runs, the run with most periods (nulls without
    one), and digests of all runs and of the collapsed text."""
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("near"), (-r["period"]).alias("short"), r.alias("run")))
    best = F.array_max(ranked)["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
