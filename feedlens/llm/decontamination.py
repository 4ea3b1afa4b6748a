"""Find documents that contain passages of a benchmark, also reworded ones.

Passages are compared in a latent semantic space. Words are weighted by inverse document
frequency over all passages of the corpus; a randomised singular value decomposition of all these
weighted passages, computed across the cluster, gives the space. Long items are cut into passages,
and each space holds no more of them than it has dimensions, so none fades beside the others.
Windows of each document whose cosine with such a passage is high are candidates. A candidate counts if the longest common
subsequence of words covers most of the item, or half of it together with the item's answer,
taken to be its last words.

Passages that share ``RUN`` words in a row with an item, or all words of a shorter one, are
candidates too, however common these words are. Such runs don't count towards word frequencies,
so an item stays searchable however often the corpus repeats it.

The benchmark is a stated, small set of queries and is held in memory on each worker; every
document is searched in full. Null and empty texts match nothing. Reworded copies that keep no
run are found if they hold ``LEAST_TERMS`` words that are rare enough to tell passages apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.texts import hashed_words

#: Words of a passage, and the distance between the windows searched.
PASSAGE = 32
STRIDE = 8

#: Words are counted in so many buckets.
BUCKETS = 1 << 18
#: Words in more than one of so many passages say nothing about a passage.
COMMON = 50
LEAST_TERMS = 3

#: So many words in a row make a passage a candidate, whatever they are.
RUN = 5

#: Passages of items in one latent space, and its dimensions.
SPACE_PASSAGES = 256
RANK = 320

MIN_COSINE = 0.4
COPIED = 0.7
REWORDED = 0.5
ANSWER_WORDS = 5


def _run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on that has as many."""
    many = max(len(hashes) - size + 1, 0)
    total = np.zeros(many, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + many]
    return total


class ItemRuns:
    """The runs of words that occur in the items."""

    def __init__(self, items: list[np.ndarray]):
        self.tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for size in sorted({min(len(x), RUN) for x in items} - {0}):
            own = {k: _run_hashes(x, size) for k, x in enumerate(items) if min(len(x), RUN) == size}
            runs, item = np.concatenate(list(own.values())), np.repeat(list(own), [len(x) for x in own.values()])
            order = np.argsort(runs, kind="stable")
            possible = np.zeros(1 << 20, bool)
            possible[runs >> np.uint64(44)] = True
            self.tables[size] = runs[order], item[order], possible

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Per length of runs: the length, and the text, place and item of each run found."""
        for size, (runs, item, possible) in self.tables.items():
            here = _run_hashes(hashes, size)
            at = np.flatnonzero(possible[here >> np.uint64(44)])
            text = np.searchsorted(bounds, at, side="right") - 1
            whole = at + size <= bounds[text + 1]
            at, text = at[whole], text[whole]
            low, high = np.searchsorted(runs, here[at]), np.searchsorted(runs, here[at], side="right")
            many = high - low
            which = np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)
            yield size, np.repeat(text, many), np.repeat(at, many), item[which]


def passage_frequencies(documents: DataFrame, copied: ItemRuns) -> tuple[np.ndarray, int]:
    """How often each bucket of words occurs outside of copied runs, and how many passages there are.

    Few words occur twice in a passage, so the counts serve as those of passages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, passages = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for _, hashes, bounds in hashed_words(batch.column(0)):
                if len(hashes):
                    own = np.ones(len(hashes), bool)
                    for size, _, at, _ in copied.find(hashes, bounds):
                        # a short item has no run that tells a copy from common words
                        for k in range(size if size == RUN else 0):
                            own[at + k] = False
                    total += np.bincount((hashes[own] % BUCKETS).astype(np.int64), minlength=BUCKETS)
                    passages += int(np.sum(-(-np.diff(bounds) // PASSAGE)))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], passages))], ["term", "n"])

    rows = documents.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    term, n = rows["term"].to_numpy(), rows["n"].to_numpy()
    total[term[term >= 0]] = n[term >= 0]
    return total, int(n[term < 0].sum())


@dataclass
class LatentSpace:
    """Some passages of items, and how near each word brings a window to them."""

    owner: np.ndarray  # passage -> item
    place: np.ndarray  # bucket -> row of nearness; -1 if no passage has it
    nearness: np.ndarray  # [term, passage]: the weighted word times the passage, scaled to length 1


@dataclass
class LatentIndex:
    """The benchmark with all that a search needs."""

    items: list[np.ndarray]  # word hashes of each item
    runs: ItemRuns
    weight: np.ndarray  # per bucket
    spaces: list[LatentSpace]

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, float]]:
        """(text, item, covered share) of each match among the texts."""
        best: dict[tuple[int, int], float] = {}

        def compare(k: int, item: int, start: int, end: int) -> None:
            if best.get((k, item), 0.0) < 1.0:
                reach = len(self.items[item])
                around = hashes[max(bounds[k], start - reach) : min(bounds[k + 1], end + reach)]
                if share := covered(self.items[item], around):
                    best[k, item] = max(share, best.get((k, item), 0.0))

        for _, text, at, item in self.runs.find(hashes, bounds):
            for k, part, i in np.unique(np.stack((text, at // PASSAGE, item), 1), axis=0).tolist():
                compare(k, i, part * PASSAGE, (part + 1) * PASSAGE)
        for space in self.spaces:
            self.search_space(space, hashes, bounds, compare)
        return [(int(k), int(item), share) for (k, item), share in best.items()]

    def search_space(
        self, space: LatentSpace, hashes: np.ndarray, bounds: np.ndarray, compare: Callable[[int, int, int, int], None]
    ) -> None:
        """Call ``compare`` with (text, item, start, end) of each window near an item."""
        terms = (hashes % BUCKETS).astype(np.int64)
        known = np.flatnonzero((space.place[terms] >= 0) & (self.weight[terms] > 0))
        if not len(known):
            return
        # windows overlap, so words are first added up in steps of a stride
        size = np.diff(bounds)
        steps = np.concatenate(([0], np.cumsum(-(-size // STRIDE))))
        windows = np.where(size > 0, np.maximum(np.diff(steps) - PASSAGE // STRIDE + 1, 1), 0)
        text = np.repeat(np.arange(len(size)), windows)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        start, first = bounds[text] + STRIDE * nth, steps[text] + nth
        end, last = np.minimum(start + PASSAGE, bounds[text + 1]), np.minimum(first + PASSAGE // STRIDE, steps[text + 1])
        low, high = np.searchsorted(known, start), np.searchsorted(known, end)
        squares = np.concatenate(([0.0], np.cumsum(self.weight[terms] ** 2, dtype=np.float64)))
        mine = np.concatenate(([0.0], np.cumsum(self.weight[terms[known]] ** 2, dtype=np.float64)))
        # no cosine can exceed the share of a window's length that items know at all
        enough = mine[high] - mine[low] >= (MIN_COSINE**2 - 1e-6) * (squares[end] - squares[start])
        rich = np.flatnonzero((high - low >= LEAST_TERMS) & enough)
        length = np.sqrt(squares[end] - squares[start])
        holder = np.searchsorted(bounds, known, side="right") - 1
        step = steps[holder] + (known - bounds[holder]) // STRIDE
        used = np.zeros(steps[-1] + 1, np.int64)
        np.add.at(used, first[rich], 1)
        np.add.at(used, last[rich], -1)
        used = np.cumsum(used) > 0
        for block in range(0, len(rich), 1024):
            part = rich[block : block + 1024]
            words = np.arange(low[part[0]], high[part[-1]])
            words = words[used[step[words]]]
            edges = np.flatnonzero(np.diff(step[words], prepend=-1))
            sums = np.add.reduceat(space.nearness[space.place[terms[known[words]]]], edges, axis=0)
            sums = np.concatenate((sums, np.zeros((1, sums.shape[1]), np.float32)))
            row = np.full(steps[-1] + PASSAGE // STRIDE, len(edges))
            row[step[words[edges]]] = np.arange(len(edges))
            near = np.zeros((len(part), sums.shape[1]), np.float32)
            for k in range(PASSAGE // STRIDE):
                near += sums[np.where(first[part] + k < last[part], row[first[part] + k], len(edges))]
            for w, passage in zip(*np.nonzero(near >= MIN_COSINE * length[part, None]), strict=True):
                compare(int(text[part[w]]), int(space.owner[passage]), start[part[w]], end[part[w]])


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, all of ``a`` at once as bits of a number."""
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    open_bits = full
    for word in b:
        hit = open_bits & places.get(word, 0)
        open_bits = ((open_bits + hit) | (open_bits - hit)) & full
    return len(a) - open_bits.bit_count()


def covered(item: np.ndarray, words: np.ndarray) -> float:
    """The share of the item found in order in ``words``, or 0 if that is no match."""
    share = common_subsequence(item.tolist(), words.tolist()) / len(item)
    answered = np.isin(item[-ANSWER_WORDS:], words).mean() >= 0.6
    return share if share >= COPIED or (share >= REWORDED and answered) else 0.0


def _weighted_rows(hashes: np.ndarray, bounds: np.ndarray, weight: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(passage, row of basis, weight) of known words, each passage scaled to length 1."""
    terms = (hashes % BUCKETS).astype(np.int64)
    offset = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    passage = np.cumsum(offset % PASSAGE == 0) - 1
    length = np.sqrt(np.bincount(passage, weight[terms] ** 2)) if len(terms) else np.ones(1)
    known = (place[terms] >= 0) & (weight[terms] > 0)
    return passage[known], place[terms[known]], weight[terms[known]] / length[passage[known]]


def _add_spread(out: np.ndarray, passage: np.ndarray, term: np.ndarray, value: np.ndarray, probe: np.ndarray) -> None:
    """Add A'A times ``probe`` to ``out`` for the sparse matrix A of passages."""
    if not len(passage):
        return
    edges = np.searchsorted(passage, np.arange(0, passage[-1] + PASSAGE + 1, PASSAGE))
    for start, end in zip(edges[:-1], edges[1:], strict=True):  # few passages have few words, so these parts are dense
        if start < end:
            words, column = np.unique(term[start:end], return_inverse=True)
            part = np.zeros((PASSAGE, len(words)), np.float32)
            np.add.at(part, (passage[start:end] % PASSAGE, column), value[start:end])
            out[words] += part.T @ (part @ probe[words])


def corpus_spread(documents: DataFrame, weight: np.ndarray, place: np.ndarray, probe: np.ndarray) -> np.ndarray:
    """A'A times ``probe``, where A has a row for each passage of the documents."""
    held = documents.sparkSession.sparkContext.broadcast((weight, place, probe))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, place, probe = held.value
        out = np.zeros_like(probe)
        for batch in batches:
            for _, hashes, bounds in hashed_words(batch.column(0)):
                _add_spread(out, *_weighted_rows(hashes, bounds, weight, place), probe)
        some = np.flatnonzero(out.any(1))
        parts = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * out.shape[1]), pa.array(out[some].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(some), parts], ["term", "part"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"term": group.term[:1], "part": [np.sum(np.stack(group.part), 0)]})

    parts = documents.select("text").mapInArrow(run, "term long, part array<float>")
    parts = parts.groupBy("term").applyInPandas(add, "term long, part array<float>").toArrow()
    out = np.zeros(probe.shape)
    if len(parts):
        out[parts["term"].to_numpy()] = parts["part"].combine_chunks().flatten().to_numpy().reshape(len(parts), -1)
    return out


def fit_space(documents: DataFrame, total: int, weight: np.ndarray, owner: np.ndarray, passages: list[np.ndarray]) -> LatentSpace:
    """Fit a space to passages of items (buckets of words) and to all ``total`` passages of the documents.

    Those of the documents together weigh as much as one item, so that the leading dimensions
    tell the items apart.
    """
    passage, words = np.repeat(np.arange(len(passages)), [len(x) for x in passages]), np.concatenate(passages)
    terms = np.unique(words)
    place = np.full(BUCKETS, -1, np.int32)
    place[terms] = np.arange(len(terms))
    length = np.sqrt(np.bincount(passage, weight[words] ** 2, minlength=len(passages)))
    term, value = place[words], weight[words] / np.maximum(length[passage], 1e-9)

    # the items alone find most of the range, so one pass over the documents sharpens it
    probe = np.random.default_rng(5).standard_normal((len(terms), min(RANK, len(terms))))
    found = probe / max(total, 1)
    _add_spread(found, passage, term, value, probe)
    probe = np.linalg.qr(found)[0].astype(np.float32)
    spread = corpus_spread(documents, weight, place, probe) / max(total, 1)
    _add_spread(spread, passage, term, value, probe)
    basis = np.linalg.qr(spread)[0]
    vectors = np.zeros((len(passages), basis.shape[1]))
    np.add.at(vectors, passage, basis[term] * value[:, None])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return LatentSpace(owner, place, (basis @ vectors.T * weight[terms, None]).astype(np.float32))


def build_index(documents: DataFrame, items: list[str]) -> LatentIndex:
    """Weigh the words, and fit spaces to the items and to the passages of all documents."""
    words = [(h, b) for _, h, b in hashed_words(pa.array(items, pa.string()))]
    item_words = [h[b[k] : b[k + 1]] for h, b in words for k in range(len(b) - 1)]
    runs = ItemRuns(item_words)
    frequency, total = passage_frequencies(documents, runs)
    weight = np.maximum(np.log((total + 1) / (frequency + 1)), 0).astype(np.float32)
    weight[frequency * COMMON > total + COMMON] = 0

    # a window holds at least two thirds of each passage
    cut = [(k, x) for k, w in enumerate(item_words) if len(w) for x in np.array_split(w, -(-len(w) // (PASSAGE * 3 // 2)))]
    owner = np.array([k for k, _ in cut], np.int64)
    passages = [(x % BUCKETS).astype(np.int64) for _, x in cut]
    blocks = [slice(k, k + SPACE_PASSAGES) for k in range(0, len(passages), SPACE_PASSAGES)]
    return LatentIndex(item_words, runs, weight, [fit_space(documents, total, weight, owner[b], passages[b]) for b in blocks])


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, covered) for each benchmark item found in a document.

    ``covered`` is the share of the item's words found in order.
    """
    rows = benchmark.where("text IS NOT NULL").select("item_id", "text").orderBy("item_id").collect()
    index = build_index(documents, [r.text for r in rows])
    held = documents.sparkSession.sparkContext.broadcast((index, np.array([r.item_id for r in rows], np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, names = held.value
        for batch in batches:
            for row, hashes, bounds in hashed_words(batch.column(1)):
                if found := index.search(hashes, bounds):
                    text, item, share = map(np.array, zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text + row)), pa.array(names[item]), pa.array(share.astype(float))],
                        ["doc_id", "item_id", "covered"],
                    )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, item_id long, covered double")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the items found in it, whether there are any, and the best match."""
    found = find_benchmark_passages(documents, benchmark).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("covered").alias("covered")
    )
    joined = documents.select("doc_id").join(found, "doc_id", "left")
    return joined.select(
        "doc_id", F.col("covered").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.expr("CAST(array() AS array<bigint>)")).alias("item_ids"), F.coalesce("covered", F.lit(0.0)).alias("covered"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found."""
    found = find_benchmark_passages(documents, benchmark).select("doc_id").distinct().checkpoint()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain benchmark items, with the items."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = contamination(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where("contaminated").drop("contaminated")
