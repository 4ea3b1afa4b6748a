"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long. A byte's probability comes
from the longest context seen; a byte not seen there costs an escape and is predicted from the
next shorter context, without the bytes already ruled out. The statistics are learnt once and
then frozen, so a text's exact code length in each language is a sum of table entries, and the
language with the shortest code wins.

Null texts and texts without a letter are ``und`` with score 0. Equal code lengths go to the
first language by name; so does any text if no labelled row exists to learn from, as ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.texts import SLICE_BYTES, utf8

UNKNOWN = "und"

#: Labelled texts learnt from per language, on average.
SAMPLE_PER_LANGUAGE = 400
#: A context is kept as a node of the trees if it occurs so often in the sample.
MIN_CONTEXT = 8

# capitals count as small letters: they say little about the language
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _contexts(symbols: np.ndarray, starts: np.ndarray, order: int) -> list[np.ndarray]:
    """The symbols 1 to ``order`` places before each; 0 before a text's start."""
    out = []
    for k in range(1, order + 1):
        before = np.zeros_like(symbols)
        before[k:] = symbols[:-k]
        for j in range(k):
            at = starts + j
            before[at[at < len(symbols)]] = 0
        out.append(before)
    return out


def _count_contexts(rows: DataFrame) -> DataFrame:
    """(lang, code, n): how often each run of four bytes occurs in the texts of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                data, bounds = utf8(batch.filter(pc.equal(batch.column(0), lang)).column(1))
                one, two, three = (x.astype(np.uint32) for x in _contexts(_FOLD[data], bounds[:-1], 3))
                codes, n = np.unique((three << 24) | (two << 16) | (one << 8) | _FOLD[data], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "code", "n"],
                )

    counted = rows.select("lang", "text").mapInArrow(run, "lang string, code long, n long")
    return counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))


@dataclass
class ContextTrees:
    """Frozen trees: the node for each three-byte context, and the bits of each byte there."""

    languages: list[str]
    symbol: np.ndarray  # byte -> symbol; 0 for bytes never seen and for a text's start
    node: np.ndarray  # three symbols -> deepest node of the trees
    bits: np.ndarray  # [node * symbols + symbol, language]

    def code_lengths(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text in each language, and the texts' lengths in bytes."""
        data, bounds = utf8(column)
        total, size = np.zeros((len(column), len(self.languages))), int(self.symbol.max()) + 1
        for begin in range(0, len(data), SLICE_BYTES):
            lead = max(0, begin - 3)
            part = self.symbol[data[lead : begin + SLICE_BYTES]]
            low, high = np.searchsorted(bounds[:-1], (lead, begin + SLICE_BYTES))
            one, two, three = _contexts(part, bounds[low:high] - lead, 3)
            at = self.node[(three * size + two) * size + one] * size + part
            bits = self.bits[at[begin - lead :]]
            row = int(np.searchsorted(bounds, begin, side="right")) - 1
            edges = np.concatenate(([0], np.maximum(bounds[row + 1 : high] - begin, 0)))
            rows = np.arange(row, row + len(edges))
            filled = np.diff(np.append(edges, len(bits))) > 0  # empty texts have no segment
            total[rows[filled]] += np.add.reduceat(bits, edges[filled], axis=0, dtype=np.float64)
        return total, np.diff(bounds)


def build_trees(counts: pa.Table, min_context: int = MIN_CONTEXT) -> ContextTrees:
    """Trees from the columns lang, code (a run of four bytes) and n."""
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    lang = pc.index_in(counts["lang"], pa.array(languages)).to_numpy()
    code, n = (counts[x].to_numpy() for x in ("code", "n"))
    seen = np.unique(code & 255)
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    symbol[0] = 0
    symbol[65:91] = symbol[97:123]
    size, many = int(symbol.max()) + 1, len(languages)
    runs = [symbol[(code >> shift) & 255] for shift in (24, 16, 8, 0)]

    bits = np.full((1, size, many), 1 / 256, np.float32)  # below all contexts, every byte is as likely
    node = np.zeros(size**3, np.int64)
    for order in range(4):
        key = np.zeros(len(code), np.int64)
        for k in range(3 - order, 3):
            key = key * size + runs[k]
        total = np.bincount(key, n, size**order)
        kept = np.flatnonzero(total >= (min_context if order else 0))
        index = np.full(size**order, -1)
        index[kept] = np.arange(len(kept))
        here = index[key] >= 0
        table = np.zeros((len(kept), size, many), np.float32)
        np.add.at(table, (index[key][here], runs[3][here], lang[here]), n[here])
        known = table > 0
        kinds, sums = known.sum(1, keepdims=True, dtype=np.float32), table.sum(1, keepdims=True)
        # the node that predicts when this context is no help: that of the next shorter one
        shorter = bits[node[kept % size ** max(order - 1, 0)]] if order else bits[np.zeros(len(kept), int)]
        left = np.where(known, 0, shorter)
        free = left.sum(1, keepdims=True)
        escape = np.where(sums + kinds > 0, kinds / np.maximum(sums + kinds, 1), 1)
        escaped = np.where(free > 0, escape * left / np.where(free > 0, free, 1), 0)
        probability = np.where(known, table / np.maximum(sums + kinds, 1), escaped)
        probability = np.where(sums > 0, probability, shorter)
        deeper = np.arange(size**3) % size**order
        node = np.where(index[deeper] >= 0, index[deeper] + (len(bits) if order else 0), node)
        bits = np.concatenate((bits, probability)) if order else probability
    cost = -np.log2(np.maximum(bits, 2.0**-40)).reshape(-1, many)
    return ContextTrees(languages, symbol, node.astype(np.int32), cost.astype(np.float32))


def learn_trees(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ContextTrees | None:
    """Fit to about ``per_language`` texts of each label; None without labelled texts.

    ``labelled`` has doc_id, text and lang. Texts are drawn by a hash of their ids.
    """
    labelled = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull())
    share = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    drawn = labelled.join(F.broadcast(share), "lang")  # one row per language
    drawn = drawn.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1e6 * F.col("share"))
    counts = _count_contexts(drawn).toArrow()
    return build_trees(counts) if len(counts) else None


def predict_language(documents: DataFrame, trees: ContextTrees | None, *keep: str) -> DataFrame:
    """The ``keep`` columns with ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score is the language's share of the probability that all languages give the text.
    """
    held = documents.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = held.value
        for batch in batches:
            texts = batch.column(len(keep)).fill_null("")
            letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            if trees is None:
                names, score, rate = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
            else:
                bits, size = trees.code_lengths(texts)
                best = bits.argmin(1)
                least = bits.min(1)
                share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                names = [trees.languages[k] if known else UNKNOWN for k, known in zip(best, letters, strict=True)]
                score, rate = np.where(letters, share, 0.0), least / np.maximum(size, 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(names, pa.string()), pa.array(score), pa.array(rate)],
                [*keep, "lang_pred", "score", "bits_per_byte"],
            )

    kinds = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep]
    return documents.select(*keep, "text").mapInArrow(
        run, ", ".join([*kinds, "lang_pred string, score double, bits_per_byte double"])
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, marked ``held_out``, is never learnt from."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = learn_trees(documents.where(~held_out))
    return predict_language(documents, trees, "doc_id").select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")
