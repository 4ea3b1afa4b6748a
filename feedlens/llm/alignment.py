"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut every text into byte ranges. Sorted by where they start, the ranges coalesce
into groups: a group ends where a token starts at or after the furthest end so far, so both
tokenizers have a boundary there. Inside a group, tokens whose ranges overlap are linked. Counted
over all documents, the links tell which tokens of one vocabulary stand for which of the other.

Texts are compared with a space in front, which piece vocabularies add themselves. Null and empty
texts, and texts that a tokenizer can't give back byte for byte, have no tokens. Every row has a
result, also if ids repeat. Strings of special tokens inside a text are ordinary text.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from feedlens.llm.stored import stored

#: Characters of text handled at once; a longer text is handled alone.
SLICE_CHARS = 1 << 20
#: Tokens of different words that a task remembers at once.
REMEMBERED = 4_000_000
#: Id pairs with their counts that are sent to the workers at once.
PORTION = 2_000_000
LONG_WORD = 1000

# No token of either kind goes from one word into the space before the next. A space belongs to
# the word behind it, together with any white space in front of that word.
_CUT = re.compile(r"(?<![^\S\x1c-\x1f]) ").split
_SPACED = re.compile(r"[^\S\x1c-\x1f] ").search

#: How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_level_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def load_byte_level(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The encoder of a byte-level tokenizer's JSON file, and the bytes of each id."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    byte_of = _byte_level_alphabet()
    ranks = {bytes(map(byte_of.__getitem__, x)): k for x, k in model["vocab"].items()}
    merged = [model["vocab"]["".join(x) if isinstance(x, list) else x.replace(" ", "")] for x in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids must follow the order of the merges")
    quick = Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    thorough = Tokenizer.from_file(path)  # slower, but has no trouble with endless words
    thorough.encode_special_tokens = True
    told = [b""] * (max(ranks.values()) + 1)
    for data, k in ranks.items():
        told[k] = data

    def encode(word: str) -> list[int]:
        return quick.encode_ordinary(word) if len(word) < LONG_WORD else thorough.encode(word, add_special_tokens=False).ids

    return encode, told


def cut_words(text: str) -> list[str]:
    """The words of a text, each without the space before it."""
    return _CUT(f" {text}")[1:] if _SPACED(text) or text[0] == " " else text.split(" ")


class TokenizerPair:
    """Both tokenizers, and the tokens of the words seen lately."""

    def __init__(self, byte_level: str, pieces: str):
        self.first, told = load_byte_level(byte_level)
        self.second = model = SentencePieceProcessor(model_file=pieces)
        names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        self.space = [model.piece_to_id("▁")]
        self.bytes = told, [bytes([int(x[3:5], 16)]) if model.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(names)]
        self.sizes = tuple(np.array(list(map(len, x)), np.int64) for x in self.bytes)
        # an id as text, with the mark between two ids of a group and the one that ends the side
        self.decimal = tuple(
            np.array([f"{k}{mark}" for mark in (",", end) for k in range(len(x))], object) for x, end in zip(self.bytes, "|;", strict=True)
        )
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.whole = np.zeros(0, bool)
        self.ids = [np.zeros(0, np.int32)] * 2
        self.edges = [np.zeros(1, np.int64)] * 2

    def learn(self, words: list[str]) -> None:
        """Encode words, given without the space before them."""
        spaced = [f" {w}" for w in words]
        second = [ids or self.space for ids in self.second.encode(words, num_threads=1)]
        whole = np.ones(len(words), bool)
        for side, found in enumerate((list(map(self.first, spaced)), second)):
            name = self.bytes[side].__getitem__
            whole &= [b"".join(map(name, ids)) == word.encode() for ids, word in zip(found, spaced, strict=True)]
            self.ids[side] = np.concatenate((self.ids[side], np.array([x for ids in found for x in ids], np.int32)))
            self.edges[side] = np.concatenate((self.edges[side], self.edges[side][-1] + np.cumsum(list(map(len, found)), dtype=np.int64)))
        self.whole = np.concatenate((self.whole, whole))
        self.known |= zip(words, range(len(self.known), len(self.known) + len(words)), strict=True)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of all texts in a row by either tokenizer, and the offsets between texts."""
        words, counts = [], np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            if text:
                cut = cut_words(text)
                words += cut
                counts[k] = len(cut)
        if max(map(len, self.ids)) > REMEMBERED:
            self.forget()
        new = [w for w in set(words) if w not in self.known]
        if new:
            self.learn(new)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        text = np.repeat(np.arange(len(texts)), counts)
        broken = np.bincount(text[~self.whole[at]], minlength=len(texts)) > 0
        at, text = at[~broken[text]], text[~broken[text]]
        ids, bounds = [], []
        for known, edges in zip(self.ids, self.edges, strict=True):
            many = edges[at + 1] - edges[at]
            ends = np.cumsum(many)
            ids.append(known[np.arange(many.sum()) + np.repeat(edges[at] - ends + many, many)])
            per_text = np.bincount(text, many, len(texts)).astype(np.int64)
            bounds.append(np.concatenate(([0], np.cumsum(per_text))))
        return ids, bounds


@lru_cache(maxsize=1)
def load_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """The two tokenizers, read once per process."""
    return TokenizerPair(byte_level, pieces)


def coalesce(sizes: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Groups and links of two token rows that cover the same bytes, given the tokens' sizes.

    Returns the group number of each token by side, and the indices of the linked tokens.
    """
    ends = [np.cumsum(x) for x in sizes]
    starts = [end - size for end, size in zip(ends, sizes, strict=True)]
    start, end = np.concatenate(starts), np.concatenate(ends)
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    opens = np.ones(len(order), bool)
    opens[1:] = start[order][1:] >= reached[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    groups = [group[: len(starts[0])], group[len(starts[0]) :]]
    # each token of the first side meets a stretch of the second side's tokens in its group
    low = np.searchsorted(ends[1], starts[0], side="right")
    many = np.searchsorted(starts[1], ends[0], side="left") - low
    left = np.repeat(np.arange(len(low)), many)
    right = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
    return groups, left, right


def _written(pair: TokenizerPair, ids: list[np.ndarray], groups: list[np.ndarray], bounds: list[np.ndarray]) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    many = [np.bincount(g, minlength=int(groups[0][-1]) + 1 if len(groups[0]) else 0) for g in groups]
    before = [np.cumsum(m) for m in many]
    out = np.empty(len(ids[0]) + len(ids[1]), object)
    for side, (name, g, x) in enumerate(zip(pair.decimal, groups, ids, strict=True)):
        last = np.append(g[1:] != g[:-1], True)[: len(g)]
        other = before[0][g] if side else before[1][g] - many[1][g]
        out[np.arange(len(g)) + other] = name[x + last * (len(name) // 2)]
    tokens, edges = out.tolist(), bounds[0] + bounds[1]
    return ["".join(tokens[a:b])[:-1] for a, b in zip(edges, edges[1:], strict=False)]


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The aligned tokens of every row of ``documents`` (doc_id, text).

    ``byte_level`` is a byte-level tokenizer as JSON and ``pieces`` a SentencePiece model, files
    that all workers can open. Returns (doc_id, n_a, n_b, n_groups, n_links, groups, a, b, times):
    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``; ``a``, ``b`` and ``times`` are the different
    pairs of linked ids with the number of links.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(byte_level, pieces)
        size = len(pair.bytes[1])
        for batch in batches:
            texts = batch.column(1).to_pylist()
            row = 0
            while row < len(texts):
                stop, room = row + 1, SLICE_CHARS - len(texts[row] or "")
                while stop < len(texts) and room > len(texts[stop] or ""):
                    room -= len(texts[stop] or "")
                    stop += 1
                ids, bounds = pair.encode(texts[row:stop])
                groups, left, right = coalesce([n[x] for n, x in zip(pair.sizes, ids, strict=True)])
                text = np.repeat(np.arange(stop - row), np.diff(bounds[0]))
                n_groups = np.bincount(text[np.append(True, groups[0][1:] != groups[0][:-1])[: len(text)]], minlength=stop - row)
                code = (text[left] * len(pair.bytes[0]) + ids[0][left]) * size + ids[1][right]
                pairs, times = np.unique(code, return_counts=True)
                of_text, a, b = pairs // size // len(pair.bytes[0]), pairs // size % len(pair.bytes[0]), pairs % size
                edges = pa.array(np.searchsorted(of_text, np.arange(stop - row + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32))) for x in (a, b, times)]
                n_links = np.bincount(text[left], minlength=stop - row)
                counts = [pa.array(x.astype(np.int64)) for x in (np.diff(bounds[0]), np.diff(bounds[1]), n_groups, n_links)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row), *counts, pa.array(_written(pair, ids, groups, bounds), pa.string()), *lists],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "a", "b", "times"],
                )
                row = stop

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, a array<int>, b array<int>, times array<int>"
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best): how many links hold each pair of ids, and whether no other pair of ``b`` has more."""
    links = aligned.select(F.explode(F.arrays_zip("a", "b", "times")).alias("x")).select("x.*")
    pairs = stored(links.groupBy("a", "b").agg(F.sum("times").alias("n")))
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))  # one row per id of the second vocabulary
    return pairs.join(F.broadcast(most), "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame, portion: int = PORTION) -> DataFrame:
    """``aligned`` with ``n_best``, a text's links to an id's most frequent partner, and
    ``count_sum``, the counts of all its links added up.

    The counted pairs are sent to the workers ``portion`` by portion, whatever their number.
    """
    spark = aligned.sparkSession
    pairs = stored(count_pairs(aligned))
    portions = max(1, math.ceil(pairs.count() / portion))
    names = [*aligned.columns, "n_best", "count_sum"]
    result = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    a, b, times = (names.index(x) for x in ("a", "b", "times"))

    def add(frame: DataFrame, table: object) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, n, best = table.value
            for batch in batches:
                code = batch.column(a).flatten().to_numpy().astype(np.int64) << 32 | batch.column(b).flatten().to_numpy()
                at = np.minimum(np.searchsorted(keys, code), max(len(keys) - 1, 0))
                hit = keys[at] == code if len(keys) else np.zeros(len(code), bool)
                many = np.where(hit, batch.column(times).flatten().to_numpy(), 0)
                row = np.repeat(np.arange(len(batch)), batch.column(a).value_lengths().to_numpy(zero_copy_only=False))
                sums = []
                for value in (best, n):
                    total = np.zeros(len(batch), np.int64)
                    if len(keys):
                        np.add.at(total, row, many * value[at])
                    sums.append(total)
                more = [pa.array(batch.column(k).to_numpy() + x) for k, x in zip((-2, -1), sums, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *more], names)

        return frame.mapInArrow(run, frame.schema)

    for k in range(portions):
        part = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(portions)) == k).toArrow()
        columns = [part.column(x).to_numpy() for x in ("a", "b", "n", "best")]
        keys = columns[0].astype(np.int64) << 32 | columns[1]
        order = np.argsort(keys)
        table = spark.sparkContext.broadcast((keys[order], columns[2][order], columns[3][order]))
        result = add(result, table)
        if k < portions - 1:
            result = stored(result)
    return result


def document_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Aligned tokens of every document by ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, in the
    folder ``tokenizers`` or the one that ``TOKENIZER_DIR`` names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    kept = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "a", "b", "times"))
    return weigh_links(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
