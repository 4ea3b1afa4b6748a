"""Encode texts into the pieces of a SentencePiece vocabulary, with the N best segmentations.

All ways to cut a text into pieces form a lattice. A forward Viterbi pass gives the best score up
to every position. That score is exactly what a path from the end still has to gain, so a
backward A* search that uses it as its heuristic meets complete segmentations in order of score.
Pieces never cross from one word into the next, so the N best of a text are combined from its
words' alternatives, and only words whose next best segmentation loses little are searched.

Pieces score their log-probability; for vocabularies that only rank their pieces, as BPE models
do, it follows from the rank by Zipf's law. Characters outside of the vocabulary become byte
pieces, so decoding restores every text exactly. Null and empty texts have no pieces. Of equally
good segmentations, the one found first by position comes first.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

_SPACE = "▁"
#: Stands for a space mark that is part of the text itself; never occurs in valid text.
_LITERAL = "\ud800"
_BYTE_SCORE = -20.0

#: Words whose segmentations a task remembers at once.
REMEMBERED = 500_000

Segmentation = tuple[float, tuple[int, ...]]
#: Where a piece starts, its score and its ids.
Arc = tuple[int, float, tuple[int, ...]]


class PieceModel:
    """A vocabulary with its scores, and the words segmented lately."""

    def __init__(self, path: str, n_best: int):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.n_best = n_best
        self.names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        plain = [k for k in range(len(self.names)) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))]
        raw = {k: model.get_score(k) for k in plain}
        if min(raw.values()) < -1000:  # ranks, not log-probabilities
            order = math.log(sum(1 / (k + 1) for k in range(len(raw))))
            raw = {k: -math.log(1 - score) - order for k, score in raw.items()}
        # every beginning of a piece is in the table, so that a search knows when to stop
        self.table: dict[str, tuple] = {self.names[k][:n]: () for k in raw for n in range(1, len(self.names[k]))}
        self.table |= {self.names[k]: (score, (k,)) for k, score in raw.items()}
        # pieces cross neither into the next word nor, unless the vocabulary has such, a line end
        line = "" if any("\n" in x for x in self.table) else "\n"
        self.split = re.compile(f"{_SPACE}+[^{_SPACE}{line}]*|[^{_SPACE}{line}]+|\n").findall
        self.bytes = {int(self.names[k][3:5], 16): k for k in range(len(self.names)) if model.is_byte(k)}
        self.byte_of = {k: b for b, k in self.bytes.items()}
        self.first = self.tree()
        self.data = [bytes([self.byte_of[k]]) if k in self.byte_of else x.encode() for k, x in enumerate(self.names)]
        self.words: dict[str, tuple[float, tuple[int, ...], float, bool]] = {}
        self.searched: dict[str, list[Segmentation]] = {}

    def tree(self) -> dict[str, tuple]:
        """The pieces character by character: what may follow, and the score and ids of a piece that
        ends here. A character that is no piece has those of its bytes."""
        first: dict[str, tuple] = {}
        for name in sorted(self.table):  # a beginning comes before what it begins
            follow = first
            for char in name[:-1]:
                follow = follow[char][0]
            piece = self.table[name] or (self.as_bytes(name) if len(name) == 1 else (None, None))
            follow[name[-1]] = ({}, *piece)
        return first

    def as_bytes(self, char: str) -> tuple[float, tuple[int, ...]]:
        """Score and ids of a character that has no piece."""
        data = (_SPACE if char == _LITERAL else char).encode()
        return _BYTE_SCORE * len(data), tuple([self.bytes[b] for b in data])

    def look_up(self, word: str) -> tuple[float, tuple[int, ...], float, bool]:
        """A word's best score and pieces, how much the next best segmentation loses, and whether
        the pieces give the word back.

        That one leaves the best path at some position for the second best way to get there.
        """
        size = len(word)
        best = [0.0] + [-math.inf] * size
        second = [-math.inf] * (size + 1)
        came: list = [None] * (size + 1)
        for start in range(size):
            so_far, end = best[start], start
            follow = self.first
            if word[start] not in follow:
                follow[word[start]] = ({}, *self.as_bytes(word[start]))
            for char in word[start:]:
                node = follow.get(char)
                if node is None:  # no longer piece begins like this
                    break
                end += 1
                follow, cost, ids = node
                if cost is not None:
                    score = so_far + cost
                    if score > best[end]:
                        second[end] = best[end]
                        best[end] = score
                        came[end] = (start, ids)
                    elif score > second[end]:
                        second[end] = score
        at, parts, gap = size, [], math.inf
        while at:
            if best[at] - second[at] < gap:
                gap = best[at] - second[at]
            at, piece = came[at]
            parts.append(piece)
        ids = tuple([k for piece in reversed(parts) for k in piece])
        exact = b"".join([self.data[k] for k in ids]) == word.replace(_LITERAL, _SPACE).encode()
        return best[size], ids, gap, exact

    def lattice(self, word: str) -> tuple[list[float], list[list[Arc]]]:
        """The best score up to each position, and the pieces that end there."""
        best = [0.0] + [-math.inf] * len(word)
        arcs: list[list[Arc]] = [[] for _ in best]
        for start in range(len(word)):
            piece = self.table.get(word[start]) or self.as_bytes(word[start])
            for end in range(start + 1, len(word) + 1):
                if end > start + 1:
                    piece = self.table.get(word[start:end])
                if piece is None:
                    break
                if piece:
                    arcs[end].append((start, *piece))
                    best[end] = max(best[end], best[start] + piece[0])
        return best, arcs

    def search(self, word: str) -> list[Segmentation]:
        """The best segmentations of a word, by falling score."""
        best, arcs = self.lattice(word)
        found: list[Segmentation] = []
        queue: list[tuple] = [(-best[-1], len(word), 0, 0.0, None)]
        pushed = 0
        visits = [0] * (len(word) + 1)  # no position lies on more of the best paths than there are
        while queue and len(found) < self.n_best:
            _, at, _, tail, path = heapq.heappop(queue)
            visits[at] += 1
            if visits[at] > self.n_best:
                continue
            if at == 0:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((tail, tuple(ids)))
                continue
            for start, score, piece in arcs[at]:
                pushed += 1
                heapq.heappush(queue, (-(best[start] + score + tail), start, pushed, score + tail, (piece, path)))
        return found

    def alternatives(self, word: str) -> list[Segmentation]:
        """The best segmentations of a word, searched for once."""
        found = self.searched.get(word)
        if found is None:
            if len(self.searched) >= REMEMBERED:
                self.searched.clear()
            found = self.searched[word] = self.search(word)
        return found

    def combine(self, text: str) -> tuple[float, list[tuple[int, ...]], list[tuple[float, tuple]], bool]:
        """A text's best score, its words' best pieces, the smallest losses against that score, each
        with the changes (word, pieces) that cause it, and whether the pieces give the text back."""
        marked = _SPACE + text.replace(_SPACE, _LITERAL).replace(" ", _SPACE) if text else ""
        cut, words = self.split(marked), self.words
        known = []
        for word in cut:
            found = words.get(word)
            if found is None:
                if len(words) >= REMEMBERED:
                    words.clear()
                found = words[word] = self.look_up(word)
            known.append(found)
        chosen = [x[1] for x in known]
        losses: list[tuple[float, tuple]] = [(0.0, ())]
        # any change of another word loses at least as much as each of these alone
        for k in heapq.nsmallest(self.n_best - 1, range(len(known)), key=lambda k: known[k][2]):
            options = self.alternatives(cut[k])
            more = [
                (loss + options[0][0] - score, (*changes, (k, ids))) for loss, changes in losses for score, ids in options[1:]
            ]
            losses = sorted(losses + more, key=lambda x: x[0])[: self.n_best]
        total = math.fsum(x[0] for x in known)
        return total, chosen, losses, all([x[3] for x in known])

    def segment(self, text: str) -> list[Segmentation]:
        """The best segmentations of a text, by falling score."""
        total, chosen, losses, _ = self.combine(text)
        out = []
        for loss, changes in losses:
            changed = dict(changes)
            out.append((total - loss, tuple(x for k, ids in enumerate(chosen) for x in changed.get(k, ids))))
        return out

    def decode(self, ids: Sequence[int]) -> str:
        """The text that the pieces stand for."""
        out: list[str] = []
        data = bytearray()
        for k in ids:
            if k in self.byte_of:
                data.append(self.byte_of[k])
                continue
            if data:
                out.append(data.decode(errors="replace").replace(_SPACE, _LITERAL))
                data.clear()
            out.append(self.names[k])
        out.append(data.decode(errors="replace").replace(_SPACE, _LITERAL))
        return "".join(out).replace(_SPACE, " ")[1:].replace(_LITERAL, _SPACE)


@lru_cache(maxsize=2)
def load_model(path: str, n_best: int) -> PieceModel:
    """The model at ``path``, read once per process."""
    return PieceModel(path, n_best)


def encode_texts(documents: DataFrame, model: str, n_best: int = 3) -> DataFrame:
    """(doc_id, ids, n_pieces, scores, exact, others) for every row of ``documents`` (doc_id, text).

    ``ids`` is the best segmentation, ``scores`` are those of the ``n_best`` best, and ``exact``
    tells whether the pieces decode to the text. ``others`` are the segmentations after the best,
    each as its changes: ``ids`` take the place of ``many`` pieces from ``start`` on. ``model`` is a
    file that all workers can open.
    """
    change = pa.struct([("start", pa.int64()), ("many", pa.int32()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model, n_best)
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                texts = [x or "" for x in part.column(1).to_pylist()]
                ids, scores, exact, others = [], [], [], []
                for text in texts:
                    total, chosen, losses, whole = pieces.combine(text)
                    ids.append([x for word in chosen for x in word])
                    scores.append([total - loss for loss, _ in losses])
                    exact.append(whole)
                    start = {k: sum(map(len, chosen[:k])) for _, changes in losses for k, _ in changes}
                    others.append([
                        [{"start": start[k], "many": len(chosen[k]), "ids": x} for k, x in sorted(changes)] for _, changes in losses[1:]
                    ])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(list(map(len, ids)), pa.int64()),
                        pa.array(scores, pa.list_(pa.float64())), pa.array(exact, pa.bool_()),
                        pa.array(others, pa.list_(pa.list_(change))),
                    ],
                    ["doc_id", "ids", "n_pieces", "scores", "exact", "others"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids array<int>, n_pieces long, scores array<double>, exact boolean, "
        "others array<array<struct<start: long, many: int, ids: array<int>>>>"
    )


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Pieces of every document, by default of ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
