"""Score documents by masked pseudo-likelihood.

A small network predicts every word from the two words on each side of it: their vectors are
added up, squashed, and turned into a distribution over word classes; within its class, a word
is as likely as it is frequent in the corpus. A document's score is the sum of the logarithms of
these probabilities, so odd words and odd orders both cost.

Word frequencies are counted over all documents. The network is trained where the data lies:
every partition trains a copy on its own share of words, and the copies are averaged, weighted
by the words they saw, before the next round. The word counts grow with the corpus; the network
itself has a fixed size.

Null and empty texts have no words and score 0. Repeated rows get equal scores, up to rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.texts import hashed_words

#: Words are counted in buckets: about one for so many bytes of text, as new words become rarer the
#: more there is, and within these bounds. The upper one is set by a worker's memory.
BYTES_PER_BUCKET = 1 << 10
BUCKETS = (1 << 16, 1 << 23)
#: Classes told apart as context and as prediction. Half are single frequent words.
CONTEXT_CLASSES = 512
CLASSES = 64
WIDTH = 32
OFFSETS = (-2, -1, 1, 2)

#: Each round trains on one word in so many, and each on others, so that every word is trained on.
ROUNDS = 2
BATCH = 512
RATE = 0.1


def classes(counts: np.ndarray, many: int) -> np.ndarray:
    """A class from 1 for each bucket: the most frequent ones alone, the rest by frequency."""
    order = np.argsort(-counts, kind="stable")
    out = np.empty(len(counts), np.int32)
    alone = many // 2
    out[order[:alone]] = np.arange(1, alone + 1)
    mass = np.cumsum(counts[order[alone:]] + 1e-3)
    out[order[alone:]] = alone + 1 + np.minimum((mass / mass[-1] * (many - alone)).astype(int), many - alone - 1)
    return out


@dataclass
class Network:
    """Weights of the network, and the frozen statistics of words."""

    context: np.ndarray  # bucket -> class as context
    target: np.ndarray  # bucket -> class as prediction
    within: np.ndarray  # bucket -> log-probability in its class
    vectors: np.ndarray  # [offset, context class, width]
    out: np.ndarray  # [width + 1, class]

    @classmethod
    def fresh(cls, counts: np.ndarray) -> Network:
        random = np.random.default_rng(11)
        target = classes(counts, CLASSES)
        seen = np.maximum(counts, 1).astype(float)
        within = np.log(seen / np.bincount(target, seen)[target])
        vectors = random.normal(0, 0.1, (len(OFFSETS), CONTEXT_CLASSES + 1, WIDTH))
        return cls(classes(counts, CONTEXT_CLASSES), target, within.astype(np.float32), vectors.astype(np.float32), np.zeros((WIDTH + 1, CLASSES), np.float32))

    def weights(self) -> np.ndarray:
        return np.concatenate((self.vectors.ravel(), self.out.ravel()))

    def set_weights(self, flat: np.ndarray) -> None:
        flat = flat.astype(np.float32)
        self.vectors = flat[: self.vectors.size].reshape(self.vectors.shape).copy()
        self.out = flat[self.vectors.size :].reshape(self.out.shape).copy()

    def around(self, words: np.ndarray, bounds: np.ndarray, some: slice = slice(None)) -> np.ndarray:
        """[offset, word]: the context class at each offset of some words, 0 beyond the text's ends."""
        known = np.concatenate(([0, 0], self.context[words], [0, 0]))
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        text = np.concatenate(([-1, -1], text, [-1, -1]))
        at = np.arange(2, len(words) + 2)[some]
        return np.stack([np.where(text[at + k] == text[at], known[at + k], 0) for k in OFFSETS])

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values, and log-probabilities of all classes."""
        hidden = self.vectors[0][around[0]]
        for k in range(1, len(OFFSETS)):
            hidden = hidden + self.vectors[k][around[k]]
        hidden = np.tanh(hidden)
        values = hidden @ self.out[:-1] + self.out[-1]
        values -= values.max(1, keepdims=True)
        return hidden, values - np.log(np.exp(values).sum(1, keepdims=True))

    def train(self, around: np.ndarray, target: np.ndarray, memory: list[np.ndarray]) -> None:
        """One step per batch of words, each weight at its own pace."""
        for start in range(0, len(target), BATCH):
            near, aim = around[:, start : start + BATCH], target[start : start + BATCH]
            hidden, logs = self.forward(near)
            error = np.exp(logs)
            error[np.arange(len(aim)), aim] -= 1
            error /= len(aim)
            back = (error @ self.out[:-1].T) * (1 - hidden**2)
            slope = np.concatenate((hidden.T @ error, error.sum(0, keepdims=True)))
            memory[1] += slope**2
            self.out -= RATE * slope / np.sqrt(memory[1])
            for k in range(len(OFFSETS)):
                used, place = np.unique(near[k], return_inverse=True)
                step = np.zeros((len(used), WIDTH), np.float32)
                np.add.at(step, place, back)
                memory[0][k][used] += step**2
                self.vectors[k][used] -= RATE * step / np.sqrt(memory[0][k][used])

    def score(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The summed log-probabilities of each text's words."""
        around, target = self.around(words, bounds), self.target[words] - 1
        logs = np.zeros(len(words) + 1)
        for start in range(0, len(words), 1 << 14):
            part = slice(start, min(start + (1 << 14), len(words)))
            _, found = self.forward(around[:, part])
            logs[part] = found[np.arange(part.stop - start), target[part]] + self.within[words[part]]
        sums = np.concatenate(([0.0], np.cumsum(logs)))
        return sums[bounds[1:]] - sums[bounds[:-1]]


def _words(column: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, hashes, bounds in hashed_words(column):
        yield row, (hashes % np.uint64(buckets)).astype(np.int64), bounds


def bucket_count(size: int) -> int:
    """The buckets for ``size`` bytes of text, a power of two."""
    return min(max(1 << (size // BYTES_PER_BUCKET).bit_length(), BUCKETS[0]), BUCKETS[1])


def word_counts(documents: DataFrame) -> np.ndarray:
    """How often the words of each bucket occur in all texts."""
    buckets = bucket_count(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, words, _ in _words(batch.column(0), buckets):
                some, many = np.unique(words, return_counts=True)
                total[some] += many
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    rows = documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return out


def train_network(documents: DataFrame) -> Network:
    """Count words, then train copies on every partition and average them, round by round."""
    context = documents.sparkSession.sparkContext
    network = Network.fresh(word_counts(documents))
    for turn in range(ROUNDS):
        held = context.broadcast(network)

        def run(batches: Iterator[pa.RecordBatch], turn: int = turn, held=held) -> Iterator[pa.RecordBatch]:
            own = held.value
            start = own.weights()
            own.set_weights(start)
            memory, seen = [np.full(own.vectors.shape, 1e-6, np.float32), np.full(own.out.shape, 1e-6, np.float32)], 0
            for batch in batches:
                for _, words, bounds in _words(batch.column(0), len(own.context)):
                    some = slice(turn, None, ROUNDS)
                    target = own.target[words[some]] - 1
                    own.train(own.around(words, bounds, some), target, memory)
                    seen += len(target)
            trained = own.weights()
            own.set_weights(start)  # the next task of this process starts from the same copy
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(trained))), pa.array(trained * float(seen), pa.float64()), pa.array(np.full(len(trained), float(seen)))],
                    ["place", "value", "seen"],
                )

        copies = documents.select("text").mapInArrow(run, "place long, value double, seen double")
        mean = copies.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow()
        if len(mean):
            network.set_weights(mean.sort_by("place")["value"].to_numpy())
    return network


def score_texts(documents: DataFrame, network: Network) -> DataFrame:
    """(doc_id, n_words, log_likelihood, per_word) for every row of ``documents``."""
    held = documents.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, bounds in _words(batch.column(1), len(held.value.context)):
                score, many = held.value.score(words, bounds), np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(many)), pa.array(many), pa.array(score), pa.array(score / np.maximum(many, 1))],
                    ["doc_id", "n_words", "log_likelihood", "per_word"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, log_likelihood double, per_word double"
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(documents, train_network(documents))
