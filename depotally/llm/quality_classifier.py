"""Document quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse random vector and describes a
word by the sum of its neighbours' random vectors over the whole corpus, so
words used alike get alike vectors without a matrix of all word pairs.  Each
task sums over its documents; the sums, of one fixed size, are added up on the
cluster.  A document is the mean of its words' vectors.  A network with one
hidden layer turns it into a score, and a temperature fitted on documents that
the network hasn't seen makes the score a probability.

Words are hashed into a fixed number of rows.  Besides its letters each word
counts by its shape ("Aa", "a,", "A!"), or as a repetition when it equals
the word before it.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.llm.documents import id_and_bytes, map_columns, once_per_process
from depotally.llm.labelled import TRAINING_ROWS, held_out, training_documents
from depotally.sources.catalog import read_table

WORD_ROWS = 1 << 14
SHAPE_ROWS = 1 << 10
REPEATED = WORD_ROWS  # the row of words that equal the word before them
ROWS = WORD_ROWS + SHAPE_ROWS
DIMENSIONS = 64
NONZERO = 2  # entries of +1 or -1 in a random vector
HIDDEN = 32
PASSES = 30

KEPT_WORDS = 400_000


@once_per_process
def random_vectors(seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of every row's random vector."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, DIMENSIONS, (ROWS, NONZERO)), rng.choice([-1.0, 1.0], (ROWS, NONZERO))


class WordRows(dict):
    """word: (row of its letters, row of its shape), kept for the first words seen."""

    lower = re.compile(r"[^\W\d_A-Z]+")
    upper = re.compile(r"[A-Z]+")
    other = re.compile(r"([^\w\s])\1+|\d+")

    def __missing__(self, word: bytes) -> int:
        letters = word.strip(b".,;:!?\"'()[]{}*#$%&|<>=+-_/\\").lower()
        shape = self.lower.sub("a", self.upper.sub("A", self.other.sub(r"\1", word[:64].decode("utf-8", "replace"))))
        found = (zlib.crc32(letters) % WORD_ROWS << 16) + zlib.crc32(shape.encode()) % (SHAPE_ROWS - 1) + 1
        if len(self) < KEPT_WORDS:
            self[word] = found
        return found


@once_per_process
def word_rows() -> WordRows:
    return WordRows()


def rows_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the letters and of the shape of each word of `text`."""
    words = text.split()
    packed = np.fromiter(map(word_rows().__getitem__, words), np.int64, len(words))
    letters, shapes = packed >> 16, (packed & 0xFFFF) + WORD_ROWS
    shapes[1:][packed[1:] == packed[:-1]] = REPEATED
    return letters, shapes


def add_contexts(sums: np.ndarray, rows: np.ndarray) -> None:
    """Add to each word's vector the random vectors of the words next to it."""
    places, signs = random_vectors()
    for word, neighbour in ((rows[1:], rows[:-1]), (rows[:-1], rows[1:])):
        at = word[:, None] * DIMENSIONS + places[neighbour]
        sums += np.bincount(at.ravel(), signs[neighbour].ravel(), ROWS * DIMENSIONS)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of length 1 for all rows, from every document; rows of unseen words are zero."""
    def sum_contexts(batches):
        sums = np.zeros(ROWS * DIMENSIONS)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                parts = [rows_of(t) for t in batch.column(1).slice(first, 256).to_pylist()]
                for rows in zip(*parts, strict=True):
                    add_contexts(sums, np.concatenate(rows))
        yield pa.RecordBatch.from_pydict({"sums": [sums.astype(np.float32).tobytes()]})

    partial = id_and_bytes(docs).mapInArrow(sum_contexts, "sums binary")
    empty = np.zeros(ROWS * DIMENSIONS, np.float32)
    total = (partial.rdd.map(lambda r: np.frombuffer(r.sums, np.float32))
             .treeAggregate(empty, np.add, np.add, depth=2).reshape(ROWS, DIMENSIONS))
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def document_vector(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of the words' letters, then that of their shapes; zeros for a text without words."""
    letters, shapes = rows_of(text)
    if not len(letters):
        return np.zeros(2 * DIMENSIONS, np.float32)
    seen, counts = np.unique(np.concatenate((letters, shapes)), return_counts=True)
    split = np.searchsorted(seen, WORD_ROWS)
    return np.concatenate([counts[part] @ vectors[seen[part]] for part in (slice(0, split), slice(split, None))]) / len(letters)


@dataclass
class Network:
    """tanh layer and logistic output over standardised inputs, softened by `temperature`."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def raw(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((inputs - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(inputs) / self.temperature, -30, 30)))


def fit_network(inputs: np.ndarray, labels: np.ndarray, seed: int = 5) -> Network:
    """Fit on four fifths of the rows and the temperature on the rest.

    Without both labels, the network answers their smoothed mean for any input.
    """
    rng = np.random.default_rng(seed)
    size = inputs.shape[1]
    mean = (labels.sum() + 1) / (len(labels) + 2)
    layers = [rng.normal(0, size ** -0.5, (size, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN),
              np.array([np.log(mean / (1 - mean))])]
    if not 0 < labels.sum() < len(labels):
        return Network(np.zeros(size), np.ones(size), layers)
    net = Network(inputs.mean(0), inputs.std(0) + 1e-3, layers)
    order = rng.permutation(len(labels))
    training, rest = order[len(order) // 5:], order[:len(order) // 5]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    step = 0
    for _ in range(PASSES):
        rng.shuffle(training)
        for first in range(0, len(training), 128):
            batch = training[first:first + 128]
            x = (inputs[batch] - net.mean) / net.scale
            hidden = np.tanh(x @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3][0], -30, 30))) - labels[batch]) / len(batch)
            back = error[:, None] * layers[2] * (1 - hidden ** 2)
            slopes = [x.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], np.array([error.sum()])]
            step += 1
            for value, slope, (first_moment, second_moment) in zip(layers, slopes, moments, strict=True):
                first_moment += 0.1 * (slope - first_moment)
                second_moment += 0.01 * (slope ** 2 - second_moment)
                value -= 0.005 * (first_moment / (1 - 0.9 ** step)) / (np.sqrt(second_moment / (1 - 0.99 ** step)) + 1e-8)
    if len(rest):
        raw = net.raw(inputs[rest])
        choices = np.geomspace(0.25, 8, 60)
        losses = [np.logaddexp(0, np.where(labels[rest] == 1, -raw, raw) / t).mean() for t in choices]
        net.temperature = float(choices[int(np.argmin(losses))])
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, rows: int = TRAINING_ROWS) -> Network:
    """Fit on the `quality` labels of at most `rows` documents that aren't held out."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def start():
        return lambda ids, texts, marks: {
            "vector": [document_vector(t, shared.value).astype(np.float32).tobytes() for t in texts], "label": marks}

    found = map_columns(training_documents(docs, labels, "quality", rows), start,
                        {"vector": pa.binary(), "label": pa.int32()}).collect()
    inputs = np.frombuffer(b"".join(r.vector for r in found), np.float32).reshape(-1, 2 * DIMENSIONS)
    return fit_network(inputs, np.array([r.label for r in found], float))


def score_quality(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """(doc_id, score) per row of `docs`; null and empty texts are scored as a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def start():
        def score(ids: list, texts: list[bytes]) -> dict[str, list]:
            own, net = shared.value
            return {"doc_id": ids, "score": net.score(np.stack([document_vector(t, own) for t in texts])).tolist()}
        return score

    return map_columns(id_and_bytes(docs), start, {"doc_id": pa.int64(), "score": pa.float64()})


def query_quality_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    vectors = word_vectors(docs)
    scores = score_quality(docs, vectors, fit_quality(docs, read_table(spark, base_dir, "labels"), vectors))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
