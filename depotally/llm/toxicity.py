"""Toxicity scores from a factorization machine over hashed terms.

Terms are a document's distinct words and their beginnings, which inflected
forms share.  Besides a weight per term, the machine learns a short vector per
term, and two terms that occur together add the product of their vectors: an
insult next to the mention of a group counts for more than both alone.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.llm.documents import byte_table, id_and_bytes, map_columns
from depotally.llm.labelled import TRAINING_ROWS, held_out, training_documents
from depotally.sources.catalog import read_table

HASH_SPACE = 1 << 20
PREFIX_BYTES = (4, 5)
FACTORS = 8
FEWEST_DOCUMENTS = 3
# Least log odds of a term, in standard errors, to count as telling on its own.  The machine uses the weaker terms too,
# as they may tell together, but draws their weights to 0 and moves them less for small slopes, so that on small tables
# chance words don't drown telling ones.
LEAST_STRENGTH = 2.5
WEAK_PENALTY = 1e-2
WEAK_DAMPING = 1e-3
RATE = 0.02
BATCH = 256
PASSES = 12
FEWEST_STEPS = 500  # a small table is passed over more often
REJECT_FROM = 0.7

WORD_BYTES = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyz")


def hashed_terms(text: bytes) -> np.ndarray:
    """Distinct hashes, below HASH_SPACE, of the words of `text` and of their beginnings."""
    words = set(text.translate(WORD_BYTES).split())
    hashes = list(map(zlib.crc32, words))
    for n in PREFIX_BYTES:
        hashes += map(zlib.crc32, {w[:n] for w in words if len(w) > n}, repeat(n))
    return np.unique(np.array(hashes, np.int64) % HASH_SPACE)


@dataclass
class FactorizationMachine:
    """Scores sets of hashed terms; `column` maps a hash to its row of weights, -1 if unused."""

    column: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        """Probability of the label 1; a document without known terms gets that of the bias."""
        used = self.column[terms]
        used = used[used >= 0]
        own = self.factors[used]
        pairs = 0.5 * ((own.sum(0) ** 2).sum() - (own ** 2).sum())
        raw = self.bias + float(self.weights[used].sum()) + float(pairs)
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


@dataclass
class TermLists:
    """Every document's terms, one after another in a single array; document k has those from starts[k] to starts[k + 1]."""

    terms: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, documents: list[np.ndarray]) -> TermLists:
        starts = np.cumsum([0, *map(len, documents)])
        return cls(np.concatenate([np.zeros(0, np.int32), *documents]).astype(np.int32), starts)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def rows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The terms of the documents `chosen`, and for each the place of its document in `chosen`."""
        lengths = self.starts[chosen + 1] - self.starts[chosen]
        terms = [self.terms[self.starts[k]:self.starts[k + 1]] for k in chosen]
        return np.concatenate(terms), np.repeat(np.arange(len(chosen)), lengths)

    def renamed(self, column: np.ndarray, below: int) -> TermLists:
        """Each term as its number in `column`, without those that have none or one from `below` on."""
        terms = column[self.terms]
        kept = (terms >= 0) & (terms < below)
        lengths = [np.count_nonzero(kept[a:b]) for a, b in pairwise(self.starts)]
        return TermLists(terms[kept], np.cumsum([0, *lengths]))


def frequent_terms(documents: TermLists, labels: np.ndarray) -> tuple[np.ndarray, int]:
    """Hashes in at least FEWEST_DOCUMENTS documents, and how many of them, which come first, tell on their own.

    A term tells by how much its presence differs between the labels: its log odds over its standard error.
    """
    one, zero = np.zeros((2, HASH_SPACE), np.int32)
    for k, label in enumerate(labels):
        (one if label else zero)[documents.terms[documents.starts[k]:documents.starts[k + 1]]] += 1  # they are distinct
    known = np.flatnonzero(one + zero >= FEWEST_DOCUMENTS)
    one, zero = one[known], zero[known]
    n_one, n_zero = labels.sum(), len(labels) - labels.sum()
    odds = (np.log((one + 0.5) / (n_one - one + 0.5)) - np.log((zero + 0.5) / (n_zero - zero + 0.5)))
    strength = np.abs(odds / np.sqrt(1 / (one + 0.5) + 1 / (zero + 0.5)))
    return known[np.argsort(-strength, kind="stable")], int((strength > LEAST_STRENGTH).sum())


def slopes(bias: float, own: np.ndarray, terms: np.ndarray, row: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Slopes of the logistic loss by the bias and by `own`, which has a term's weight and then its factors per row.

    The documents' terms are places in `own`; `row` tells whose each is.
    """
    n = len(labels)
    total = np.zeros((n, own.shape[1]), np.float32)
    present, first = np.unique(row, return_index=True)  # documents without terms have no sums
    if len(present):
        total[present] = np.add.reduceat(own[terms], first)
    squares = np.bincount(row, (own[:, 1:] ** 2).sum(1)[terms], n)
    raw = bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(1) - squares)
    error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / n
    pulls = np.column_stack([error, error[:, None] * total[:, 1:]]).astype(np.float32)
    slope = np.zeros_like(own)
    for k, start, end in zip(present, first, [*first[1:], len(row)], strict=True):
        slope[terms[start:end]] += pulls[k]  # a document's terms are distinct
    slope[:, 1:] -= own[:, 1:] * slope[:, :1]
    return error.sum(), slope


def fit(documents: TermLists, labels: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Fit by Adam on the logistic loss, first the telling terms, then all; without both labels, every score is
    their smoothed mean.

    A step changes only the terms of its batch, and everything is held once, in 32 bits.
    """
    mean = (labels.sum() + 1) / (len(labels) + 2)
    known, telling = frequent_terms(documents, labels) if 0 < labels.sum() < len(labels) else (np.zeros(0, np.int64), 0)
    column = np.full(HASH_SPACE, -1, np.int32)
    column[known] = np.arange(len(known))
    rng = np.random.default_rng(seed)
    bias = np.log(mean / (1 - mean))
    values = np.zeros((len(known), 1 + FACTORS), np.float32)  # a term's weight, then its factors
    values[:, 1:] = rng.normal(0, 0.01, (len(known), FACTORS))
    passes = max(PASSES, -(-FEWEST_STEPS * BATCH // max(1, len(documents))))
    steps = passes * -(-len(documents) // BATCH)
    for size in (telling, len(known)):
        if not size:
            continue
        present = documents.renamed(column, size)
        first, second = np.zeros((2, size, 1 + FACTORS), np.float32)
        places = np.zeros(size, np.int32)
        bias_first = bias_second = 0.0
        step = 0
        for _ in range(passes):
            order = rng.permutation(len(present))
            for start in range(0, len(order), BATCH):
                batch = order[start:start + BATCH]
                terms, row = present.rows(batch)
                places[terms] = 1
                used = np.flatnonzero(places)
                places[used] = np.arange(len(used))
                terms = places[terms]
                places[used] = 0
                by_bias, slope = slopes(bias, values[used], terms, row, labels[batch])
                rate = RATE * (1 - step / steps)
                step += 1
                warm = np.array([1 - 0.9 ** step, 1 - 0.99 ** step])
                bias_first += 0.1 * (by_bias - bias_first)
                bias_second += 0.01 * (by_bias ** 2 - bias_second)
                bias -= rate * (bias_first / warm[0]) / (np.sqrt(bias_second / warm[1]) + 1e-8)
                weak = used >= telling
                slope[:, 0] += np.where(weak, WEAK_PENALTY, 1e-5) * values[used, 0]
                slope[:, 1:] += np.where(weak, WEAK_PENALTY, 1e-4)[:, None] * values[used, 1:]
                first[used] += 0.1 * (slope - first[used])
                second[used] += 0.01 * (slope ** 2 - second[used])
                damping = np.where(weak, WEAK_DAMPING, 1e-8)[:, None]
                values[used] -= rate * (first[used] / warm[0]) / (np.sqrt(second[used] / warm[1]) + damping)
    return FactorizationMachine(column, float(bias), values[:, 0], values[:, 1:])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on the `toxic` labels of at most `rows` documents that aren't held out."""
    def start():
        return lambda ids, texts, marks: {"terms": [hashed_terms(t).astype("<i4").tobytes() for t in texts], "label": marks}

    found = map_columns(training_documents(docs, labels, "toxic", rows), start,
                        {"terms": pa.binary(), "label": pa.int32()}).toArrow()
    documents = TermLists.of([np.frombuffer(t.as_buffer(), "<i4") for t in found["terms"]])
    marks = found["label"].to_numpy().astype(float)
    del found
    return fit(documents, marks)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score) per row of `docs`; null and empty texts get the score of a text without known terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda ids, texts: {"doc_id": ids, "score": [shared.value.score(hashed_terms(t)) for t in texts]}

    return map_columns(id_and_bytes(docs), start, {"doc_id": pa.int64(), "score": pa.float64()})


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns as they are, whose text isn't rejected as toxic."""
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.value.score(hashed_terms(t.encode())))

    return docs.where(score(F.coalesce("text", F.lit(""))) < REJECT_FROM)


def query_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, read_table(spark, base_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
