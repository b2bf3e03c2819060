from __future__ import annotations

from itertools import combinations

import numpy as np

from depotally.llm.labelled import held_out
from depotally.llm.toxicity import TermLists, fit, fit_toxicity, hashed_terms, query_toxicity, score_toxicity
from tests.llm.rows import ODD_DOCUMENTS, documents


def test_words_that_tell_only_together():
    rng = np.random.default_rng(1)
    texts, labels = [], []
    for _ in range(2400):
        a, b = rng.integers(0, 2, 2)  # each of the four words is as frequent under either label
        words = [("mora", "tesk")[a], ("vilt", "drun")[b], *(f"w{k}" for k in rng.integers(0, 200, 12))]
        texts.append(hashed_terms(" ".join(words).encode()))
        labels.append(float(a == b))
    model = fit(TermLists.of(texts[:1600]), np.array(labels[:1600]))
    right = [(model.score(d) > 0.5) == label for d, label in zip(texts[1600:], labels[1600:], strict=True)]
    assert np.mean(right) > 0.95


def test_one_label_only():
    model = fit(TermLists.of([hashed_terms(b"some words")] * 8), np.zeros(8))
    assert abs(model.score(hashed_terms(b"some words")) - 0.1) < 1e-9


def test_scores_equal_a_sum_over_all_pairs(spark):
    texts = ["good bread", "bad bread", "", "good soup bad", None] * 6
    docs = documents(spark, list(enumerate(texts)))
    labels = spark.createDataFrame([(k, int("bad" in (t or ""))) for k, t in enumerate(texts)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert len(model.weights)
    for row in score_toxicity(docs, model).collect():
        used = [model.column[t] for t in hashed_terms((texts[row.doc_id] or "").encode()) if model.column[t] >= 0]
        raw = model.bias + sum(float(model.weights[t]) for t in used) + sum(
            float(np.dot(model.factors[a], model.factors[b])) for a, b in combinations(used, 2))
        assert abs(row.score - 1 / (1 + np.exp(-raw))) < 1e-5


def test_odd_documents_and_tables(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (4, 1), (4, 0), (7, 7)], "doc_id long, toxic int")
    for marks in (labels, labels.limit(0)):
        model = fit_toxicity(documents(spark), marks)
        scores = score_toxicity(documents(spark), model).collect()
        assert len(scores) == len(ODD_DOCUMENTS) and all(0 <= r.score <= 1 for r in scores)
        assert score_toxicity(documents(spark, []), model).count() == 0
    assert fit_toxicity(documents(spark, []), labels).score(hashed_terms(b"any")) == 0.5


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where(held_out())
    rows = query_toxicity(spark, sf01).join(labels, "doc_id").collect()
    assert all(r.held_out for r in rows)
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.93
