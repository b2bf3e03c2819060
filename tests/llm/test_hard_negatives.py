from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotally.llm import hard_negatives
from depotally.llm.hard_negatives import mine_hard_negatives
from tests.helpers import assert_same_rows

TABLE = "vec_id long, embedding array<float>, label int, id string, leaf int, score double"


def plain(rows, every):
    """The same search by comparing every anchor with every row."""
    known = {}
    for i, vector, label in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        own = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        known[i] = min(own, known.get(i, own))
    out = []
    for a, (label, own) in known.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(own, v)), i, m) for i, (m, v) in known.items() if i != a)
        for score, p, _ in [s for s in scores if s[2] == label][:5]:
            fit = [s for s in scores if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:3]
            out += [(a, p, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return out


def mined(spark, rows, every):
    table = spark.createDataFrame([(i, v, m, "x", 3, 0.5) for i, v, m in rows], TABLE)
    return mine_hard_negatives(table, F.col("id") % every == 0).collect()


@pytest.mark.parametrize("together", [50_000, 60])
def test_equals_plain_search(spark, monkeypatch, together):
    monkeypatch.setattr(hard_negatives, "ROWS_TOGETHER", together)
    monkeypatch.setattr(hard_negatives, "ANCHORS_TOGETHER", together // 10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that leaves lie in several tasks
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (12, 6))
    rows = [(i, [float(x) for x in centres[rng.integers(12)] + rng.normal(0, 0.2, 6)], int(rng.integers(0, 4))) for i in range(900)]
    rows += [(i, rows[5][1], i % 4) for i in range(900, 1300)]  # many copies of one vector
    try:
        found = mined(spark, rows, 10)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) > 500
    assert_same_rows(found, plain(rows, 10))


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [0.9, 0.5], 1), (2, [0.8, 0.2], 2), (2, [0.8, 0.2], 2), (3, [0.7], 2), (4, [], 2),
            (5, None, 1), (6, [1.0, None], 1), (7, [1.0, math.nan], 2), (8, [math.inf, 1.0], 2), (None, [1.0, 0.5], 2),
            (9, [1.0, 0.5], None), (10, [-1.0, 0.0], 1), (11, [0.6, 0.3], 3), (12, [0.6, 0.3], 2), (20, [0.0, 0.0], 3)]
    found = mined(spark, rows, 10)
    assert found
    assert_same_rows(found, plain(rows, 10))
    assert mined(spark, [], 10) == [] and mined(spark, [(1, None, 1)], 10) == []


def test_search_passes_over_far_leaves():
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 2000, (30, 8))
    vectors = np.floor(np.concatenate([c + rng.normal(0, 20, (40, 8)) for c in centres]))
    tree, leaves = hard_negatives.grow(vectors)
    lengths = np.sqrt((vectors ** 2).sum(1))
    for node, places, nearest, away in hard_negatives.routes(tree, vectors):
        for k in np.unique(nearest):
            own = nearest == k
            node.near[:, k], node.far[:, k] = away[own].min(0), away[own].max(0)
            node.shortest[k], node.longest[k] = lengths[places[own]].min(), lengths[places[own]].max()
    anchors = vectors[::40]
    scores = anchors @ vectors.T
    low = np.sort(scores, 1)[:, -5].astype(float)
    high = np.full(len(anchors), 1e15)
    searched = {(leaf, k) for leaf, places in hard_negatives.leaves_to_search(tree, anchors, low, high) for k in places}
    own_leaf = hard_negatives.leaves_of(tree, vectors)
    needed = {(own_leaf[i], k) for k in range(len(anchors)) for i in np.flatnonzero(scores[k] >= low[k])}
    assert needed <= searched and len(searched) < 0.6 * leaves * len(anchors)
