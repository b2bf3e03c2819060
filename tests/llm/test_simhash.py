from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from depotally.llm import simhash
from depotally.llm.connected import smallest_reachable
from tests.llm.rows import ODD_DOCUMENTS, documents


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values: list[int], linked) -> list[int]:
    """Smallest index that links lead to, by comparing all pairs."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if linked(values[i], values[j]) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def near(a: int, b: int) -> bool:
    return (a ^ b).bit_count() <= 2


def test_fingerprints(spark):
    found = {(r.doc_id, r.fingerprint % 2 ** 64) for r in simhash.fingerprints(documents(spark)).collect()}
    assert found == {(i, plain_fingerprint(t)) for i, t in ODD_DOCUMENTS}


@pytest.mark.parametrize("total", [300, 10 ** 9])
def test_links_join_everything_within_two_bits(spark, total):
    rng = random.Random(total)
    values = [0, 2 ** 64 - 1]
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 9)):
            values.append(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    values = sorted(set(values), key=simhash.signed)
    parts = simhash.choose_parts(np.array(values, np.uint64), total)
    assert sum(p.threshold + 1 for p in parts) == 3
    table = spark.createDataFrame([(simhash.signed(v),) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in smallest_reachable(simhash.near_links(table, parts)).collect()}
    expected = groups_of(values, near)
    assert [roots.get(simhash.signed(v), simhash.signed(v)) for v in values] == [
        simhash.signed(values[k]) for k in expected]


def test_long_chains(spark):
    links = [(k, k + 1) for k in range(200)] + [(1000, k) for k in range(1001, 1100)] + [(5, 5)]
    random.Random(1).shuffle(links)
    roots = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {k: 0 for k in range(1, 201)} | {k: 1000 for k in range(1001, 1100)}


def test_groups_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = sorted((r.doc_id, r.text) for r in docs.collect())
    expected = groups_of([plain_fingerprint(t) for _, t in rows], near)
    found = {r.doc_id: r for r in simhash.query_simhash_duplicates(spark, sf001).collect()}
    for (doc_id, text), root in zip(rows, expected, strict=True):
        assert found[doc_id].fingerprint == f"{plain_fingerprint(text):016x}"
        assert found[doc_id].component_id == rows[root][0]
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {rows[k][0] for k in set(expected)}


def test_odd_and_empty_tables(spark):
    found = simhash.near_duplicates(documents(spark)).collect()
    assert len(found) == len(ODD_DOCUMENTS)
    assert {r.component_id for r in found if r.fingerprint == 0} == {2}
    assert simhash.near_duplicates(documents(spark, []).limit(0)).count() == 0
    assert simhash.without_near_duplicates(documents(spark)).where("doc_id = 4").count() == 1
