from __future__ import annotations

import random
import re
from collections import Counter

from depotally.llm.quality_rules import judge, order_rules, query_quality_rules, rules
from tests.llm.rows import ODD_DOCUMENTS, documents


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(4)
    rows = [*ODD_DOCUMENTS, *((100 + k, "".join(rng.choices(["a ", "b ", "c\n", "#|", "\t", "é "], k=rng.randint(0, 90))))
                              for k in range(150))]
    found = sorted(((r.doc_id, *r[1:7]) for r in judge(documents(spark, rows), rules()).collect()), key=str)
    assert found == sorted(((i, *measures(t)) for i, t in rows), key=str)


def test_order_of_rules_never_changes_the_verdict(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    ordered = order_rules(docs, rules())
    assert sorted(r.name for r in ordered) == sorted(r.name for r in rules())
    verdicts = [{(r.doc_id, r.kept) for r in judge(docs, own).collect()} for own in (ordered, ordered[::-1])]
    assert verdicts[0] == verdicts[1]


def test_verdicts_follow_the_labels(spark, sf01):
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = [r for r in query_quality_rules(spark, sf01).collect() if r.doc_id in good]
    wrongly_rejected = [r for r in rows if good[r.doc_id] and not r.kept and not r.base_failed]
    missed = [r for r in rows if not good[r.doc_id] and r.kept]
    assert not wrongly_rejected and len(missed) < 0.1 * len(rows)


def test_empty_table(spark):
    none = documents(spark, []).limit(0)
    assert judge(none, order_rules(none, rules())).count() == 0
