from __future__ import annotations

from itertools import permutations

from depotally.llm.filter_audit import audit_filters, later_copies
from tests.llm.rows import ODD_DOCUMENTS, documents
from tests.helpers import assert_same_rows
from pyspark.sql import functions as F

WHITE = " \t\n\r\x0b\x0c"


def split_words(text):
    for c in WHITE[1:]:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def plain_failures(rows):
    """(part, failed letters, id) per row, each filter stated anew."""
    found = []
    for doc_id, text, lang in rows:
        text = text or ""
        words = split_words(text)
        failed = set()
        if len(words) < 200:
            failed.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            failed.add("B")
        if 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text):
            failed.add("C")
        if any(c in "#$%&*|" for c in text):
            failed.add("D")
        if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows):
            failed.add("E")
        found.append((lang or "", failed, doc_id))
    return found


def plain_audit(rows, labels):
    found = plain_failures(rows)
    orders = ["".join(o) for o in permutations("ABCDE")]
    out, credit = [], {}
    for part in {p for p, _, _ in found}:
        own = [(f, i) for p, f, i in found if p == part]
        for order in orders:
            gone = [False] * len(own)
            for step, letter in enumerate(order, 1):
                fails = [letter in f for f, _ in own]
                removed = [k for k, bad in enumerate(fails) if bad and not gone[k]]
                redundant = sum(bad and gone[k] for k, bad in enumerate(fails))
                for k in removed:
                    gone[k] = True
                credit[part, letter] = credit.get((part, letter), 0) + len(removed)
                out.append([part, order, step, gone.count(False), len(removed), redundant,
                            sum(f == {letter} for f, _ in own),
                            sum(labels.get(own[k][1], (0, 0))[0] == 1 for k in removed),
                            sum(labels.get(own[k][1], (0, 0))[1] == 1 for k in removed)])
    return [(*row, credit[row[0], row[1][row[2] - 1]]) for row in out]


def test_equals_step_by_step_filtering(spark):
    long_text = " ".join(f"w{k}" for k in range(220))
    texts = [long_text, long_text + " #", "W" * 40 + long_text, "same " * 300, "short", "short", "SHORT $", None, "",
             long_text, "same " * 300, " \t\x0b\n", "ümlaut " * 30 + "A"]
    rows = [(k * 3 % 29, t, ("en", "de", None, "")[k % 4]) for k, t in enumerate(texts * 2)]
    rows += [(5, "short", "en"), (5, "short", "en"), (None, "short", "de")]
    labels = {i: (k % 2, k % 3 == 0) for k, (i, _, _) in enumerate(rows) if i is not None}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "doc_id long, text string, lang string, failures int, part string")
    marks = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(1000, 1, None), (None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    assert_same_rows(audit_filters(docs, marks).collect(), plain_audit(rows, labels))


def test_odd_and_empty_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    report = audit_filters(documents(spark), labels)
    assert {r.kept + r.removed for r in report.where("step = 1").collect()} == {len(ODD_DOCUMENTS)}
    assert audit_filters(documents(spark, []), labels).count() == 0


def test_many_copies(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("en").alias("part"),
                                    F.lit(1).cast("long").alias("text_hash"),
                                    F.when(F.col("id") % 7 == 0, F.col("id").cast("string")).otherwise("copy").alias("text"))
    # all hashes are equal here, so only the texts tell copies apart; id 1 is the first copy
    assert {r.doc_id for r in later_copies(rows).collect()} == {i for i in range(2, 5000) if i % 7}
