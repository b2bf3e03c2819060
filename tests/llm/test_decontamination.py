from __future__ import annotations

import random

from depotally.llm import decontamination
from tests.llm.rows import ODD_DOCUMENTS, documents


def best_score(document: list[str], item: list[str]) -> int:
    """Best stretch over all ways to lay the item over the document."""
    best = 0
    for shift in range(-len(item), len(document)):
        now = 0
        for k, word in enumerate(item):
            if 0 <= k + shift < len(document):
                now = max(0, now + (1 if document[k + shift] == word else -decontamination.DIFFERENT))
                best = max(best, now)
    return best


def equal_share(document: list[str], item: list[str]) -> float:
    """Largest share of the item's words that are equal, over all ways to lay it over the document."""
    return max(sum(0 <= k + shift < len(document) and document[k + shift] == word for k, word in enumerate(item))
               for shift in range(-len(item), len(document))) / len(item)


def test_overlaps_equal_a_plain_comparison(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    items = {k: rng.choices(vocabulary, k=rng.randint(12, 50)) for k in range(30)}
    rows, sure = [], set()
    for doc_id in range(300):
        words = rng.choices(vocabulary, k=rng.randint(5, 80))
        if doc_id % 2:
            item_id = rng.randrange(30)
            passage = list(items[item_id])
            if doc_id % 4 == 1:
                passage[rng.randrange(len(passage))] = "changed"
            sure.add((doc_id, item_id))
            words[3:3] = passage
        rows.append((doc_id, ", ".join(words).upper()))
    benchmark = spark.createDataFrame([*((k, " ".join(w)) for k, w in items.items()), (77, None), (None, "x " * 20), (78, "a b")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_overlaps(documents(spark, rows), benchmark).collect()}
    assert sure <= found.keys()
    texts = {i: t.lower().split(", ") for i, t in rows}
    for (doc_id, item_id), score in found.items():
        assert score == best_score(texts[doc_id], items[item_id])
        assert score >= decontamination.LEAST_SCORE or equal_share(texts[doc_id], items[item_id]) >= 0.75


def test_short_and_much_edited_items(spark):
    def words(name: str, n: int, every: int = 0) -> str:
        return " ".join("changed" if every and k % every == 0 else f"{name}{k}" for k in range(1, n + 1))

    items = [(n, words(f"i{n}x", n)) for n in (1, 2, 7, 11, 12, 15, 30)]
    rows = [(n, f"before {text} after") for n, text in items]
    rows += [(100 + n, text) for n, text in items]
    rows += [(215, items[5][1].replace("i15x5 ", "other ").replace("i15x10 ", "other ")),
             (230, f"before {words('i30x', 30, 5)} after"), (212, f"before {items[4][1].replace('i12x1 ', 'other ')} after"),
             (300, " ".join(items[2][1].split()[:6])), (301, f"{items[3][1]} " * 2000)]
    found = decontamination.find_overlaps(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    expected = {(n + more, n) for n, _ in items for more in (0, 100)} | {(215, 15), (230, 30), (212, 12), (301, 11)}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_recall_of_edited_items(spark):
    """Items of any length from the mask's on are found with up to a quarter of their words replaced."""
    rng = random.Random(8)
    items, rows = [], []
    for n in (5, 7, 9, *range(10, 17), 20, 50):
        replaced = n // 4 if n >= decontamination.MASK_WORDS else 0
        for k in range(300):
            words = [f"v{rng.randrange(5000)}" for _ in range(n)]
            items.append((n * 1000 + k, " ".join(words)))
            for at in rng.sample(range(n), replaced):
                words[at] = "other"
            rows.append((n * 1000 + k, " ".join(["before", *words, "after"])))
    found = decontamination.find_overlaps(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    own = [r.doc_id // 1000 for r in found.collect() if r.doc_id == r.item_id]
    assert {n for n in {i // 1000 for i, _ in items} if own.count(n) < 270} == set()


def test_common_words_leave_no_document_out(spark):
    docs = documents(spark, [(k, f"the text number {k} of all the rest") for k in range(20)] + [(99, " ".join("abcdefghijkl"))])
    benchmark = spark.createDataFrame([(1, "the"), (2, "of all the"), (3, " ".join("abcdefghijkl"))], "item_id long, text string")
    assert decontamination.find_overlaps(docs, benchmark).count() == 41
    assert {r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()} == set(range(20))


def test_table(spark, sf001):
    docs, benchmark = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    passages = [(r.item_id, r.text) for r in benchmark.collect()]
    holding = {r.doc_id for r in docs.collect() if any(p and p in r.text for _, p in passages)}
    found = {r.doc_id for r in decontamination.query_benchmark_overlaps(spark, sf001).collect()}
    assert holding and found == holding
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - len(holding)


def test_odd_and_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "word " * 30), (1, "word " * 30)], "item_id long, text string")
    docs = documents(spark)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_overlaps(docs, benchmark).collect()} == {(7, 1)}
    assert decontamination.without_benchmark(docs, benchmark).count() == len(ODD_DOCUMENTS) - 1
    assert decontamination.find_overlaps(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_overlaps(docs, benchmark.limit(0)).count() == 0
