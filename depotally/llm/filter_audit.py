"""How text filters interact: what each removes alone, after others, and on average over all orders.

Each filter's failing documents are found once.  A document's failures form a set of bits, and documents
are counted per set, so that every order of the filters follows from a few counts per part of the corpus.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.llm.documents import map_columns
from depotally.session import new_run_dir
from depotally.sources.catalog import read_table

# The filters, by letter, in the order of their bits.
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = FILTERS = "ABCDE"
FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOL_BYTES = b"#$%&*|"

CAPITAL_BYTES = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first


def bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def own_failures(text: bytes) -> int:
    """Bits of the filters that `text` fails by itself; its words are runs of anything but ASCII white space."""
    words = text.split()
    characters = len(text.translate(None, CONTINUATION_BYTES))
    capitals = len(text) - len(text.translate(None, CAPITAL_BYTES))
    return (bit(SHORT) * (len(words) < FEWEST_WORDS)
            | bit(REPETITIVE) * (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words))
            | bit(CAPITALS) * (100 * capitals > MOST_CAPITALS_PERCENT * characters)
            | bit(SYMBOLS) * (len(text.translate(None, SYMBOL_BYTES)) < len(text)))


def later_copies(rows: DataFrame) -> DataFrame:
    """The rows (doc_id, part, text_hash, text) whose text a smaller doc_id has too.

    Copies are first reduced to their smallest id where they are read, so a text that fills a third of the
    table sends one row per task.  That side is stored: with its size known, Spark broadcasts it if it's
    small and splits a text's rows over several tasks if they are many.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "later_copies")
    (rows.groupBy("text_hash", "text").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
     .where("first_id < last_id").drop("last_id").write.parquet(path))
    firsts = spark.read.parquet(path)
    same = [rows[c] == firsts[c] for c in ("text_hash", "text")]
    return rows.join(firsts, [*same, firsts.first_id < rows.doc_id], "left_semi")


def failure_sets(docs: DataFrame, part: str = "lang") -> DataFrame:
    """(doc_id, part, failures, documents) per document, `failures` being the bits of the filters it fails.

    A null text is an empty one and a null part is ''.  Rows with equal id, part and text become one row
    that counts them all in `documents`; none of them is a copy of the others, as no id is smaller.  A row
    without an id is a copy of nothing.  Other columns are ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "part", F.xxhash64("text").alias("text_hash"), "text")

    def start():
        return lambda ids, parts, hashes, texts: {
            "doc_id": ids, "part": parts, "text_hash": hashes, "failures": [own_failures(t) for t in texts]}

    own = map_columns(rows.withColumn("text", F.col("text").cast("binary")), start, {
        "doc_id": pa.int64(), "part": pa.string(), "text_hash": pa.int64(), "failures": pa.int32()})
    copies = later_copies(rows).select("doc_id", "part", "text_hash", F.lit(bit(COPY)).alias("failures"))
    return (own.withColumn("documents", F.lit(1)).unionByName(copies.withColumn("documents", F.lit(0)))
            .groupBy("doc_id", "part", "text_hash")
            .agg(F.bit_or("failures").alias("failures"), F.sum("documents").alias("documents")).drop("text_hash"))


def audit_orders(sets: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter removes there.

    `sets` has (part, failures, documents, good, toxic), the last three being numbers of documents.
    Returns (part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    shapley); a part has a row for every step of every order, also where nothing is removed.
    """
    steps = [F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(k + 1).alias("step"),
                      F.lit(sum(map(bit, order[:k]))).alias("before"), F.lit(bit(letter)).alias("own"))
             for order in permutations(FILTERS) for k, letter in enumerate(order)]
    counts = (sets.groupBy("part", "failures").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])
              .select("*", F.inline(F.array(*steps))))
    failures, before, own = F.col("failures"), F.col("before"), F.col("own")
    fails, gone = failures.bitwiseAND(own) != 0, failures.bitwiseAND(before) != 0
    # A document is removed by whichever of its failures comes first: by each in an equal share of the orders.
    share = F.lit(factorial(len(FILTERS))) / F.bit_count("failures")

    def total(condition, value="documents"):
        return F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")

    return counts.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(failures == own).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("documents") * share.cast("long")).otherwise(0)).cast("long").alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """`audit_orders` over `docs`, counting documents that `labels` marks as good or toxic.

    A document with several label rows is good or toxic if one of them says so; null labels say nothing.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = failure_sets(docs, part).join(marks, "doc_id", "left")
    return audit_orders(marked.select(
        "part", "failures", "documents",
        *[(F.col("documents") * F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ("good", "toxic")]))


def query_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of all documents by language."""
    return audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
