"""Finding benchmark passages in training documents, a few changed words notwithstanding.

Both texts are read as lower-cased words.  A mask picks six words out of up to ten, and the hash of those
ignores the others, so a passage still gives equal hashes where some of its words were replaced.  Items too
short for a mask are found by the hash of all their words.  Documents are reduced to the places whose hash
occurs in the benchmark; those are joined to the benchmark's, and each place where a document and an item
line up is verified word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.llm.documents import id_and_text
from depotally.llm.expressions import indexes
from depotally.session import new_run_dir
from depotally.sources.catalog import read_table

MASK_WORDS = 10
# Pairs of successive words that count, of MASK_WORDS words, by their first word.
MASKS = (
    (0, 2, 4),
    (0, 2, 6),
    (0, 2, 8),
    (0, 3, 5),
    (0, 3, 7),
    (0, 5, 7),
)

# An overlap counts equal words and takes off DIFFERENT for each replaced one.  It is reported from
# LEAST_SCORE on, or if LEAST_SHARE of the item's words are equal, as in short or much edited items.
DIFFERENT = 3
LEAST_SCORE = 10
LEAST_SHARE = 0.75
# Fewer equal words than this are common language: they are reported, but no reason to leave a document out.
FEWEST_WORDS = 8

SECTION = 1000  # words of a document that are compared in one piece, with those an item may reach beyond
BROADCAST_PLACES = 1_000_000  # about 40 MB


def lower_words(text: Column) -> Column:
    """Array of the lower-cased runs of letters, digits and anything outside ASCII."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def windows(words: str) -> Column:
    """One row per word of the array: its place `at`, and `window` with it and those after it, null past the end."""
    return F.posexplode(F.arrays_zip(*[F.slice(words, F.lit(k + 1), F.size(words)) for k in range(MASK_WORDS)])).alias(
        "at", "window")


def next_word(k: int) -> Column:
    return F.col("window").getField(str(k))


def head(words: int) -> Column:
    """Hash of the window's first word, or of two for seeds of two `words` and more."""
    return F.when(next_word(min(words, 2) - 1).isNotNull(), F.xxhash64(*map(next_word, range(min(words, 2)))))


def seeds(words: int) -> list[Column]:
    """Hashes of the window's words: one per mask, or for fewer `words` that of the first so many."""
    picked = ([[at + k for at in mask for k in (0, 1)] for mask in MASKS] if words == MASK_WORDS else [range(words)])
    return [F.when(next_word(places[-1]).isNotNull(), F.xxhash64(*map(next_word, places))) for places in picked]


def overlap(document: Column, item: Column, shift: Column) -> Column:
    """(score, equal) of the item, moved by `shift` words, over the document: its best stretch's score, its equal words."""
    first = F.greatest(F.lit(0), -shift)
    size = F.greatest(F.least(F.size(item), F.size(document) - shift) - first, F.lit(0))
    same = F.zip_with(F.slice(item, first + 1, size), F.slice(document, first + shift + 1, size), lambda a, b: a == b)

    def add(state: Column, equal: Column) -> Column:
        now = F.greatest(F.lit(0), state["now"] + F.when(equal, 1).otherwise(-DIFFERENT))
        return F.struct(now.alias("now"), F.greatest(state["score"], now).alias("score"),
                        (state["equal"] + equal.cast("int")).alias("equal"))

    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("score"), F.lit(0).alias("equal"))
    return F.aggregate(same, start, add)


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, first_word, equal_words) per document and benchmark item that it repeats.

    `score` is the overlap's number of equal words less DIFFERENT for each replaced one; `first_word`
    is where the item's first word lies in the document, below 0 if cut off.  Items of under
    MASK_WORDS words are found where all their words are repeated, even if it is a single one.  Null
    and empty texts have no overlaps.  Repeated rows count once; rows without an id can't be reported
    and are passed over.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "decontamination")
    (benchmark.select("item_id", lower_words(F.coalesce("text", F.lit(""))).alias("item"))
     .where(F.col("item_id").isNotNull() & (F.size("item") > 0)).write.parquet(f"{folder}/items"))
    items = spark.read.parquet(f"{folder}/items")
    words = F.least(F.size("item"), F.lit(MASK_WORDS))
    lengths = [r.words for r in items.select(words.alias("words")).distinct().collect()] or [MASK_WORDS]
    places = [items.where(words == n).select("item_id", words.alias("words"), windows("item"))
              .select("item_id", "words", F.col("at").alias("item_at"), head(n).alias("head"),
                      F.explode(F.array(*seeds(n))).alias("seed")).where("seed is not null") for n in lengths]
    reduce(DataFrame.union, places).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")

    # Up to BROADCAST_PLACES of the benchmark's places go to every task, so the documents' many seeds stay where they
    # are, and most aren't even made, as no item has their first words.  With more, Spark shuffles both sides by seed.
    few = places.count() <= BROADCAST_PLACES
    known = id_and_text(docs.where(F.col("doc_id").isNotNull()))
    own = known.select("doc_id", lower_words(F.col("text")).alias("words")).select("doc_id", windows("words"))

    def meeting(lengths: list[int]) -> DataFrame:
        """Places of documents and of items with so many words that have a seed in common."""
        wanted = places.where(F.col("words").isin(lengths))
        near = own.withColumn("head", head(min(lengths)))
        if few:
            near = near.join(F.broadcast(wanted.select("head").distinct()), "head", "left_semi")
            wanted = F.broadcast(wanted)
        made = near.select("doc_id", "at", F.explode(F.array(*[seed for n in lengths for seed in seeds(n)])).alias("seed"))
        return made.join(wanted, "seed")

    groups = [n for n in lengths if n == 1], [n for n in lengths if n > 1]
    (reduce(DataFrame.union, [meeting(group) for group in groups if group])
     .select("doc_id", "item_id", "words", (F.col("at") - F.col("item_at")).alias("shift"))
     # Of a short item, which may be a common word, one place is enough.
     .groupBy("doc_id", "item_id", F.when(F.col("words") == MASK_WORDS, F.col("shift")).alias("apart"))
     .agg(F.min("shift").alias("shift")).drop("apart").write.parquet(f"{folder}/aligned"))
    aligned = spark.read.parquet(f"{folder}/aligned")
    longest = items.agg(F.max(F.size("item"))).first()[0] or 0
    sections = (known.join(aligned.select("doc_id").distinct(), "doc_id", "left_semi")
                .select("doc_id", lower_words(F.col("text")).alias("all"))
                .select("doc_id", F.posexplode(F.transform(indexes(F.ceil(F.size("all") / SECTION)), lambda s: F.slice(
                    "all", s * SECTION + 1, F.lit(SECTION + longest)))).alias("section", "near")))
    scored = (aligned.withColumn("section", F.floor(F.greatest("shift", F.lit(0)) / SECTION).cast("int"))
              .join(items, "item_id").join(sections, ["doc_id", "section"])
              .select("doc_id", "item_id", F.size("item").alias("words"), F.col("shift").alias("first_word"),
                      overlap(F.col("near"), F.col("item"), F.col("shift") - F.col("section") * SECTION).alias("overlap")))
    enough = (F.col("overlap.score") >= LEAST_SCORE) | (F.col("overlap.equal") >= LEAST_SHARE * F.col("words"))
    return (scored.where(enough)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("overlap.score", "first_word", "overlap.equal")).alias("best"))
            .select("doc_id", "item_id", "best.score", "best.first_word", F.col("best.equal").alias("equal_words")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns as they are, that don't share FEWEST_WORDS words or more with a benchmark item."""
    leaks = find_overlaps(docs, benchmark).where(F.col("equal_words") >= FEWEST_WORDS).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def query_benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that repeats a benchmark passage, with the item and the extent."""
    return find_overlaps(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
