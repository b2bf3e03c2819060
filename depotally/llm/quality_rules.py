"""Quality rules for documents, run as a cascade that stops at the first rule broken.

The order matters for time only: every rule is tried on a sample, which shows
how long it takes and how many documents it rejects, and the rules that reject
most per second come first.  Rules are column expressions inside one CASE, so a
document's later rules aren't worked out once one has rejected it.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.llm.documents import id_and_text
from depotally.llm.expressions import let, total, white_space_words
from depotally.session import new_run_dir
from depotally.sources.catalog import read_table

WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]"
FEWEST_WORDS = 20
REPEATED_PERCENT = 30

# Documents on which the rules are timed; they influence the rules' order only.
SAMPLE = 2000


def joined(hashes: Column, apart: int) -> Column:
    """Hashes of each element together with the one `apart` places on."""
    size = F.greatest(F.size(hashes) - apart, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), size), F.slice(hashes, F.lit(apart + 1), size),
                      lambda one, other: F.xxhash64(one, other))


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of WINDOW_WORDS words found twice or more in the array `words`.

    Runs of four words are hashed first; only if one repeats can a run of eight.
    """
    def covered(hashes: Column) -> Column:
        places = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        repeats = let(F.array_sort(places), lambda s: F.filter(s, lambda x, i: (
            (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"]))))
        starts = F.array_sort(F.transform(repeats, lambda x: x["at"]))
        return let(starts, lambda s: total(F.transform(s, lambda at, i: F.least(
            F.lit(WINDOW_WORDS), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW_WORDS))))))

    def repeats(hashes: Column) -> Column:
        return F.size(F.array_distinct(hashes)) < F.size(hashes)

    none = F.lit(0).cast("long")
    pairs = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: joined(h, 1))
    return let(let(pairs, lambda h: joined(h, 2)), lambda fours: F.when(
        repeats(fours), let(joined(fours, 4), lambda h: F.when(repeats(h), covered(h)).otherwise(none))).otherwise(none))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda own: (F.size(own) - F.size(F.array_distinct(own))).cast("long"))


def stutters(words: Column) -> Column:
    """Words that equal the word before them."""
    size = F.greatest(F.size(words) - 1, F.lit(0))
    return F.size(F.filter(F.zip_with(F.slice(words, F.lit(1), size), F.slice(words, F.lit(2), size),
                                      lambda one, other: one == other), lambda same: same))


class Rule(NamedTuple):
    name: str
    broken: Column  # over the columns text and words


def share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


RULE_LIMITS = {
    "symbols_per_word": 0.2,
    "exclamations_per_word": 0.3,
    "capitals_per_character": 0.4,
    "repeated_lines_per_line": 0.5,
    "characters_per_word": 25,
    "stutters_per_word": 0.3,
}


def rules() -> list[Rule]:
    """The rules that judge a document beyond its length and repeated runs."""
    text, n_words = F.col("text"), F.size("words")
    return [
        Rule("symbols_per_word", share(F.regexp_count(text, F.lit(SYMBOLS)), n_words) > RULE_LIMITS["symbols_per_word"]),
        Rule("exclamations_per_word", share(F.regexp_count(text, F.lit("[!?]")), n_words) > RULE_LIMITS["exclamations_per_word"]),
        Rule("capitals_per_character",
             share(F.regexp_count(text, F.lit("[A-Z]")), F.length(text)) > RULE_LIMITS["capitals_per_character"]),
        Rule("repeated_lines_per_line",
             share(repeated_lines(text), F.size(F.split(text, "\n"))) > RULE_LIMITS["repeated_lines_per_line"]),
        Rule("characters_per_word", share(F.length(text), n_words) > RULE_LIMITS["characters_per_word"]),
        Rule("stutters_per_word", share(stutters(F.col("words")), n_words) > RULE_LIMITS["stutters_per_word"]),
    ]


def with_words(docs: DataFrame) -> DataFrame:
    return id_and_text(docs).withColumn("words", white_space_words(F.col("text")))


def order_rules(docs: DataFrame, given: list[Rule], rows: int = SAMPLE) -> list[Rule]:
    """`given` by documents rejected per second, measured on about `rows` documents spread by hash."""
    spark = docs.sparkSession
    sample_path = f"{new_run_dir(spark, 'quality_rules')}/sample"
    id_and_text(docs).where(F.xxhash64("doc_id") % 16 == 0).limit(rows).write.parquet(sample_path)
    sample = with_words(spark.read.parquet(sample_path))

    def tried(rule: Rule) -> tuple[float, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.avg(rule.broken.cast("double"))).first()[0]
        return time.perf_counter() - began, rejected or 0.0

    tried(given[0])  # the first run also starts the executors' readers
    worth = {}
    for rule in given:
        seconds, rejected = tried(rule)
        worth[rule.name] = rejected / seconds
    return sorted(given, key=lambda rule: -worth[rule.name])


def judge(docs: DataFrame, ordered: list[Rule]) -> DataFrame:
    """Measures of each row of `docs` and whether the document is good enough to keep.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (too
    short, or too many words in repeated runs) and kept (neither that nor any rule broken).  Null and
    empty texts have no words and fail.  Repeated rows and null ids are kept as they are.
    """
    measured = with_words(docs).select(
        "doc_id", "text", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    kept = F.when(failed, False)
    for rule in ordered:
        kept = kept.when(rule.broken, False)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), kept.otherwise(True).alias("kept"))


def query_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes all rules."""
    docs = read_table(spark, base_dir, "documents")
    return judge(docs, order_rules(docs, rules()))
