"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Finding all fingerprints within a distance follows the general pigeonhole
principle: when the 64 bits are divided into parts with thresholds that add up
to `distance - parts + 1`, two fingerprints within the distance are within its
threshold in at least one part.  Bits that vary together go into the same part.
Boundaries and thresholds are chosen by dynamic programming on the numbers of
candidates that they would give, estimated from a sample; a threshold of -1
leaves a part out, 0 asks for equal bits, 1 allows one different bit.  The principle
is applied again to the bits outside the part: divided into distance + 1 slices,
one of them must be equal too.  Keys of both are long enough that unrelated
documents hardly ever meet, however many there are.

Fingerprints that meet in no part have no near duplicate.  The others are
verified: two fingerprints differ in two bits at most exactly if changing one
bit at most in each can make them equal.  So each candidate is sent to its 65
such values, and those that meet there are linked to the smallest one.  This
takes as many rows for a group of a million near copies as for a million pairs,
and no pairs are listed.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.llm.connected import smallest_reachable
from depotally.llm.documents import id_and_bytes, map_columns
from depotally.session import new_run_dir
from depotally.sources.catalog import read_table

SHINGLE_WORDS = 3
DISTANCE = 2
HASH_SEED = 42
BITS = 64

# Fingerprints from which candidate counts are estimated, chosen by hash.
# They decide how fast the search is, never what it finds.
SAMPLE = 4_000
BOUNDARY_STEP = 8
# Probing a key takes this many times the work of a row of the verification: it is grouped, looked up and merged again.
KEY_COST = 4

LOWER = bytes(range(256)).lower()
BYTE_BITS = np.array([[value >> bit & 1 for bit in range(8)] for value in range(256)])


def fingerprint(text: bytes, words_in_shingle: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is in over half of the shingles' hashes; 0 for a text without words."""
    import xxhash

    words = text.translate(LOWER).split()
    if not words:
        return 0
    if len(words) > words_in_shingle:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(words_in_shingle))))
    else:
        shingles = [b" ".join(words)]
    count = max(1, len(words) - words_in_shingle + 1)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), "<u8", count)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(columns[:, k], minlength=256) @ BYTE_BITS for k in range(8)])
    return sum(1 << bit for bit in np.flatnonzero(2 * set_bits > count).tolist())


def fingerprints(docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) per row; the 64 bits are held in a signed long."""
    def start():
        def run(ids: list, texts: list[bytes]) -> dict[str, list]:
            values = np.array([fingerprint(t, words_in_shingle) for t in texts], np.uint64)
            return {"doc_id": ids, "fingerprint": values.view(np.int64)}
        return run

    return map_columns(id_and_bytes(docs), start, {"doc_id": pa.int64(), "fingerprint": pa.int64()})


class Part(NamedTuple):
    bits: tuple[int, ...]
    threshold: int


def correlated_order(values: np.ndarray) -> list[int]:
    """The 64 bits in an order in which each follows the one it varies with most."""
    bits = (values[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(float)
    bits -= bits.mean(0)
    norms = np.maximum(np.linalg.norm(bits, axis=0), 1e-9)
    related = np.abs(bits.T @ bits / np.outer(norms, norms))
    order = [0]
    while len(order) < BITS:
        left = [b for b in range(BITS) if b not in order]
        order.append(max(left, key=lambda b: (related[order[-1], b], -b)))
    return order


def share_meeting(values: np.ndarray, bits: int, total: int) -> float:
    """Estimated share of `total` fingerprints that have a key, of so many bits, in common with another.

    `values` are the sample's keys.  Partners seen in the sample are scaled up; chance adds others.
    """
    counts = np.unique(values, return_counts=True)[1]
    partners = (counts - 1) * (total / max(1, len(values))) + total * 0.5 ** bits
    return float((counts * -np.expm1(-partners)).sum() / max(1, len(values)))


def part_masks(bits: tuple[int, ...], threshold: int, order: list[int], distance: int = DISTANCE) -> list[tuple[int, ...]]:
    """Bits of each key by which fingerprints within `threshold` in the part, and within `distance` in all, can meet."""
    rest = [b for b in order if b not in bits]
    slices = [rest[k::distance + 1] for k in range(distance + 1)]
    return [(*(b for b in bits if b != left_out), *own) for left_out in (bits if threshold else (None,)) for own in slices]


def choose_parts(values: np.ndarray, total: int, distance: int = DISTANCE) -> list[Part]:
    """Parts and thresholds with the least estimated work for `total` distinct fingerprints.

    Work is counted in rows of the verification: KEY_COST for each key that a fingerprint is probed
    with, and 65 for a fingerprint that meets another one.
    """
    order = correlated_order(values) if len(values) else list(range(BITS))

    def masked(bits: tuple[int, ...]) -> np.ndarray:
        return values & np.uint64(sum(1 << b for b in bits))

    def work(bits: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        keys = part_masks(tuple(bits), threshold, order, distance)
        met = sum(share_meeting(masked(k), len(k), total) for k in keys)
        return total * (KEY_COST * len(keys) + (BITS + 1) * min(1.0, met))

    # best[end][units]: least work for the first `end` bits; a part's threshold plus one are its units.
    best: dict[int, dict[int, tuple[float, list[Part]]]] = {0: {0: (0.0, [])}}
    for end in range(BOUNDARY_STEP, BITS + 1, BOUNDARY_STEP):
        best[end] = {}
        for first in range(0, end, BOUNDARY_STEP):
            bits = order[first:end]
            for threshold in (-1, 0, 1):
                cost = work(bits, threshold)
                for units, (before, parts) in best[first].items():
                    to = units + threshold + 1
                    if to <= distance + 1 and before + cost < best[end].get(to, (np.inf,))[0]:
                        best[end][to] = (before + cost, [*parts, Part(tuple(bits), threshold)])
    return [p for p in best[BITS][distance + 1][1] if p.threshold >= 0]


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def probe_keys(parts: list[Part]) -> Column:
    """Array of (number of the key, the fingerprint's bits in it)."""
    masks = [signed(sum(1 << b for b in key)) for part in parts
             for key in part_masks(part.bits, part.threshold, list(range(BITS)))]
    return F.array(*(F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                     for k, mask in enumerate(masks)))


def near_links(distinct: DataFrame, parts: list[Part]) -> DataFrame:
    """(a, b): links between distinct fingerprints that join all those within two bits of each other."""
    keys = distinct.select("fingerprint", F.explode(probe_keys(parts)).alias("key"))
    met = (keys.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
           .where("low != high").select("key"))
    candidates = keys.join(met, "key", "left_semi").select("fingerprint").distinct()
    changed = [F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(F.lit(signed(1 << b))) for b in range(BITS))]
    around = candidates.select("fingerprint", F.explode(F.array(*changed)).alias("value"))
    shared = (around.groupBy("value").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .where("low != high").select("value", "low"))
    return around.join(shared, "value").where("fingerprint != low").select(
        F.col("fingerprint").alias("a"), F.col("low").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of `docs`.

    Documents whose fingerprints differ in two bits or fewer are linked; component_id is the
    smallest doc_id that links lead to, the document's own included.  Texts without words have the
    fingerprint zero and are linked like any others.  Rows without an id take part but can't be a
    component_id unless no row of the group has one; repeated rows all stay.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "simhash")
    fingerprints(docs, words_in_shingle).write.parquet(f"{folder}/fingerprints")
    own = spark.read.parquet(f"{folder}/fingerprints")
    own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    sample = distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()
    parts = choose_parts(np.array([r.fingerprint for r in sample], np.int64).view(np.uint64), distinct.count())

    roots = smallest_reachable(near_links(distinct, parts))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")
    firsts = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    grouped.join(firsts, "root").select("fingerprint", "component_id").write.parquet(f"{folder}/components")
    return own.join(spark.read.parquet(f"{folder}/components"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of `docs` per group of near duplicates, all columns as they are: that of the smallest doc_id.

    Where several rows have that id, one of them stays.  Rows without an id all stay.
    """
    groups = near_duplicates(docs)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where(F.col("doc_id").isNull())))


def query_simhash_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
