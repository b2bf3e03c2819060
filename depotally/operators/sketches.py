"""Bounded-memory summaries for heavy hitters.

`frequent_items` finds the keys holding a large share of all rows with the
Misra-Gries summary: each task keeps at most `k` counters whatever the data
size, and the summaries of all tasks add up key by key.  A key's summed
counter under-counts its true frequency by at most N / (k + 1) for N rows,
which bounds the error of every estimate and makes the selection exact
around a threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _trim(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count from all, drop non-positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(key: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[key].value_counts(dropna=False)
            counters = _trim(counters.add(counts, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"key": counters.index.astype(object), "counter": counters.values.astype("int64")})
    return summarize


def frequent_items(df: DataFrame, key: str, min_share: float, max_error: float) -> DataFrame:
    """(key, est_share) of every key whose share of rows is at least `min_share`.

    Keys below `min_share - max_error` never appear, and each estimate is
    within `max_error / 2` of the true share.  The per-task counter budget k
    follows from `max_error`: an under-count of at most N / (k + 1) <=
    N * max_error / 2.  Per task, each Arrow batch is counted with pandas and
    folded into the counters, so memory stays bounded by k plus one batch.
    """
    k = int(2 / max_error) + 1
    key_type = df.schema[key].dataType.simpleString()
    summaries = df.select(key).mapInPandas(_summaries(key, k), f"key {key_type}, counter bigint")
    # the row count comes from the input itself (for Parquet, from file metadata),
    # so the summaries are computed once
    total = df.select(F.count(F.lit(1))).scalar()
    under = total * F.lit(max_error / 2)
    merged = (summaries.groupBy("key")
              .agg(F.sum("counter").alias("counter")))
    # true count lies in [counter, counter + N * max_error / 2]; report the middle
    est = (F.col("counter") + under / 2) / total
    return (merged.where(F.col("counter") >= (F.lit(min_share) - F.lit(max_error / 2)) * total)
            .select(F.col("key").alias(key), est.cast("double").alias("est_share")))
