"""Reading documents and running Arrow-batched functions over their whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from depotally.sources.catalog import read_table

# Rows handed to a function at once; bounds what a task holds beside its Arrow batch.
ROWS_AT_ONCE = 256


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """doc_id and text of every document; a null text becomes the empty text."""
    return id_and_text(read_table(spark, base, "documents"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only (doc_id, text), whatever other columns there are; a null text becomes the empty text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def map_columns(frame: DataFrame, start: Callable[[], Callable[..., dict[str, list]]],
                output: dict[str, pa.DataType], rows: int = ROWS_AT_ONCE) -> DataFrame:
    """Run a column function over slices of `frame`, one task per input partition.

    `start()` is called once per task and returns the function, which gets one
    list per column of `frame` and returns one list per column of `output`.
    """
    schema = pa.schema(list(output.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                result = work(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_pydict(result, schema=schema)

    return frame.mapInArrow(run, from_arrow_schema(schema))


def id_and_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with the text as UTF-8 bytes, which byte tables split faster than patterns."""
    return id_and_text(docs).withColumn("text", F.col("text").cast("binary"))


def byte_table(word_bytes: bytes | range) -> bytes:
    """For bytes.translate(): lower-cases A-Z, keeps the bytes of words and blanks all others."""
    kept = {*word_bytes, *range(128, 256)}
    lower = bytes(range(256)).lower()
    return bytes(b if b in kept else 32 for b in lower)


def once_per_process(function: Callable) -> Callable:
    """Cache results in the Python worker, which Spark reuses for later tasks."""
    return lru_cache(maxsize=4)(function)
