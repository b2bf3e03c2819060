"""Labelled documents for fitting classifiers, and the split that keeps some out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotally.llm.documents import id_and_bytes

# Labelled documents a classifier is fitted on at most.  They are chosen by a hash of their ids.
TRAINING_ROWS = 12_000


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document's label serves only to measure a classifier; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_documents(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, text as bytes, label) of at most `rows` labelled documents that aren't held out."""
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return id_and_bytes(docs).join(known, "doc_id")
