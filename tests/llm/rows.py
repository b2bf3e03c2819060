"""Small invented rows for the corpus operators' tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Made up for the tests: nulls, empty texts, repeated rows and ids, odd white space, long texts.
ODD_DOCUMENTS = [
    (1, "The quick brown fox, as ever, jumps over the lazy dog.\nTwice.  "),
    (2, None),
    (3, ""),
    (None, "A row without an id"),
    (4, "same row"),
    (4, "same row"),
    (5, " \n\t \n"),
    (6, "naïve café İstanbul ½ — 東京 <|endoftext|> é \u0000 end"),
    (7, "word " * 6000),
    (8, "x" * 20000),
    (9, "The quick brown fox, as ever, jumps over the lazy dog.\nTwice.  "),
]


def documents(spark: SparkSession, rows: list[tuple] = ODD_DOCUMENTS) -> DataFrame:
    """A documents table with columns whose names operators might use themselves."""
    full = [(i, t, None, "s", None, 7, "x", 0.5) for i, t in rows]
    return spark.createDataFrame(
        full, "doc_id long, text string, lang string, source string, n_chars long, "
              "start long, spans string, score double")
