"""Token counts of whole documents, without producing token ids.

A document becomes a table of its pre-tokens and their frequencies.  The
pieces of each distinct pre-token are counted once, the counts are joined to
the frequencies, and their products summed.  The join is made inside the task
that holds the document, against a table that the worker keeps: a corpus has
far more (document, pre-token) pairs than documents, and none of them is
shuffled.
"""

from __future__ import annotations

from collections import Counter
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.llm.documents import id_and_text, map_columns, read_documents
from depotally.llm.tokens import count_table, pretokens, tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of `docs`.

    `tokenizer` is the path of a vocabulary file of the tokenizers library, readable on every
    executor.  Special tokens written out in a text count as the library counts them; none are
    added.  Null and empty texts have no tokens.  Repeated rows and null ids are kept as they are.
    """
    def start():
        def count(ids: list, texts: list[str]) -> dict[str, list]:
            frequencies = [Counter(pretokens(text)) for text in texts]
            pieces = count_table(tokenizer).look_up([list(own) for own in frequencies])
            return {
                "doc_id": ids,
                "n_bytes": [len(text.encode()) for text in texts],
                "n_tokens": [sum(map(mul, own.values(), counts))
                             for own, counts in zip(frequencies, pieces, strict=True)],
            }
        return count

    return map_columns(id_and_text(docs), start,
                       {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_tokens": pa.int64()})


def query_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1024-token context."""
    counts = count_tokens(read_documents(spark, base_dir), tokenizer_path(TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
