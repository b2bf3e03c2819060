"""Packing documents into training sequences of a fixed length with next to no padding.

Each task packs the documents it reads, one after another, by the sum-of-squares
rule: a document goes to the fill level for which the sum of the squared numbers
of partially filled windows, over all levels, grows least.  That keeps a mix of
levels open into which later documents fit.  The numbers stand in one array
indexed by level.  Windows that are still open at the end are completed by
cutting documents, and what is then left is cut at powers of two.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.llm.documents import ROWS_AT_ONCE, id_and_text, read_documents
from depotally.llm.tokens import encode_texts, tokenizer_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
# Open windows that a task holds before it completes them by cutting; bounds its memory.
OPEN_WINDOWS = 2048

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])

# A piece of a document: (doc_id, start, ids as bytes, the document's number of ids).
Piece = tuple[int | None, int, bytes, int]


def tokens_in(piece: Piece) -> int:
    return len(piece[2]) // 4


def cut(piece: Piece, tokens: int) -> tuple[Piece, Piece]:
    doc_id, start, ids, total = piece
    return (doc_id, start, ids[:4 * tokens], total), (doc_id, start + tokens, ids[4 * tokens:], total)


class SumOfSquares:
    """Places pieces into windows of `size` tokens; `done` collects the full ones."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)  # partially filled windows by level
        self.windows: dict[int, list[list[Piece]]] = defaultdict(list)
        self.done: list[list[Piece]] = []

    def level_for(self, tokens: int) -> int:
        """The level of the window to add `tokens` to; 0 opens a new one."""
        below = self.counts[:self.size - tokens + 1]
        growth = 2 * (self.counts[tokens:] - below) + 2
        growth[-1] -= 1  # a full window counts no more
        growth[below == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * self.counts[tokens] + 1
        return int(growth.size - 1 - np.argmin(growth[::-1]))

    def add(self, piece: Piece) -> None:
        """Whole windows of a long document are full at once; its rest is placed."""
        while tokens_in(piece) >= self.size:
            full, piece = cut(piece, self.size)
            self.done.append([full])
        if tokens := tokens_in(piece):
            level = self.level_for(tokens)
            window = self.windows[level].pop() if level else []
            self.counts[level] -= bool(level)
            self.put([*window, piece], level + tokens)
            if self.counts.sum() > OPEN_WINDOWS:
                self.complete()

    def put(self, window: list[Piece], level: int) -> None:
        if level == self.size:
            self.done.append(window)
        else:
            self.windows[level].append(window)
            self.counts[level] += 1

    def complete(self) -> None:
        """Fill the fullest open windows with documents cut from the emptiest; one at most stays open."""
        left = [(level, w) for level in sorted(self.windows) for w in self.windows[level]]
        self.windows.clear()
        self.counts[:] = 0
        spare: list[Piece] = []
        while left:
            level, window = left.pop()
            while level < self.size and (spare or left):
                if not spare:
                    spare = left.pop(0)[1]
                piece = spare.pop()
                if tokens_in(piece) > self.size - level:
                    piece, rest = cut(piece, self.size - level)
                    spare.append(rest)
                window = [*window, piece]
                level += tokens_in(piece)
            self.put(window, level)
        if spare:
            self.put(spare, sum(map(tokens_in, spare)))

    def finish(self) -> None:
        """Close every window; the last one's documents are cut into sequences of powers of two."""
        self.complete()
        pieces = [p for own in self.windows.values() for w in own for p in w][::-1]
        left = sum(map(tokens_in, pieces))
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                piece = pieces.pop()
                if tokens_in(piece) > room:
                    piece, rest = cut(piece, room)
                    pieces.append(rest)
                window.append(piece)
                room -= tokens_in(piece)
            self.done.append(window)
        self.windows.clear()
        self.counts[:] = 0


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Pieces of documents and their places in sequences of `size` tokens.

    Returns (doc_id, start, length, ids, doc_tokens, sequence_id, offset) per piece: `start` and
    `length` say which of the document's `doc_tokens` ids it holds, `ids` are little-endian uint32.
    Every document ends in `end_id`, so a null or empty text is one id.  Sequences have `size`
    tokens, save a few per task whose lengths are smaller powers of two.  Repeated rows and null ids
    are packed like any others; an empty table gives no rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, packer = struct.pack("<I", end_id), SumOfSquares(size)
        number = TaskContext.get().partitionId() << 40

        def full() -> pa.RecordBatch:
            nonlocal number
            rows = []
            for window in packer.done:
                offset = 0
                for piece in window:
                    doc_id, start, ids, total = piece
                    rows.append((doc_id, start, len(ids) // 4, ids, total, number, offset))
                    offset += len(ids) // 4
                number += 1
            packer.done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], f.type) for k, f in enumerate(PIECES)], schema=PIECES)

        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, texts = (c.to_pylist() for c in batch.slice(first, ROWS_AT_ONCE).columns)
                for doc_id, tokens in zip(ids, encode_texts(tokenizer, texts), strict=True):
                    packer.add((doc_id, 0, tokens + end, len(tokens) // 4 + 1))
                yield full()
        packer.finish()
        yield full()

    return id_and_text(docs).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def query_packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in 4096-token training sequences, with a checksum of its ids."""
    pieces = pack_documents(read_documents(spark, base_dir), tokenizer_path(TOKENIZER, tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
