"""Byte-pair encoding of whole texts, with each distinct pre-token encoded once per worker.

Byte-pair encoders split a text into pre-tokens before they merge anything, and
a pre-token's pieces don't depend on what stands around it.  Texts are cut here
only where the tokenizers' own split rules cut as well: in front of a space that
follows other text, and between a word and a full stop or comma.  So the pieces
of the parts are the pieces of the text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable
from itertools import islice, pairwise

import numpy as np

from depotally.llm.documents import once_per_process

# White space as the tokenizers' split rules see it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# A space between white space on both sides belongs to a longer run, and so may a stop after
# anything but a plain letter or digit.
INSIDE_RUN = re.compile(r"\s (?:\s|\Z)|[^a-zA-Z0-9\u00df-\u00f6\u00f8-\u00ff][.,]")

# How vocabularies mark a piece that begins with a space, or one that ends a word.
SPACE_MARK, END_MARK = "\u0120", "</w>"

# Distinct pre-tokens that a worker keeps, and the longest one worth keeping.
KEPT_PRETOKENS = 500_000
KEPT_LENGTH = 48


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def pretokens(text: str) -> list[str]:
    """Parts of `text`, in order and without loss, that a tokenizer encodes independently."""
    if "\0" in text or INSIDE_RUN.search(text):
        return RUNS.findall(text)
    return text.replace(" ", "\0 ").replace(".", "\0.").replace(",", "\0,").split("\0")


class PieceTable:
    """What `measure` says of each pre-token's ids, computed once per distinct pre-token.

    The first pre-tokens seen stay in memory, up to a fixed number; frequent
    ones are among them.  The rest are encoded again when they return.
    """

    def __init__(self, path: str, measure: Callable[[bytes], object]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab()
        size = max(vocabulary.values()) + 1
        self.opens_word, self.ends_word = np.zeros(size, bool), np.zeros(size, bool)
        for piece, i in vocabulary.items():
            self.opens_word[i] = piece.startswith(SPACE_MARK)
            self.ends_word[i] = piece.endswith(END_MARK)
        self.measure = measure
        self.known: dict[str, object] = {}

    def _encode_words(self, words: list[str]) -> list[bytes] | None:
        """Ids of each of `words`, a space and letters each, from encoding them as one text.

        None if the marks of the vocabulary don't tell where each word's ids begin.
        """
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, "<u4")
        starts = np.flatnonzero(self.opens_word[ids])
        if len(starts) != len(words):
            starts = np.concatenate([[0], np.flatnonzero(self.ends_word[ids]) + 1])[:-1]
        if len(starts) != len(words):
            return None
        plain, bounds = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
        return [plain[first:end] for first, end in pairwise(bounds)]

    def _encode(self, parts: Iterable[str]) -> dict[str, object]:
        words, others = [], []
        for part in parts:
            (words if part[:1] == " " and part[1:].isalpha() else others).append(part)
        ids = self._encode_words(words) if words else []
        if ids is None:
            words, others, ids = [], words + others, []
        ids += map(id_bytes, self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return dict(zip(words + others, map(self.measure, ids), strict=True))

    def look_up(self, texts: list[list[str]]) -> list[list]:
        """The measure of every pre-token of every text, in order."""
        found = [list(map(self.known.get, parts)) for parts in texts]
        new = self._encode({p for parts, own in zip(texts, found, strict=True)
                            for p, value in zip(parts, own, strict=True) if value is None})
        room = max(0, KEPT_PRETOKENS - len(self.known))
        self.known.update(islice(((p, value) for p, value in new.items() if len(p) <= KEPT_LENGTH), room))
        return [[new[p] if value is None else value for p, value in zip(parts, own, strict=True)]
                for parts, own in zip(texts, found, strict=True)]


def id_bytes(encoding) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    ids = encoding.ids
    return struct.pack(f"<{len(ids)}I", *ids)


@once_per_process
def id_table(path: str) -> PieceTable:
    return PieceTable(path, bytes)


@once_per_process
def count_table(path: str) -> PieceTable:
    return PieceTable(path, lambda ids: len(ids) // 4)


def encode_texts(path: str, texts: list[str]) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers, no special tokens added."""
    return list(map(b"".join, id_table(path).look_up([pretokens(text) for text in texts])))
