"""Token counts, token files and packing against the tokenizers library itself."""

from __future__ import annotations

import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from depotally.llm import packing, token_files
from depotally.llm.token_counts import count_tokens, query_token_counts
from depotally.llm.tokens import encode_texts, tokenizer_path
from tests.llm.rows import ODD_DOCUMENTS, documents

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def plain_ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_cut_texts_encode_like_whole_texts(name):
    parts = ["a", "B", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "'s", "é", "é", "́", "7", "½",
             "!", ".", ",", "_", "²", "<|endoftext|>", "<|", "\0", "İ", "Σ", "ß", "​", "漢", "\r\n", "Ⅷ"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(20000)]
    whole = Tokenizer.from_file(tokenizer_path(name)).encode_batch(texts, add_special_tokens=False)
    for text, one, ids in zip(texts, whole, encode_texts(tokenizer_path(name), texts), strict=True):
        assert struct.pack(f"<{len(one.ids)}I", *one.ids) == ids, ascii(text)


def test_counts_equal_the_librarys(spark):
    rows = count_tokens(documents(spark), tokenizer_path(BYTES)).collect()
    expected = [(i, len((t or "").encode()), len(plain_ids(BYTES, t))) for i, t in ODD_DOCUMENTS]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_token_counts_of_the_documents_table(spark, sf001):
    rows = query_token_counts(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.over_limit == (r.n_tokens > 1024) for r in rows)


def test_token_files_round_trip(spark, scratch):
    manifest = token_files.write_token_files(documents(spark), tokenizer_path(BYTES), f"{scratch}/t", file_bytes=300)
    rows = token_files.read_token_files(manifest).collect()
    rows.sort(key=lambda r: r.start)
    expected = sorted(((i, (t or "")) for i, t in ODD_DOCUMENTS), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    at = 0
    for row, (doc_id, text) in zip(rows, expected, strict=True):
        ids = [*plain_ids(BYTES, text), 2]
        assert (row.doc_id, row.start, bytes(row.ids)) == (doc_id, at, struct.pack(f"<{len(ids)}I", *ids))
        at += len(ids)
    assert manifest.count() > 1
    found = [ids for f in manifest.collect() for ids in token_files.read_document(f.file, 4)]
    assert found == [[*plain_ids(BYTES, "same row"), 2]] * 2


def test_damaged_frame_is_noticed(spark, scratch):
    manifest = token_files.write_token_files(documents(spark, [(1, "some text")]), tokenizer_path(BYTES), f"{scratch}/t")
    path = manifest.first().file.removeprefix("file:")
    with open(path, "r+b") as file:
        file.seek(12)
        byte = file.read(1)
        file.seek(12)
        file.write(bytes([byte[0] ^ 1]))
    with pytest.raises(Exception):  # the frame doesn't unpack, or its checksum differs
        token_files.read_document(path, 1)


def test_empty_tables(spark, scratch):
    none = documents(spark, []).limit(0)
    assert count_tokens(none, tokenizer_path(BYTES)).count() == 0
    assert packing.pack_documents(none, tokenizer_path(WORDS)).count() == 0
    manifest = token_files.write_token_files(none, tokenizer_path(BYTES), f"{scratch}/t")
    assert token_files.read_token_files(manifest).count() == 0


def check_packing(pieces: list, expected: dict, size: int) -> float:
    """Every id lies in one piece, sequences have no gaps; returns the share of padding."""
    sequences, docs = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        sequences[p.sequence_id].append(p)
        docs[p.doc_id].append(p)
    padding = 0
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= size
        padding += 0 if at & (at - 1) == 0 else size - at
    assert docs.keys() == expected.keys()
    for doc_id, own in docs.items():
        own.sort(key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert b"".join(bytes(p.ids) for p in own) == expected[doc_id]
        assert {p.doc_tokens for p in own} == {len(expected[doc_id]) // 4}
    return padding / max(1, sum(p.length for p in pieces))


def test_packing_keeps_every_id_once(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choices(["one", "two", "antidisestablishment", "x1y2"], k=int(rng.paretovariate(0.6)) % 4000)))
            for k in range(400)] + [(500, None), (501, ""), (502, "word " * 9000)]
    expected = {i: struct.pack(f"<{len(ids)}I", *ids) for i, t in rows for ids in [[*plain_ids(WORDS, t), 2]]}
    for size in (64, 4096):
        pieces = packing.pack_documents(documents(spark, rows), tokenizer_path(WORDS), size).collect()
        assert check_packing(pieces, expected, size) == 0


def test_sum_of_squares_choice():
    packer = packing.SumOfSquares(10)

    def squares(level: int, tokens: int) -> int:
        counts = packer.counts.copy()
        counts[level] -= level > 0
        counts[level + tokens] += level + tokens < 10
        return int((counts ** 2).sum())

    rng = random.Random(2)
    for k in range(500):
        tokens = rng.randint(1, 9)
        choices = {level: squares(level, tokens) for level in range(11 - tokens) if level == 0 or packer.counts[level]}
        assert choices[packer.level_for(tokens)] == min(choices.values())
        packer.add((k, 0, b"\0" * 4 * tokens, tokens))


def test_checksums_are_unsigned(spark, sf001):
    row = packing.query_packed_sequences(spark, sf001).first()
    assert 0 <= row.ids_crc32 <= 0xFFFFFFFF and zlib.crc32(b"") == 0
