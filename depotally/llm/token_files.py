"""Token ids of a corpus in compressed binary files that give single documents quickly.

A file is a series of independent zstandard frames, one per document in
ascending doc_id order, each holding the document's ids as little-endian
unsigned 32-bit integers.  One more frame lists the documents (DOCUMENT per
document), and a skippable frame with the seek table ends the file: compressed
size, plain size and checksum of every frame.  Any zstandard tool can unpack
such a file; a reader that wants one document fetches and unpacks the list and
that document's frame only.

Tasks write files under new names and report them; the manifest, written when
all tasks are done, lists those that count.  A task that is run again leaves
files that no manifest names.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotally.llm.documents import ROWS_AT_ONCE, id_and_text, map_columns, read_documents
from depotally.llm.tokens import encode_texts, tokenizer_path
from depotally.session import new_run_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

DOCUMENT = struct.Struct("<?qI")  # whether it has an id, the id, number of token ids
FRAME = struct.Struct("<III")  # compressed size, plain size, low half of the plain bytes' XXH64
SKIPPABLE = struct.Struct("<II")  # magic number, size of what follows
FOOTER = struct.Struct("<IBI")  # number of frames, flags, magic number
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

FILE_BYTES = 32 << 20


def open_filesystem(location: str):
    """(file system, path) of a URI or an absolute path."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(location)


class TokenFileWriter:
    """Writes documents to one file, frame by frame."""

    def __init__(self, location: str):
        import zstandard

        filesystem, path = open_filesystem(location)
        filesystem.create_dir(path.rpartition("/")[0], recursive=True)
        self.location = location
        self.out = filesystem.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.documents: list[bytes] = []
        self.size = self.n_ids = 0

    def _frame(self, plain: bytes) -> None:
        import xxhash

        packed = self.compressor.compress(plain)
        self.out.write(packed)
        self.size += len(packed)
        self.frames.append(FRAME.pack(len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self.documents.append(DOCUMENT.pack(doc_id is not None, doc_id or 0, len(ids) // 4))
        self.n_ids += len(ids) // 4

    def close(self) -> None:
        self._frame(b"".join(self.documents))
        table = b"".join(self.frames) + FOOTER.pack(len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(SKIPPABLE.pack(SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


class TokenFileReader:
    """Reads single documents, or all in order, checking each frame's checksum."""

    def __init__(self, location: str):
        import zstandard

        filesystem, path = open_filesystem(location)
        self.file = filesystem.open_input_file(path)
        self.decompressor = zstandard.ZstdDecompressor()
        size = self.file.size()
        n_frames, flags, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError(f"{location} doesn't end in a seek table")
        table = self.file.read_at(n_frames * FRAME.size, size - FOOTER.size - n_frames * FRAME.size)
        self.frames, self.offsets, at = list(FRAME.iter_unpack(table)), [], 0
        for packed, _, _ in self.frames:
            self.offsets.append(at)
            at += packed
        self.documents = [(i if known else None, n) for known, i, n in DOCUMENT.iter_unpack(self.frame(-1))]

    def frame(self, k: int) -> bytes:
        import xxhash

        packed, size, checksum = self.frames[k]
        plain = self.decompressor.decompress(self.file.read_at(packed, self.offsets[k]), max_output_size=size)
        if len(plain) != size or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        return plain

    def close(self) -> None:
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID,
                      file_bytes: int = FILE_BYTES) -> DataFrame:
    """Encode `docs` into files under `folder` and return the manifest, also stored there.

    The manifest has one row per file: (file, start, n_ids), `start` being the number of ids in all
    files before it in doc_id order.  Each document gets `end_id` after its own ids, so a null or
    empty text has one id.  Documents without an id come first; rows with equal ids all stay, in
    order of their texts.  An empty table gives an empty manifest.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, task, done = struct.pack("<I", end_id), TaskContext.get().partitionId(), []
        writer = None
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, texts = (c.to_pylist() for c in batch.slice(first, ROWS_AT_ONCE).columns)
                for doc_id, tokens in zip(ids, encode_texts(tokenizer, texts), strict=True):
                    writer = writer or TokenFileWriter(f"{folder}/files/{uuid.uuid4().hex}.ids.zst")
                    writer.add(doc_id, tokens + end)
                    if writer.size >= file_bytes:
                        writer.close()
                        done, writer = [*done, writer], None
        if writer:
            writer.close()
            done.append(writer)
        yield pa.RecordBatch.from_pydict({
            "task": pa.array([task] * len(done), pa.int32()),
            "number": pa.array(range(len(done)), pa.int32()),
            "file": pa.array([w.location for w in done], pa.string()),
            "n_ids": pa.array([w.n_ids for w in done], pa.int64()),
        })

    written = (id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(write, "task int, number int, file string, n_ids long"))
    written.write.parquet(f"{folder}/written")
    written = spark.read.parquet(f"{folder}/written")
    # Tasks follow each other in doc_id order; there is one row per task here, then one per file of a task.
    tasks = (written.groupBy("task").agg(F.sum("n_ids").alias("n"))
             .select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before")))
    within = F.sum("n_ids").over(Window.partitionBy("task").orderBy("number")) - F.col("n_ids")
    (written.join(tasks, "task").select("file", (F.col("before") + within).alias("start"), "n_ids")
     .write.parquet(f"{folder}/manifest"))
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in the manifest's files; `ids` are little-endian uint32."""
    def start():
        def read(files: list[str], starts: list[int]) -> dict[str, list]:
            found: dict[str, list] = {"doc_id": [], "start": [], "ids": []}
            for location, at in zip(files, starts, strict=True):
                reader = TokenFileReader(location)
                for k, (doc_id, n) in enumerate(reader.documents):
                    found["doc_id"].append(doc_id)
                    found["start"].append(at)
                    found["ids"].append(reader.frame(k))
                    at += n
                reader.close()
            return found
        return read

    # With a number given, Spark doesn't merge these few small rows into one task.
    return map_columns(manifest.select("file", "start").repartition(max(1, manifest.count()), "file"), start,
                       {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}, rows=1)


def read_document(location: str, doc_id: int) -> list[list[int]]:
    """Ids of the documents `doc_id` in one file, unpacking nothing but them and the file's list."""
    reader = TokenFileReader(location)
    try:
        return [[i for (i,) in struct.iter_unpack("<I", reader.frame(k))]
                for k, (own, _) in enumerate(reader.documents) if own == doc_id]
    finally:
        reader.close()


def query_token_files(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes every document's ids to token files and returns each document's place and checksum from them."""
    manifest = write_token_files(read_documents(spark, base_dir), tokenizer_path(TOKENIZER, tokenizer_dir),
                                 new_run_dir(spark, "token_files"))
    return read_token_files(manifest).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
