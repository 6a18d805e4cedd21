"""Token ids in binary files that can be read document by document.

A file is a row of independent zstandard frames: the ids of some documents
each, then one frame with an Arrow table that says where each document lies,
then the frames' seek table in a skippable frame.  The seek table follows the
seekable format of zstandard and holds a checksum per frame, so any zstandard
tool can unpack the file, and a reader unpacks only the frames it needs.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from solvency.llm.pieces import batches_of, rows_of, word_encoder
from solvency.session import run_path

#: A frame takes documents until it holds so many tokens.
FRAME_TOKENS = 32_768
SKIPPABLE_FRAME, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")


def file_system(path: str):
    """The file system of a path or URI, and the path on it."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes documents' ids in the order in which they come."""

    def __init__(self, out, width: int = 2, frame_tokens: int = FRAME_TOKENS):
        import zstandard
        self.out, self.width, self.limit = out, width, frame_tokens * width
        self.packer = zstandard.ZstdCompressor(level=1)
        self.frames: list[tuple[int, int, int]] = []
        self.waiting: list[bytes] = []
        self.held = self.tokens = 0
        self.index: list[tuple] = []

    def _frame(self, body: bytes) -> None:
        import xxhash
        packed = self.packer.compress(body)
        self.out.write(packed)
        self.frames.append((len(packed), len(body), xxhash.xxh64_intdigest(body) & 0xFFFFFFFF))

    def add(self, key: int | None, ids: bytes) -> None:
        count = len(ids) // self.width
        self.index.append((key, len(self.frames), self.held // self.width, self.tokens, count))
        self.waiting.append(ids)
        self.held += len(ids)
        self.tokens += count
        if self.held >= self.limit:
            self._flush()

    def _flush(self) -> None:
        self._frame(b"".join(self.waiting))
        self.waiting, self.held = [], 0

    def close(self) -> None:
        import pyarrow as pa
        if self.waiting:
            self._flush()
        names = ["key", "frame", "at", "start", "count"]
        columns = [pa.array(c, pa.int64()) for c in (zip(*self.index) if self.index else [[]] * 5)]
        table = pa.table(columns, names=names).replace_schema_metadata({"width": str(self.width)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        self._frame(sink.getvalue().to_pybytes())
        entries = b"".join(ENTRY.pack(*frame) for frame in self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE_FRAME, len(entries) + FOOTER.size) + entries
                       + FOOTER.pack(len(self.frames), 1 << 7, SEEKABLE))


class TokenFileReader:
    """Reads documents by their place in a file, one frame at a time."""

    def __init__(self, file):
        import pyarrow as pa
        self.file, size = file, file.size()
        file.seek(size - FOOTER.size)
        frames, _, magic = FOOTER.unpack(file.read(FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError("the file has no seek table")
        table = size - FOOTER.size - frames * ENTRY.size
        file.seek(table)
        self.entries = list(ENTRY.iter_unpack(file.read(frames * ENTRY.size)))
        self.starts = np.cumsum([0, *(e[0] for e in self.entries)]).tolist()
        index = pa.ipc.open_stream(self.frame(frames - 1)).read_all()
        self.width = int(index.schema.metadata[b"width"])
        self.index = index.to_pydict()
        self.last: tuple[int, bytes] = (-1, b"")

    def __len__(self) -> int:
        return len(self.index["key"])

    def frame(self, number: int) -> bytes:
        """One frame unpacked; raises ``ValueError`` where its checksum differs."""
        import xxhash
        import zstandard
        packed, size, checksum = self.entries[number]
        self.file.seek(self.starts[number])
        body = zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=size)
        if len(body) != size or xxhash.xxh64_intdigest(body) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return body

    def document(self, place: int) -> tuple[int | None, int, np.ndarray]:
        """A document's key, the number of ids before it in the file, and its ids."""
        key, frame, at, start, count = (self.index[c][place] for c in ("key", "frame", "at", "start", "count"))
        if self.last[0] != frame:
            self.last = frame, self.frame(frame)
        return key, start, np.frombuffer(self.last[1], f"<u{self.width}", count, at * self.width)


def write(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2,
          key: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes all documents in ascending order of ``key``; returns the list of files.

    Missing keys come first, rows with equal keys stay rows of their own, and a
    missing text is only the end id.  The list holds each file's ``path``,
    number of documents and tokens, and ``before``, the tokens of all files
    before it.  It is stored beside the files and names only those of finished
    tasks, so a repeated task leaves no double.
    """
    def run(batches):
        import pyarrow as pa
        system, base = file_system(folder)
        path = f"part-{uuid.uuid4().hex}.tokens.zst"
        encoder, end = word_encoder(tokenizer_path), np.array([end_id], "<u2").tobytes()
        rows = rows_of(batches, "key", "text")
        first = next(rows, None)
        if first is None:
            return
        with system.open_output_stream(f"{base}/{path}", compression=None) as out:
            writer = TokenFileWriter(out)
            writer.add(first[0], encoder.encode(first[1]) + end)
            for name, body in rows:
                writer.add(name, encoder.encode(body) + end)
            writer.close()
        yield from batches_of([(path, first[0], len(writer.index), writer.tokens)], pa.schema(
            [("path", pa.string()), ("first_key", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    system, base = file_system(folder)
    system.create_dir(base, recursive=True)
    (docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(run, "path string, first_key long, documents long, tokens long")
     .write.parquet(f"{folder}/files"))
    return file_list(docs.sparkSession, folder)


def file_list(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder in order: one short row per file, however large they are."""
    before = Window.orderBy(F.col("first_key").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").withColumn(
        "before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read(files: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Each document's ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    def run(batches):
        import pyarrow as pa

        def rows():
            system, base = file_system(folder)
            for path, before in rows_of(batches, "path", "before"):
                with system.open_input_file(f"{base}/{path}") as file:
                    reader = TokenFileReader(file)
                    for place in range(len(reader)):
                        name, start, ids = reader.document(place)
                        yield name, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())

        yield from batches_of(rows(), pa.schema([
            ("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]))

    spread = files.select("path", "before").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return (spread.mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long")
            .withColumnRenamed("key", key))


def write_and_read(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Writes the documents' ids to new files in the shared folder and reads them back."""
    folder = run_path(docs.sparkSession, "token-files")
    return read(write(docs, folder, tokenizer_path), folder)
