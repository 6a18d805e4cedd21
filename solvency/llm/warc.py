"""Web archives: writing pages as WARC records and reading them back.

Long records are written in segments, and payloads in HTTP's chunked framing,
as crawlers store them.  The reader groups continuation records by the record
they continue, orders them by segment number, verifies the total length and
removes the framing.  Pages with equal payloads are stored once; the others
refer to the page with the largest id.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvency.llm.pieces import batches_of, rows_of
from solvency.llm.token_files import file_system
from solvency.session import run_path

#: Longer blocks continue in further records.
SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CONTROL = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


LOW = (1 << 64) - 1


def record_id(page: int | None, digest: str) -> str:
    """A record's id, from the payload's digest and, in the last 64 bits, the page id.

    The bit before them tells whether there is a page id.
    """
    high = int.from_bytes(base64.b32decode(digest)[:8]) | 1
    return f"<urn:uuid:{uuid.UUID(int=(high ^ (page is None)) << 64 | (page or 0) & LOW)}>"


def page_of(record: bytes | None) -> int | None:
    """The page id in a record id of 16 bytes."""
    if record is None or not record[7] & 1:
        return None
    return int.from_bytes(record[8:], signed=True)


def _id_bytes(record: str | None) -> bytes | None:
    return record and uuid.UUID(record[10:-1]).bytes


def chunked(payload: bytes) -> bytes:
    parts = (payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload in chunked framing; raises ``ValueError`` where it breaks off."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) != size:
            raise ValueError("a chunk is incomplete")
        at = end + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items() if v is not None)
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def page_records(page: int | None, url: str | None, html: str | None, refers_to: int | None, date: str,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a response in one or more segments, or a revisit."""
    payload = (html or "").encode()
    digest = payload_digest(payload)
    target = None if url is None else CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url)
    common = {"WARC-Type": "response", "WARC-Record-ID": record_id(page, digest), "WARC-Date": date,
              "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http;msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        block = head + b"Content-Length: %d\r\n\r\n" % len(payload)
        yield _record(common | {"WARC-Type": "revisit", "WARC-Profile": PROFILE,
                                "WARC-Refers-To": record_id(refers_to, digest)}, block)
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record(common, block)
        return
    yield _record(common | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                       "WARC-Date": date, "WARC-Target-URI": target, "WARC-Segment-Number": number,
                       "WARC-Segment-Origin-ID": record_id(page, digest),
                       "WARC-Segment-Total-Length": len(block) if at + segment_bytes >= len(block) else None},
                      block[at:at + segment_bytes])


def records(file, read_bytes: int = 1 << 20) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive, one in memory at a time."""
    unpacker, parts, rest = zlib.decompressobj(wbits=31), [], b""
    while rest or (rest := file.read(read_bytes)):
        parts.append(unpacker.decompress(rest))
        rest = unpacker.unused_data
        if unpacker.eof:
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, block[:int(fields["Content-Length"])]
            unpacker, parts = zlib.decompressobj(wbits=31), []


def _content(block: bytes) -> tuple[int, str | None]:
    """Length and digest of a block's payload; a revisit's headers only tell the length."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"Transfer-Encoding: chunked" in head:
        payload = unchunked(body)
        return len(payload), payload_digest(payload)
    return int(re.search(rb"Content-Length: (\d+)", head)[1]), None


def with_repeats(pages: DataFrame) -> DataFrame:
    """Adds ``refers_to``: the largest page id with the same payload, null for that page itself."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.unhex(F.sha1(F.encode("html", "UTF-8"))))
    repeated = (pages.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
                .where("copies > 1").select("digest", "stored"))
    return pages.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.expr("nullif(stored, page_id)").alias("refers_to"))


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Writes the pages to archives in ``folder`` and returns the list of files.

    A missing payload is empty and a missing address is left out.  Pages may share an
    id or have none: a record's id also depends on the payload.  Pages without an id
    revisit one with an id, and are all stored if there is none.  The list names only
    files of finished tasks.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        import pyarrow as pa
        rows = rows_of(batches, "page_id", "url", "html", "refers_to")
        first = next(rows, None)
        if first is None:
            return
        system, base = file_system(folder)
        path = f"pages-{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{base}/{path}", compression=None) as out:
            for row in chain([first], rows):
                out.write(b"".join(page_records(*row, date)))
        yield from batches_of([(path,)], pa.schema([("path", pa.string())]))

    system, base = file_system(folder)
    system.create_dir(base, recursive=True)
    with_repeats(pages).mapInArrow(run, "path string").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.schema("path string").parquet(f"{folder}/files")


RECORD = "record binary, type string, refers_to long, bytes long, digest string, segment int, total long, block binary"


def read(files: DataFrame, folder: str) -> DataFrame:
    """Each archived page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Whole records are decoded where they are read; only segments travel.  Pages with
    the same id and payload give one row each, though their records have one id.
    Raises ``ValueError`` where segments are missing or a payload is damaged.
    """
    def parse(batches):
        import pyarrow as pa

        def rows():
            system, base = file_system(folder)
            for (path,) in rows_of(batches, "path"):
                with system.open_input_stream(f"{base}/{path}", compression=None) as file:
                    for fields, block in records(file):
                        digest = fields.get("WARC-Payload-Digest", "sha1:")[5:]
                        number = fields.get("WARC-Segment-Number")
                        record = _id_bytes(fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]))
                        kind = fields["WARC-Type"]
                        if number is None:
                            size, found = _content(block)
                            if found not in (None, digest):
                                raise ValueError(f"the payload of page {page_of(record)} is damaged")
                            yield record, kind, page_of(_id_bytes(fields.get("WARC-Refers-To"))), size, digest, None, None, None
                        else:
                            total = fields.get("WARC-Segment-Total-Length")
                            yield (record, None if kind == "continuation" else kind, None, None, digest or None,
                                   int(number), total and int(total), block)

        yield from batches_of(rows(), pa.schema([
            ("record", pa.binary()), ("type", pa.string()), ("refers_to", pa.int64()), ("bytes", pa.int64()),
            ("digest", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())]), 256)

    def join_segments(batches):
        import pyarrow as pa

        def rows():
            for record, copies, kind, refers_to, size, digest, total, segments in rows_of(
                    batches, "record", "copies", "type", "refers_to", "bytes", "digest", "total", "segments"):
                page = page_of(record)
                if segments:
                    block = b"".join(s["block"] for s in segments)
                    if [s["segment"] for s in segments] != list(range(1, len(segments) + 1)) or len(block) != total:
                        raise ValueError(f"segments of page {page} are missing")
                    size, found = _content(block)
                    if found != digest:
                        raise ValueError(f"the payload of page {page} is damaged")
                yield from repeat((page, size, digest, kind, refers_to), copies)

        yield from batches_of(rows(), pa.schema([
            ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64())]))

    spread = files.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    segments = F.array_sort(F.collect_set(F.when(F.col("segment").isNotNull(), F.struct("segment", "block"))))
    return (spread.mapInArrow(parse, RECORD).groupBy("record")
            .agg(F.count("type").alias("copies"), F.max("type").alias("type"), F.max("refers_to").alias("refers_to"), F.max("bytes").alias("bytes"),
                 F.max("digest").alias("digest"), F.max("total").alias("total"), segments.alias("segments"))
            .mapInArrow(join_segments, "page_id long, payload_bytes long, payload_digest string, "
                                       "record_type string, refers_to long"))


def write_and_read(pages: DataFrame) -> DataFrame:
    """Archives the pages in the shared folder and reads the archives back."""
    folder = run_path(pages.sparkSession, "archives")
    return read(write(pages, folder), folder)
