"""Packing documents into training sequences of a fixed number of tokens.

Only documents longer than a sequence are cut.  Each task packs its own
pieces best-fit, longest first, and closes the bins that are nearly full.
Underfull bins then travel as single items: a tree of ever fewer tasks merges
them in repeated best-fit rounds.  Only bins move between tasks, never tokens.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvency.llm.pieces import batches_of, byte_encoder, rows_of
from solvency.session import run_path

#: Bins with at most this many free tokens are closed at once.
NEARLY_FULL = 4
#: Each round merges the underfull bins of so many tasks into one.
FAN_IN = 8
#: A task never merges more bins than this, however few tasks are left.
BINS_PER_TASK = 500_000

MEMBERS = "array<struct<key: long, piece: int, start: long, length: long, crc: long, offset: long>>"
BIN_SCHEMA = f"filled int, closed boolean, members {MEMBERS}"


def cut_lengths(total: int, size: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences, after a shorter first one."""
    first = total % size
    return [first] * (first > 0) + [size] * (total // size)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Positions in ``lengths`` grouped into bins: longest first, tightest fit.

    Bins are kept by their free room, and a bit mask tells which rooms occur.
    """
    rooms: list[list[list[int]]] = [[] for _ in range(size + 1)]
    mask, bins = 0, []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = mask >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                mask ^= 1 << room
        else:
            room, chosen = size, []
            bins.append(chosen)
        chosen.append(item)
        room -= length
        if room:
            rooms[room].append(chosen)
            mask |= 1 << room
    return bins


def _arrow_schema():
    import pyarrow as pa
    member = pa.struct([("key", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("crc", pa.int64()), ("offset", pa.int64())])
    return pa.schema([("filled", pa.int32()), ("closed", pa.bool_()), ("members", pa.list_(member))])


def _packed(items: list[tuple[int, list[tuple]]], size: int, last: bool):
    """Bins of items, each a number of tokens and its members."""
    for chosen in best_fit([filled for filled, _ in items], size):
        filled, members = 0, []
        for item in chosen:
            members += [(*m[:5], filled + m[5]) for m in items[item][1]]
            filled += items[item][0]
        yield filled, last or size - filled <= NEARLY_FULL, members


def first_bins(docs: DataFrame, tokenizer_path: str, end_id: int, size: int, key: str, text: str) -> DataFrame:
    """Tokenises each document, cuts the long ones, and packs within each task."""
    def run(batches):
        encoder = byte_encoder(tokenizer_path)
        end = np.array([end_id], "<u2").tobytes()

        def rows():
            items = []
            for name, body in rows_of(batches, "key", "text"):
                ids = np.frombuffer(encoder.encode(body) + end, "<u2").astype("<u4")
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids), size)):
                    crc = zlib.crc32(ids[start:start + length].tobytes())
                    members = [(name, piece, start, length, crc, 0)]
                    if length == size:
                        yield size, True, members
                    else:
                        items.append((length, members))
                    start += length
            yield from _packed(items, size, False)

        yield from batches_of(([f, c, [dict(zip(MEMBER_NAMES, m)) for m in ms]] for f, c, ms in rows()),
                              _arrow_schema())

    return (docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text"))
            .mapInArrow(run, BIN_SCHEMA))


MEMBER_NAMES = ("key", "piece", "start", "length", "crc", "offset")


def merged_bins(bins: DataFrame, size: int, last: bool) -> DataFrame:
    """One best-fit round over underfull bins, within each task."""
    def run(batches):
        items = [(filled, [tuple(m[n] for n in MEMBER_NAMES) for m in members])
                 for filled, members in rows_of(batches, "filled", "members")]
        yield from batches_of(([f, c, [dict(zip(MEMBER_NAMES, m)) for m in ms]]
                               for f, c, ms in _packed(items, size, last)), _arrow_schema())

    return bins.select("filled", "members").mapInArrow(run, BIN_SCHEMA)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, size: int = 1024,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every piece of every document lies.

    Columns: ``key``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (in
    the sequence).  ``end_id`` closes each document, so an empty or missing
    text is one token.  Rows that share a key are packed like any others.  The
    rounds are written to the shared folder, so that a lost executor costs only
    its own tasks.
    """
    spark = docs.sparkSession
    folder = run_path(spark, "packing")
    bins = first_bins(docs, tokenizer_path, end_id, size, key, text)
    tasks = max(1, bins.rdd.getNumPartitions())
    bins.write.parquet(f"{folder}/round=0")
    done = 0
    while True:
        underfull = spark.read.schema(BIN_SCHEMA).parquet(f"{folder}/round={done}").where("not closed")
        left = underfull.count()
        if not left:
            break
        fewer = max(-(-tasks // FAN_IN), -(-left // BINS_PER_TASK))
        last = fewer == 1 or fewer >= tasks
        dealt = underfull.repartition(min(fewer, tasks), F.hash("members"))
        done += 1
        merged_bins(dealt, size, last).write.parquet(f"{folder}/round={done}")
        tasks = fewer
    closed = spark.read.schema(BIN_SCHEMA).parquet(*(f"{folder}/round={n}" for n in range(done + 1))).where("closed")
    return (closed.withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", F.inline("members"))
            .select(F.col("key").alias(key), "piece", "start", "length", F.col("crc").alias("ids_crc32"),
                    "sequence_id", "offset"))
