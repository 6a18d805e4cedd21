"""The documents that match a text best, by weighted words.

Most documents can't be among a query's best, and a short sketch tells so.  A
document's words are dealt by hash to ``CELLS`` cells, and each cell keeps the
largest weight among its words.  A query's words, looked up in these cells, give at
least the document's score.  One matrix product does this for a block of documents
and all queries; then each query scores its documents exactly, from the largest
bound down, until no bound reaches its current last place.  Cells that no query
looks up are left out of the sketches.

A task keeps only each query's best documents, so it needs little memory and moves
few rows, whatever the input.

A word's share of a score is ``w * (10^9 * tf div (1000 * tf + 8 * m))``.  ``w`` is
larger for words that fewer documents hold, ``tf`` counts the word in the document,
and ``m`` grows with the document's length.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvency.llm.pieces import batches_of, rows_of

CELLS = 1 << 18
#: Documents whose sketches are held at once.
BLOCK = 512
#: Queries that a pass over the documents answers; more take more passes.
QUERIES = 500
#: Words are remembered with their places in the sketch up to this number and length.
KNOWN_WORDS, KNOWN_LENGTH = 500_000, 40
#: A-Z in lower case; ASCII characters other than letters and digits become blanks.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or "").encode().translate(TERM_BYTES).split()


def collection_counts(docs: DataFrame, wanted: frozenset[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with words, words in all, and how many documents hold each of the ``wanted`` words."""
    def count(batches):
        import pyarrow as pa
        filled = total = 0
        held: Counter[bytes] = Counter()
        for (text,) in rows_of(batches, "text"):
            words = terms(text)
            filled += bool(words)
            total += len(words)
            held.update(wanted.intersection(words))
        yield from batches_of([(None, filled, total), *((w, n, 0) for w, n in held.items())],
                              pa.schema([("term", pa.binary()), ("docs", pa.int64()), ("words", pa.int64())]))

    rows = (docs.select(F.col("text").cast("string").alias("text"))
            .mapInArrow(count, "term binary, docs long, words long")
            .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).collect())
    held = {None if r.term is None else bytes(r.term): (r.docs, r.words) for r in rows}
    filled, total = held.pop(None, (0, 0))
    return filled, total, {word: n for word, (n, _) in held.items()}


class Searcher:
    """Answers a batch of queries over blocks of documents, keeping each query's best."""

    def __init__(self, queries: list[Counter[bytes]], filled: int, total: int, holders: dict[bytes, int], best: int):
        self.filled, self.total, self.best = filled, total, best
        # A word's weight, times its repeats in the query; words that no document holds never score.
        self.weights = [{w: n * math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[w] + 1)))
                         for w, n in query.items() if w in holders} for query in queries]
        cells = sorted({zlib.crc32(w) % CELLS for query in self.weights for w in query})
        self.places = {cell: place for place, cell in enumerate(cells)}
        self.known: dict[bytes, int] = {}
        self.lookup = np.zeros((len(cells), len(queries)), np.float32)
        for number, query in enumerate(self.weights):
            for word, weight in query.items():
                self.lookup[self.place(word), number] += weight
        #: For each query, the best documents so far as a heap of (score, -id), the worst on top.
        self.found: list[list[tuple[int, int]]] = [[] for _ in queries]
        self.last = np.zeros(len(queries))

    def place(self, word: bytes) -> int:
        """The column of a word's cell in the sketches, or -1 if no query looks it up."""
        place = self.known.get(word)
        if place is None:
            place = self.places.get(zlib.crc32(word) % CELLS, -1)
            if len(word) <= KNOWN_LENGTH and len(self.known) < KNOWN_WORDS:
                self.known[word] = place
        return place

    def search(self, block: list[tuple[int, str | None]]) -> None:
        counted = [(doc, Counter(terms(text))) for doc, text in block]
        counted = [(doc, words, 25 + 75 * words.total() * self.filled // self.total) for doc, words in counted if words]
        if not counted or not self.places:
            return
        row, place, times = np.array([(row, place, n) for row, (_, words, _) in enumerate(counted) for word, n in words.items()
                                      if (place := self.place(word)) >= 0], np.int64).reshape(-1, 3).T
        length = np.array([m for *_, m in counted])[row]
        sketches = np.zeros((len(counted), len(self.places)), np.float32)
        np.maximum.at(sketches, (row, place), (10**9 * times // (1000 * times + 8 * length)).astype(np.float32))
        # Single precision is off by far less than a thousandth.
        bounds = (sketches @ self.lookup) * np.float32(1.001)
        for number in np.flatnonzero((bounds >= np.maximum(self.last, 1)).any(axis=0)):
            own, heap = bounds[:, number], self.found[number]
            hopeful = np.flatnonzero(own >= max(self.last[number], 1))
            for row in hopeful[np.argsort(-own[hopeful])]:
                if own[row] < self.last[number]:
                    break
                doc, words, m = counted[row]
                score = sum(weight * (10**9 * words[w] // (1000 * words[w] + 8 * m))
                            for w, weight in self.weights[number].items() if w in words)
                if score > 0 and (score, -doc) not in heap:
                    (heapq.heappush if len(heap) < self.best else heapq.heappushpop)(heap, (score, -doc))
                if len(heap) == self.best:
                    self.last[number] = heap[0][0]


def search(docs: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each query's ``best`` documents with a score above 0.

    ``queries`` has ``item_id`` and ``text``.  Equal scores rank by ``doc_id``.  A query
    repeated with its id counts once; texts that share an id are searched as one text.
    Documents without an id can't be returned and are left out of the ranks, not of
    the counts; rows that repeat an id and score are returned once.
    """
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"),
                           F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    passes = max(1, -(-asked.count() // QUERIES))
    found = None
    for number in range(passes):
        batch = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        part = _search_batch(docs, batch.groupBy("item_id").agg(
            F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")), best)
        found = part if found is None else found.union(part)
    return found


def _search_batch(docs: DataFrame, batch: DataFrame, best: int) -> DataFrame:
    rows = batch.orderBy("item_id").collect()
    ids, words = [r.item_id for r in rows], [Counter(terms(r.text)) for r in rows]
    counts = collection_counts(docs, frozenset().union(*words))
    model = docs.sparkSession.sparkContext.broadcast((words, *counts, best))

    def run(batches):
        import pyarrow as pa
        searcher, block = Searcher(*model.value), []
        for row in rows_of(batches, "doc_id", "text"):
            block.append(row)
            if len(block) == BLOCK:
                searcher.search(block)
                block = []
        searcher.search(block)
        yield from batches_of(((ids[number], -doc, score) for number, heap in enumerate(searcher.found) for score, doc in heap),
                              pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]))

    found = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "item_id long, doc_id long, score long").distinct()
    order = F.desc("score"), F.asc("doc_id")
    # The tasks' lists of one query are merged in parts first.
    found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order))).where(F.col("rank") <= best)
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
            .where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score"))
