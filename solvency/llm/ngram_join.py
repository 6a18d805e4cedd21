"""Documents linked by the Jaccard similarity of their word n-grams.

A document is the set of its distinct n-grams, ordered rare first.  Two sets as
similar as asked for must share an n-gram of their prefixes, so only those are
joined; length, position, a histogram and a parity sketch of each set rule out
most candidates, and each remaining pair is verified once on the whole sets.

Equal sets are compared as one.  Within an n-gram's documents, all are first
compared with one of them, which links most groups of near copies in as many
comparisons as they have members; only documents still apart are then paired.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvency.llm.pieces import batches_of, keep_alone, rows_of
from solvency.session import run_path

#: N-grams that make up at least this share of all count as frequent: at most a million.
FREQUENT_SHARE = 1e-6
#: N-grams are counted in blocks of so many.
COUNT_BLOCK = 2_000_000
#: Parts of the histogram that bounds what two sets can share.
PARTS = 64
#: Rounds in which an n-gram's documents are compared with one of them.
STAR_ROUNDS = 2
#: Lists of ids up to this length are broadcast; longer ones are joined by a shuffle.
BROADCAST_IDS = 5_000_000

#: Words are remembered with their hashes up to this number and length.
KNOWN_WORDS, KNOWN_LENGTH = 1_000_000, 40
WORDS: dict[bytes, int] = {}


def word_hashes(words: list[bytes]) -> np.ndarray:
    import xxhash
    try:
        return np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    except KeyError:
        new = {w: xxhash.xxh64_intdigest(w) for w in set(words).difference(WORDS)}
        found = np.fromiter((new[w] if w in new else WORDS[w] for w in words), np.uint64, len(words))
        if len(WORDS) > KNOWN_WORDS:
            WORDS.clear()
        WORDS.update((w, h) for w, h in new.items() if len(w) <= KNOWN_LENGTH)
        return found


def ngram_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams of a text in lower case (A-Z).

    A text of fewer words is one n-gram; one without words has none.
    """
    hashes = word_hashes((text or "").encode().lower().split())
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    mixed = np.full(len(hashes) - size + 1, size, np.uint64)
    for at in range(size):
        mixed = (mixed ^ hashes[at:len(hashes) - size + 1 + at]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """Whether each part of the hash range holds an odd number of a set's n-grams, 64 parts a number.

    Every part that differs between two sets holds an n-gram that only one of
    them has, so they differ in at least as many n-grams as parts.  Larger sets
    have more parts.
    """
    parts = 1024
    while 3 * parts < 2 * len(grams):
        parts *= 4
    odd = np.bincount((grams >> np.uint64(20)) % np.uint64(parts), minlength=parts) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def short_sketch(odd: np.ndarray) -> np.ndarray:
    """The parity sketch of the same set with 512 parts, whatever the set's size."""
    return np.bitwise_xor.reduce(odd.reshape(-1, 8), axis=0)


def digest_of(grams: np.ndarray) -> int:
    """The number that all documents with this set share."""
    import xxhash
    return int(np.uint64(xxhash.xxh64_intdigest(grams.tobytes())).astype(np.int64))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text"))


def frequent_ngrams(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of frequent n-grams, sorted, and about how many documents hold each.

    Their number is bounded by their share of all n-grams, whatever the input.
    """
    def count(batches):
        import pyarrow as pa
        keep_alone(WORDS)

        def blocks():
            held, total = [], 0
            for (text,) in rows_of(batches, "text"):
                held.append(ngram_set(text, size))
                total += len(held[-1])
                if total >= COUNT_BLOCK:
                    yield np.concatenate(held)
                    held, total = [], 0
            if held:
                yield np.concatenate(held)

        for block in blocks():
            grams, counts = np.unique(block, return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(grams[often].view(np.int64), 0)),
                 pa.array(np.append(counts[often], 0).astype(np.int64)),
                 pa.array(np.append(np.zeros(often.sum(), np.int64), len(block)))], ["gram", "n", "total"])

    counts = _texts(docs).mapInArrow(count, "gram long, n long, total long").groupBy("gram").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    folder = run_path(docs.sparkSession, "ngram-counts")
    counts.where("total > 0 or n >= 5").write.parquet(folder)
    counts = docs.sparkSession.read.schema("gram long, n long, total long").parquet(folder)
    total = counts.agg(F.sum("total")).first()[0] or 0
    rows = counts.where(F.col("n") >= max(5, FREQUENT_SHARE * total)).select("gram", "n").toArrow()
    grams = rows.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], rows.column("n").to_numpy()[order]


def _profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's set in short: its digest, size, histogram, parity sketch and rare-first prefix."""
    grams, often = frequent_ngrams(docs, size)

    def run(batches):
        import pyarrow as pa
        keep_alone(WORDS)

        def rows():
            for doc, text in rows_of(batches, "doc", "text"):
                own = ngram_set(text, size)
                count = len(own)
                if not count:
                    yield doc, None, 0, None, None, None, []
                    continue
                rank = np.zeros(count, np.int64)
                if len(grams):
                    at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                    rank = np.where(grams[at] == own, often[at], 0)
                prefix = own[np.lexsort((own, rank))[:count - -(-percent * count // 100) + 1]]
                parts = np.bincount((own >> np.uint64(7)) % np.uint64(PARTS), minlength=PARTS)
                odd = parity_sketch(own)
                yield doc, digest_of(own), count, parts.tolist(), odd, short_sketch(odd), prefix.view(np.int64)

        yield from batches_of(rows(), pa.schema([
            ("doc", pa.int64()), ("digest", pa.int64()), ("n", pa.int32()),
            ("parts", pa.list_(pa.int32())), ("odd", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64())), ("prefix", pa.list_(pa.int64()))]))

    return _texts(docs).mapInArrow(
        run, "doc long, digest long, n int, parts array<int>, odd array<long>, bits array<long>, prefix array<long>")


def _saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _sent(ids: DataFrame) -> DataFrame:
    """Saved ids, marked for broadcasting if they are few, so that what they are joined with stays in place."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _nodes(pairs: DataFrame, folder: str, name: str) -> DataFrame:
    return _sent(_saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), folder, name))


def enough(percent: int, shared: str, sizes: str) -> str:
    """Whether sets of these ``sizes`` together are similar if they share so many n-grams."""
    return f"{100 + percent} * ({shared}) >= {percent} * ({sizes})"


#: In how many n-grams two sets differ at least, by their parity sketches.
DIFFERING = "aggregate(zip_with(%s, %s, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"


def _verified(pairs: DataFrame, heads: DataFrame, docs: DataFrame, size: int, percent: int,
              folder: str, name: str) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    side = _saved(heads.select("node", "n", "parts", "odd").join(_nodes(pairs, folder, f"{name}-nodes"), "node"), folder, f"{name}-sides")
    overlap = "aggregate(zip_with(pa, pb, (x, y) -> least(x, y)), 0, (s, x) -> s + x)"
    # Sketches of different lengths tell nothing.
    pairs = (pairs.join(side.toDF("a", "na", "pa", "oa"), "a").join(side.toDF("b", "nb", "pb", "ob"), "b")
             .where(enough(percent, overlap, "na + nb"))
             .where(f"size(oa) <> size(ob) or {enough(percent, f'(na + nb - {DIFFERING % ('oa', 'ob')}) / 2', 'na + nb')}")
             .select("a", "b", "na", "nb"))
    pairs = _saved(pairs, folder, f"{name}-pairs")
    wanted = _saved(heads.select("node", "digest", "doc").join(_nodes(pairs, folder, f"{name}-left"), "node"), folder, f"{name}-docs")

    def sets(batches):
        import pyarrow as pa
        keep_alone(WORDS)

        def rows():
            for node, digest, text in rows_of(batches, "node", "digest", "text"):
                own = ngram_set(text, size)
                # Another document may have the same id.
                if len(own) and digest_of(own) == digest:
                    yield node, own.view(np.int64)

        yield from batches_of(rows(), pa.schema([("node", pa.int64()), ("grams", pa.list_(pa.int64()))]), 128)

    texts = _texts(docs).alias("t").join(_sent(wanted).alias("w"), F.col("t.doc").eqNullSafe(F.col("w.doc"))).select("node", "digest", "text")
    whole = _saved(texts.mapInArrow(sets, "node long, grams array<long>"), folder, f"{name}-sets")
    if whole.count() > wanted.count():  # Rows with the same id and text.
        whole = _saved(whole.dropDuplicates(["node"]), folder, f"{name}-single-sets")
    return (pairs.join(whole.toDF("a", "ga"), "a").join(whole.toDF("b", "gb"), "b")
            .where(enough(percent, "size(array_intersect(ga, gb))", "na + nb")).select("a", "b"))


def connected(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """``doc`` and the smallest id it is connected with, for every document on an edge.

    Each round takes the smallest label among neighbours, then that label's own.
    """
    both = _saved(edges.select("a", "b").union(edges.select("b", "a")).distinct(), folder, f"{name}-edges")
    labels = _saved(both.groupBy(F.col("a").alias("doc")).agg(F.least(F.min("b"), F.first("a")).alias("label")),
                    folder, f"{name}-labels-0")
    number = 0
    while True:
        number += 1
        near = (both.join(labels.toDF("b", "near"), "b").groupBy(F.col("a").alias("doc"))
                .agg(F.min("near").alias("near")))
        lower = labels.join(near, "doc").select("doc", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        jumped = lower.join(labels.toDF("via", "far"), "via", "left").select(
            "doc", F.least("via", "far").alias("label"), "old")
        step = _saved(jumped, folder, f"{name}-labels-{number}")
        labels = step.select("doc", "label")
        if step.where("label < old").isEmpty():
            return labels


def link(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link where their sets of ``size``-word n-grams share at least
    ``percent`` of their union; the component is the smallest id reachable by
    links.  Missing and empty texts link with nothing.  Repeated rows, and different
    texts with one id, are documents of their own.  So are rows without an id, whose
    component is missing only if they link with no document that has one.
    """
    folder = run_path(docs.sparkSession, "ngram-join")
    # Documents with equal sets are one node, compared through one of them and named by its row:
    # such numbers take less room in a shuffle than digests.
    profiles = _saved(_profiles(docs, size, percent).withColumn("row", F.monotonically_increasing_id()), folder, "profiles")
    nodes = _saved(profiles.where("n > 0").groupBy("digest").agg(F.min("doc").alias("first"), F.min(
        F.struct(F.col("doc").isNull(), "doc", "row")).alias("head")).select("digest", "first", F.col("head.row").alias("node")), folder, "nodes")
    profiles = profiles.withColumnRenamed("row", "node")
    copies = _saved(profiles.where("n > 0").select("node").join(nodes, "node", "left_anti"), folder, "copies")
    heads = profiles.where("n > 0").join(_sent(copies), "node", "left_anti")

    rows = heads.select("node", "n", F.posexplode("prefix").alias("pos", "gram"))
    shared = rows.groupBy("gram").agg(F.count("*").alias("holders")).where("holders > 1").select("gram")
    # A copy's own changes leave n-grams that nobody shares; the most typical document has fewest.
    # Counted in a window, the rows move once, and no later step has to join these numbers to them.
    own_grams = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.count("*").over(Window.partitionBy("node"))
    own = _saved(rows.join(shared, "gram").withColumn("odd", own_grams.cast("int")), folder, "shared").withColumn("component", F.col("node"))
    links = seen = labels = None
    for number in range(STAR_ROUNDS + 1):
        if number:
            # Lists whose documents are all in one component by now are done.
            own = own.drop("component").join(_sent(labels), "node", "left").withColumn("component", F.coalesce("label", "node")).drop("label")
            mixed = own.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.min("n").alias("shortest"))
            # A document that has too few n-grams left even for the shortest of the others pairs with none.
            own = _saved(own.join(mixed.where("x < y").select("gram", "shortest"), "gram")
                         .where(enough(percent, "n - pos", "n + shortest")).drop("shortest"), folder, f"apart-{number}")
        columns = ["node", "component", "n", "pos"]
        likely = (f"x.gram = y.gram and x.component <> y.component and 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) and "
                  + enough(percent, "least(x.n - x.pos, y.n - y.pos)", "x.n + y.n"))
        if number < STAR_ROUNDS:
            order = F.struct(F.col("odd") if number == 0 else F.lit(0), F.xxhash64("node", F.lit(number)))
            hubs = own.groupBy("gram").agg(F.min(F.struct(order, *columns)).alias("hub"))
            found = own.alias("x").join(hubs.select("gram", "hub.*").alias("y"), F.expr(likely))
        else:
            few = _nodes(own.select(F.col("node").alias("a"), F.col("node").alias("b")), folder, "apart-nodes")
            sketches = _saved(heads.select("node", "bits").join(few, "node"), folder, "apart-sketches")
            # Both sides have the same columns, so that Spark sends them once.
            last = own.join(sketches, "node").select("gram", "bits", *columns)
            found = last.alias("x").join(last.alias("y"), F.expr(f"x.node < y.node and {likely} and " + enough(
                percent, f"(x.n + y.n - {DIFFERING % ('x.bits', 'y.bits')}) / 2", "x.n + y.n")))
        # A pair is found at the first n-gram they share too, and all others follow it in both.
        pairs = found.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        pairs = _saved(pairs if seen is None else pairs.join(seen, ["a", "b"], "left_anti"), folder, f"found-{number}")
        seen = pairs if seen is None else seen.union(pairs)
        new = _saved(_verified(pairs, heads, docs, size, percent, folder, f"round-{number}"), folder, f"links-{number}")
        links = new if links is None else links.union(new)
        labels = connected(links, folder, f"round-{number}").withColumnRenamed("doc", "node")
    linked = labels.join(nodes.select("node", "first"), "node")
    linked = linked.join(linked.groupBy("label").agg(F.min("first").alias("component")), "label").select("node", "component")
    named = nodes.join(linked, "node", "left").select("digest", F.coalesce("component", "first").alias("component"))
    return profiles.select("doc", "n", "digest").join(named, "digest", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component", "doc").alias("component_id"))
