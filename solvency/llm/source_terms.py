"""How the wording of sources differs, within each language.

Counting every word of every source moves far more text than the result shows.
So a word crosses the network as an 8-byte digest in all counts, and its text is
joined back only for the words that are returned.  For each digest, the smallest and
the largest of its words are kept.  Where they differ, two words share the digest,
and these alone are counted by their text.

A group's share of a word is ``1 + floor(10^9 * (count + 1) / (N + V))``, with ``V``
words in the language and ``N`` occurrences in the group.  Shares ``p`` and ``q``
diverge by ``floor((p - q)^2 / q)``.  All sums are of whole numbers, and exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvency.llm.pieces import batches_of
from solvency.session import run_path

#: A language keeps words that at least so many of its documents hold.
LEAST_DOCUMENTS = 3
SCALE = 1_000_000_000
#: Different words of different groups that a task counts before it writes them down.
HELD_WORDS = 1_000_000
#: Words whose counts by source are compared at once.
BLOCK_CELLS = 2_000_000
#: A-Z in lower case; ASCII characters other than letters become blanks.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters and all characters beyond ASCII."""
    return (text or "").encode().translate(TERM_BYTES).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each ``term`` in each group, counted by task.

    ``first`` marks one row of each word that a task counts.  Each group also has rows
    with an empty term, so that groups without words are known.
    """
    def run(batches):
        import pyarrow as pa
        schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                            ("n", pa.int64()), ("docs", pa.int64()), ("first", pa.bool_())])
        words: dict[tuple, Counter] = defaultdict(Counter)
        holders: dict[tuple, Counter] = defaultdict(Counter)

        def rows():
            seen: set[bytes] = set()
            for (lang, source), counts in words.items():
                yield lang, source, "", 0, 0, False
                for term, n in counts.items():
                    yield lang, source, term.decode(), n, holders[lang, source][term], term not in seen
                    seen.add(term)

        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for lang, source, text in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    own, counts = terms(text), words[lang, source]
                    held -= len(counts)
                    counts.update(own)
                    held += len(counts)
                    holders[lang, source].update(set(own))
                if held > HELD_WORDS:
                    yield from batches_of(rows(), schema, 20_000)
                    words.clear()
                    holders.clear()
                    held = 0
        yield from batches_of(rows(), schema, 20_000)

    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return docs.select(*filled).mapInArrow(run, "lang string, source string, term string, n long, docs long, first boolean")


def shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * counts / sizes) by long division, which stays within 64 bits."""
    whole, rest = np.divmod(counts, sizes)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, sizes)
        whole = whole * 1000 + digit
    return whole + 1


def pair_sums(kept: DataFrame, groups: list) -> DataFrame:
    """``value`` of each ordered pair of a language's sources, summed over its words by task.

    Every worker holds one number for each pair; the result has a row for each.
    """
    by_lang = defaultdict(list)
    for g in sorted(groups, key=lambda g: g.source.encode()):
        by_lang[g.lang].append((g.source, g.size))

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        names = {lang: pa.array([s for s, _ in own], pa.string()) for lang, own in by_lang.items()}
        sizes = {lang: np.array([n for _, n in own], np.int64) for lang, own in by_lang.items()}
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                mine = batch.filter(pc.equal(batch.column(0), lang))
                count = len(sizes[lang])
                total = sums.setdefault(lang, np.zeros((count, count), np.int64))
                step = max(1, BLOCK_CELLS // count)
                for at in range(0, mine.num_rows, step):
                    part = mine.slice(at, step)
                    lists = part.column(1)
                    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
                    place = pc.index_in(pc.list_flatten(lists), names[lang]).to_numpy()
                    counts = np.ones((len(lists), count), np.int64)
                    counts[row, place] += pc.list_flatten(part.column(2)).to_numpy()
                    p = shares(counts, sizes[lang])
                    for other in range(count):
                        q = p[:, other:other + 1]
                        total[:, other] += ((p - q) ** 2 // q).sum(axis=0)
        yield from batches_of(
            ((lang, by_lang[lang][a][0], by_lang[lang][b][0], int(total[a, b]))
             for lang, total in sums.items() for a, b in np.ndindex(total.shape) if a != b),
            pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]))

    return kept.select("lang", "sources", "counts").mapInArrow(
        run, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, best: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks, for each source of a language, all its other sources by how
    much they diverge from it.  Part ``term`` ranks the ``best`` words that the source
    uses more than its language does.  Equal values rank by item, in byte order.

    Missing texts, languages and sources count as empty ones.  Repeated rows count
    as often as they occur.  A language in which no word is common enough has pairs
    of value 0 and no terms.
    """
    spark, folder = docs.sparkSession, run_path(docs.sparkSession, "source-terms")

    def saved(df, name):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    counted = saved(count_terms(docs).withColumn("digest", F.xxhash64("term")), "counted")
    texts = saved(counted.where("first").groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high")), "texts")
    shared = saved(texts.where("low < high").select("digest", F.lit(True).alias("shared")), "shared-digests")
    # ``own`` is empty but for words that share their digest.
    split = counted.where("n > 0").join(shared, "digest", "left").withColumn("own", F.when(F.col("shared"), F.col("term")).otherwise(""))
    by_group = split.groupBy("lang", "source", "digest", "own").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # A word's list holds each source of the language at most once, and the result each pair of them.
    kept = saved(by_group.groupBy("lang", "digest", "own").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("held"))
        .where(F.col("docs") >= LEAST_DOCUMENTS).select("lang", "digest", "own", "total", F.col("held.source").alias("sources"),
                                                       F.col("held.n").alias("counts")), "kept")
    held = kept.select("lang", "digest", "own", "total", F.explode(F.arrays_zip("sources", "counts")).alias("held")).select(
        "lang", F.col("held.sources").alias("source"), "digest", "own", "total", F.col("held.counts").alias("n"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("words"), F.sum("total").alias("all"))
    groups = (counted.where("term = ''").select("lang", "source").distinct()
              .join(held.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", F.expr("coalesce(n, 0) + coalesce(words, 0)").alias("size"),
                      F.expr("coalesce(all, 0) + coalesce(words, 0)").alias("lang_size")))
    groups = saved(groups, "groups")

    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
             .join(pair_sums(kept, groups.collect()), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")))

    share = f"1 + cast(%s + 1 as decimal(20, 0)) * {SCALE} div %s"
    top = (held.join(groups, ["lang", "source"]).withColumns({"p": F.expr(share % ("n", "size")), "q": F.expr(share % ("total", "lang_size"))})
           .where("p > q").select("lang", "source", "digest", "own", F.expr("(p - q) * (p - q) div q").alias("value")))
    group = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    top = top.withColumn("place", F.rank().over(group)).where(F.col("place") <= best)
    top = top.join(texts, "digest").select("lang", "source", F.lit("term").alias("part"),
                                           F.when(F.col("own") == "", F.col("low")).otherwise(F.col("own")).alias("item"), "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [df.withColumn("rank", F.row_number().over(order)) for df in (pairs, top)]
    return ranked[0].union(ranked[1].where(F.col("rank") <= best))
