"""Scoring documents by the cross-entropy difference of two language models.

A target model is counted over chosen documents and a background model over
all, both as bigrams over the ids of one tokenizer, so they share a vocabulary.
A document scores the mean difference of its tokens' losses: the lower, the
more it resembles the target.

Both models keep every bigram of every document, in a table that grows with the
input.  Workers hold only the most common ones; documents are joined with the
table for the others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvency.llm.pieces import batches_of, byte_encoder, rows_of
from solvency.session import run_path

#: Bigrams that make up this share of all tokens are broadcast: at most 1 / COMMON_SHARE.
#: The others are too rare to burden one task of a join.
COMMON_SHARE = 1e-6
#: Up to so many target ids are sent to every worker; more are joined by a shuffle.
BROADCAST_TARGETS = 5_000_000
NAMES = ["key", "row", "times", "doc_id", "target", "background"]
#: Weight of the unigram in a context's distribution, in tokens.
SMOOTHING = 50.0
#: A task adds up its counts until it holds so many different bigrams.
HELD_BIGRAMS = 4_000_000
BLOCK_TOKENS = 1_000_000


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of both models' counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.array([], int)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def bigram_keys(ids: np.ndarray, size: int) -> np.ndarray:
    """Each token with the one before it; ``size`` - 1 stands before the first."""
    return np.append(size - 1, ids[:-1]).astype(np.int64) * size + ids


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and the little-endian 2-byte ``ids`` of each text."""
    def run(batches):
        import pyarrow as pa
        encoder = byte_encoder(tokenizer_path)
        yield from batches_of(((doc, encoder.encode(text)) for doc, text in rows_of(batches, "doc_id", "text")),
                              pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())]))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids binary")


def count_bigrams(encoded: DataFrame, size: int) -> DataFrame:
    """``bigram``, ``n_all`` and ``n_target`` over all documents; ``encoded`` has ``ids`` and ``target``."""
    def run(batches):
        import pyarrow as pa

        def out(keys, counts):
            for at in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(keys[at:at + 100_000]), *(
                    pa.array(counts[at:at + 100_000, i].copy()) for i in (0, 1))], ["bigram", "n_all", "n_target"])

        keys, counts = np.array([], np.int64), np.zeros((0, 2), np.int64)
        held, marks, tokens = [], [], 0

        def absorbed():
            new = np.concatenate([keys, *held])
            target = np.repeat(marks, [len(h) for h in held]).astype(np.int64)
            return _merged(new, np.concatenate([counts, np.column_stack([np.ones_like(target), target])]))

        for raw, target in rows_of(batches, "ids", "target"):
            ids = np.frombuffer(raw, "<u2")
            if len(ids):
                held.append(bigram_keys(ids, size))
                marks.append(bool(target))
                tokens += len(ids)
            if tokens >= BLOCK_TOKENS:
                keys, counts = absorbed()
                held, marks, tokens = [], [], 0
                if len(keys) > HELD_BIGRAMS:
                    yield from out(keys, counts)
                    keys, counts = np.array([], np.int64), np.zeros((0, 2), np.int64)
        if held:
            keys, counts = absorbed()
        yield from out(keys, counts)

    return (encoded.select("ids", "target")
            .mapInArrow(run, "bigram long, n_all long, n_target long")
            .groupBy("bigram").agg(F.sum("n_all").alias("n_all"), F.sum("n_target").alias("n_target")))


def _totals(counts: DataFrame, place: str, size: int) -> np.ndarray:
    """Sums of ``n_target`` and ``n_all`` for each token at one place of the bigrams."""
    totals = np.zeros((size, 2))
    sums = counts.groupBy(F.expr(place).alias("id")).agg(F.sum("n_target"), F.sum("n_all")).toArrow()
    totals[sums.column(0).to_numpy()] = np.column_stack([sums.column(i).to_numpy() for i in (1, 2)])
    return totals


def score(docs: DataFrame, targets: DataFrame, tokenizer_path: str, vocabulary: int = 50_257) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` of every document.

    ``targets`` lists the ``doc_id`` of target documents.  Losses are means per
    token in nats, and ``score`` is target minus background.  A missing or empty
    text has no tokens and null losses.

    A token's loss is that of an unseen bigram, less a gain that depends only on
    the bigram and its count.  So the gains of rare bigrams can be joined and
    added up apart from the rest.
    """
    size, spark = vocabulary + 1, docs.sparkSession
    folder = run_path(spark, "bigrams")
    encode(docs, tokenizer_path).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/ids")
    encoded = spark.read.schema("doc_id long, ids binary, row long").parquet(f"{folder}/ids")
    targets.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().write.parquet(f"{folder}/targets")
    chosen = spark.read.schema("doc_id long").parquet(f"{folder}/targets").withColumn("target", F.lit(True))
    if chosen.count() <= BROADCAST_TARGETS:
        chosen = F.broadcast(chosen)  # Then no document's ids move.
    count_bigrams(encoded.join(chosen, "doc_id", "left"), size).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("bigram long, n_all long, n_target long").parquet(f"{folder}/counts")

    single = _totals(counts, f"bigram % {size}", size)
    prior = SMOOTHING * (single + 1) / (single.sum(axis=0) + size)
    context = np.log(_totals(counts, f"bigram div {size}", size) + SMOOTHING)
    priors = spark.createDataFrame([(i, *p) for i, p in enumerate(prior.tolist())],
                                   "token long, target_prior double, background_prior double")
    gains = (counts.withColumn("token", F.expr(f"bigram % {size}")).join(F.broadcast(priors), "token").select(
        "bigram", "n_all", F.log1p(F.col("n_target") / F.col("target_prior")).alias("target_gain"),
        F.log1p(F.col("n_all") / F.col("background_prior")).alias("background_gain")))
    is_common = F.col("n_all") >= COMMON_SHARE * float(single[:, 1].sum())
    common = gains.where(is_common).orderBy("bigram").toArrow()
    model = spark.sparkContext.broadcast((
        common.column("bigram").to_numpy(), np.column_stack([common.column(i).to_numpy() for i in (2, 3)]),
        context, np.log(prior)))

    def run(batches):
        """A row for each document, and one for each of its bigrams that isn't common."""
        import pyarrow as pa
        known, gain, context, prior = model.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, doc_ids, texts = (part.column(part.schema.get_field_index(c)) for c in ("row", "doc_id", "ids"))
                rows, texts = rows.to_numpy(), texts.to_pylist()
                lengths = np.array([len(t) // 2 for t in texts])
                ids = np.frombuffer(b"".join(texts), "<u2").astype(np.int64)
                doc = np.repeat(np.arange(len(rows)), lengths)
                before = np.append(size - 1, ids[:-1])[:len(ids)]
                before[(np.cumsum(lengths) - lengths)[lengths > 0]] = size - 1
                own = before * size + ids
                losses = context[before] - prior[ids]
                place = np.searchsorted(known, own)
                place[place == len(known)] = 0
                found = known[place] == own if len(known) else np.zeros(len(own), bool)
                losses[found] -= gain[place[found]]
                target, background = (np.bincount(doc, losses[:, i], len(rows)) for i in (0, 1))
                # Numbers below zero are no bigrams: these rows match nothing and spread evenly.
                yield pa.RecordBatch.from_arrays([
                    pa.array(-1 - rows), pa.array(rows), pa.array(lengths), doc_ids, pa.array(target), pa.array(background)], NAMES)
                own, doc = own[~found], doc[~found]
                order = np.lexsort((own, doc))
                own, doc = own[order], doc[order]
                starts = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (doc[1:] != doc[:-1]))[:len(own)])
                times = np.diff(np.append(starts, len(own)))
                for i in range(0, len(starts), 50_000):
                    some = starts[i:i + 50_000]
                    nothing = pa.nulls(len(some), pa.int64()), *[pa.nulls(len(some), pa.float64())] * 2
                    yield pa.RecordBatch.from_arrays([
                        pa.array(own[some]), pa.array(rows[doc[some]]), pa.array(times[i:i + 50_000]), *nothing], NAMES)

    parts = encoded.mapInArrow(
        run, "key long, row long, times long, doc_id long, target double, background double")
    rare = gains.where(~is_common).select(F.col("bigram").alias("key"), "target_gain", "background_gain")
    sums = parts.join(rare, "key", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum(F.when(F.col("key") < 0, F.col("times"))).alias("n_tokens"),
        *(F.sum(F.coalesce(F.col(name), -F.col("times") * F.col(f"{name}_gain"))).alias(name)
          for name in ("target", "background")))
    loss = {name: F.when(F.col("n_tokens") > 0, F.col(name) / F.col("n_tokens")) for name in ("target", "background")}
    return sums.select("doc_id", "n_tokens", loss["target"].alias("target_loss"), loss["background"].alias("background_loss"),
                       (loss["target"] - loss["background"]).alias("score"))
