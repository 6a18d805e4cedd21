"""A quality classifier trained by co-training on two views of a document.

One classifier sees the text's words and shape, the other the page's metadata.
In each round, both label the unlabelled documents of which they are surest, some of
each class, and these labels train the other.  Held-out labels then calibrate the two
scores and weigh them into one probability that a document is good: of good quality,
not toxic.

The models are fitted on samples of bounded size (``SAMPLE_ROWS`` labelled and
``UNLABELLED_ROWS`` other documents); every document is scored.  Spark chooses the
features, so that only their numbers reach the driver, however long the texts are.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvency.llm.pieces import batches_of, rows_of
from solvency.session import run_path

#: Labelled documents drawn to fit the models on: all, where there are no more.
SAMPLE_ROWS = 12_000
#: Documents drawn besides, for the views to label.
UNLABELLED_ROWS = 8_000
ROUNDS = 3
#: In each round a view passes on this share of the number of known labels, of each class by its share.
PASSED_ON = 0.01
#: Features per view: those that tell good from bad most surely.
FEATURES = 300
RIDGE = 3.0
#: Upper-case letters become lower case, and all that isn't a letter a blank.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))
SYMBOLS = b"#*$%&|<>!"


def text_features(text: str | None) -> set[bytes]:
    """The distinct words, and tenths of symbols and of capitals per word."""
    raw = (text or "").encode()
    words = raw.translate(LETTERS).split()
    if not words:
        return {b"=empty"}
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    capitals = sum(map(str.isupper, (text or "").split()))
    found = set(words)
    found.add(b"=symbols%d" % min(10, 10 * symbols // len(words)))
    found.add(b"=capitals%d" % min(10, 10 * capitals // len(words)))
    found.add(b"=different%d" % (10 * len(found) // (len(words) + 2)))
    return found


def page_features(lang: str | None, source: str | None, chars: int | None) -> set[bytes]:
    """Language, host and size class."""
    return {f"lang={lang}".encode(), f"source={source}".encode(), b"size=%d" % int(chars or 0).bit_length()}


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (y - p) - penalty * w
        hessian = (x * (p * (1 - p) + 1e-9)[:, None].astype(x.dtype)).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        w += step * min(1, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return w


def teach(odds: np.ndarray, open_rows: np.ndarray, share_good: float, most: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows, about ``most``, of which a view is surest that they are good, and bad.

    A view tells nothing of a document that it finds no likelier to be of the class
    than any other.
    """
    usual = math.log(share_good / (1 - share_good))
    order = open_rows[np.argsort(-odds[open_rows], kind="stable")]
    good = order[:math.ceil(most * share_good)]
    bad = order[::-1][:math.ceil(most * (1 - share_good))]
    return good[odds[good] > usual], bad[odds[bad] < usual]


def co_train(views: list[np.ndarray], good: np.ndarray, known: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The weights of both views, and the labels that each learned from: 1, 0, or -1 for none.

    ``views`` hold a row of features for each document.
    """
    lessons = [np.where(known, good, -1) for _ in views]
    share = float(good[known].mean())
    for number in range(ROUNDS + 1):
        weights = [_logistic(x[lesson >= 0], lesson[lesson >= 0]) for x, lesson in zip(views, lessons)]
        if number == ROUNDS:
            return weights, lessons
        odds = [x @ w[:-1] + w[-1] for x, w in zip(views, weights)]
        for teacher, pupil in ((0, 1), (1, 0)):
            sure_good, sure_bad = teach(odds[teacher], np.flatnonzero((good < 0) & (lessons[pupil] < 0)), share, PASSED_ON * known.sum())
            lessons[pupil][sure_good], lessons[pupil][sure_bad] = 1, 0


def choose_features(sample: DataFrame, view: str) -> list[str]:
    """The ``FEATURES`` that tell good from bad documents most surely, by the labels not held out."""
    known = sample.where("good is not null and not held")
    sizes = {r.good: r.n for r in known.groupBy("good").agg(F.count("*").alias("n")).collect()}
    both = F.col("n0") + F.col("n1")
    share = (both + 1) / (sizes[0] + sizes[1] + 2)
    surety = F.abs(F.col("n0") / sizes[0] - F.col("n1") / sizes[1]) / F.sqrt(share * (1 - share))
    counts = known.select("good", F.explode(view).alias("feature")).groupBy("feature").agg(
        F.count_if(F.col("good") == 0).alias("n0"), F.count_if(F.col("good") == 1).alias("n1"))
    return [r.feature for r in counts.orderBy(surety.desc(), "feature").limit(FEATURES).collect()]


def feature_numbers(view: str, names: list[str]) -> Column:
    """The places in ``names`` of those features that a document has."""
    known = F.array(*map(F.lit, names))
    return F.transform(F.array_intersect(view, known), lambda f: F.array_position(known, f).cast("int") - 1).alias(view)


def fit(sample: DataFrame) -> Callable | None:
    """A function from both feature sets to the probability of a good document.

    ``sample`` is that of ``draw_sample``.  Returns None where the labels don't hold at
    least five documents of each kind.
    """
    counts = {r.good: r.n for r in sample.groupBy("good").agg(F.count("*").alias("n")).collect()}
    if min(counts.get(0, 0), counts.get(1, 0)) < 5:
        return None
    names = [choose_features(sample, view) for view in ("text_features", "page_features")]
    numbers = [feature_numbers(view, own) for view, own in zip(("text_features", "page_features"), names)]
    rows = sample.select("doc_id", "held", F.coalesce("good", F.lit(-1)).alias("good"), *numbers).orderBy("doc_id").toArrow()
    good, held = rows.column("good").to_numpy(), rows.column("held").to_numpy()
    views = []
    for view, own in zip(("text_features", "page_features"), names):
        lists = rows.column(view).combine_chunks()
        x = np.zeros((len(good), len(own)), np.float32)
        x[np.repeat(np.arange(len(good)), np.diff(lists.offsets.to_numpy())), lists.values.to_numpy()] = 1
        views.append(x)
    weights, _ = co_train(views, good, (good >= 0) & ~held)
    # Held-out labels calibrate both views and weigh them.
    odds = np.column_stack([x[held] @ w[:-1] + w[-1] for x, w in zip(views, weights)])
    mix = _logistic(odds, good[held], 0.1)
    (word_weights, word_base), (page_weights, page_base) = (
        ({f.encode(): float(v) for f, v in zip(own, w)}, float(w[-1])) for own, w in zip(names, weights))

    def probability(text: set[bytes], page: set[bytes]) -> float:
        a = word_base + sum(word_weights[f] for f in text & word_weights.keys())
        b = page_base + sum(page_weights[f] for f in page & page_weights.keys())
        return 1 / (1 + math.exp(-max(-30, min(30, mix[0] * a + mix[1] * b + mix[2]))))

    return probability


def _metadata(docs: DataFrame) -> list:
    return [F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"),
            F.col("n_chars").cast("long").alias("n_chars")]


def draw_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, unlabelled: int = UNLABELLED_ROWS) -> DataFrame:
    """Features and labels of at most ``rows`` labelled documents and ``unlabelled`` others.

    Those with the smallest hashes of their ids are drawn, from each kind apart,
    so that labels count in full however few of the documents have one.  Every fifth
    label of a class is ``held`` out.  Of rows that share an id, one is drawn.
    """
    marks = labels.groupBy("doc_id").agg(F.min(F.expr("cast(quality = 1 and toxic = 0 as int)")).alias("good"))
    marked = docs.select("doc_id").where("doc_id is not null").distinct().join(marks, "doc_id", "left")
    labelled, others = [marked.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
                        for kind, most in (("good is not null", rows), ("good is null", unlabelled))]
    # The windows see no more than the sample.
    place = F.row_number().over(Window.partitionBy("good").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.union(others).withColumn("held", F.col("good").isNotNull() & (place % 5 == 1))

    def features(batches):
        import pyarrow as pa
        yield from batches_of(((doc, good, held, [f.decode() for f in text_features(text)], [f.decode() for f in page_features(lang, source, chars)])
                               for doc, good, held, text, lang, source, chars
                               in rows_of(batches, "doc_id", "good", "held", "text", "lang", "source", "n_chars")),
                              pa.schema([("doc_id", pa.int64()), ("good", pa.int32()), ("held", pa.bool_()),
                                         ("text_features", pa.list_(pa.string())), ("page_features", pa.list_(pa.string()))]), 64)

    drawn = (docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"), *_metadata(docs)).join(F.broadcast(chosen), "doc_id")
             .mapInArrow(features, "doc_id long, good int, held boolean, text_features array<string>, page_features array<string>")
             .groupBy("doc_id").agg(F.min(F.struct("good", "held", "text_features", "page_features")).alias("s")).select("doc_id", "s.*"))
    folder = run_path(docs.sparkSession, "labelled-sample")
    drawn.write.parquet(folder)
    return docs.sparkSession.read.schema(drawn.schema).parquet(folder)


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All columns of ``docs``, ``p_good`` and ``kept`` (a half or more).

    Missing texts and metadata are features like others, and repeated rows are scored
    alike.  Without enough labels
    there is nothing to learn: p_good is null and every document kept.
    """
    probability = fit(draw_sample(docs, labels))
    if probability is None:
        return docs.withColumn("p_good", F.lit(None).cast("double")).withColumn("kept", F.lit(True))

    @F.pandas_udf("double")
    def p_good(text, lang, source, chars):
        import pandas as pd
        lang, source = lang.astype(object).where(lang.notna(), None), source.astype(object).where(source.notna(), None)
        return pd.Series([probability(text_features(t), page_features(a, b, c))
                          for t, a, b, c in zip(text, lang, source, chars.fillna(0))])

    scored = docs.withColumn("p_good", p_good(F.col("text").cast("string"), *_metadata(docs)))
    return scored.withColumn("kept", F.col("p_good") >= 0.5)
