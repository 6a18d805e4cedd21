"""Failure scoring on the farm sample: target coding, principal components,
Fisher's linear discriminant and their comparison by ROC area.

Moments (means and centred cross-products) are aggregated by Spark; only
the 22 x 22 matrices reach the driver, where the eigen-decomposition and the
discriminant solve run; scores are then column expressions over all farms.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.models.moments import group_moments
from solvency.operators.cleaning import binary_target, complete_cases
from solvency.operators.ranking import auc_by_group, roc_points
from solvency.operators.reshape import unpivot
from solvency.sources import tables
from solvency.sources.schemas import FARM_RATIOS

PC1_THRESHOLD = 0.02
#: Ratios of the short discriminant model.
SELECTED_RATIOS = ["r2", "r3", "r7", "r14", "r17", "r18", "r21", "r32", "r36"]
NAN = float("nan")


def farm_binary_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0 for 'sound', 1 for any other outcome, NULL kept; target first."""
    return binary_target(tables.farms(spark, tables_dir), "diff", "sound")


def complete_farms(farms: DataFrame, ratios: Sequence[str] = FARM_RATIOS) -> DataFrame:
    return complete_cases(farms, required=ratios)


def _moments(df: DataFrame, group: str | None = None, ratios: Sequence[str] = FARM_RATIOS):
    # The moment helper takes features plus one label; the last ratio plays
    # the label's part, so all ratios are covered.
    return group_moments(df, ratios[:-1], ratios[-1], group)


def principal_components(farms: DataFrame):
    """Means, population deviations, eigenvalues (descending) and unit
    eigenvectors (columns, each signed so its largest-magnitude entry is
    positive) of the ratios' correlation matrix.  Without farms, all are NaN."""
    m = _moments(farms).get(None)
    if m is None:
        p = len(FARM_RATIOS)
        return np.full(p, NAN), np.full(p, NAN), np.full(p, NAN), np.full((p, p), NAN)
    sd = np.sqrt(np.diag(m.cross) / m.n)
    corr = m.cross / m.n / np.outer(sd, sd)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    return m.mean, sd, vals, vecs


def pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, vals, vecs = principal_components(complete_farms(tables.farms(spark, tables_dir)))
    p = len(FARM_RATIOS)
    rows = [(r, float(vecs[i, 0] * np.sqrt(vals[0])), float(vecs[i, 1] * np.sqrt(vals[1])),
             float(vals[0]), float(vals[1]), float(vals[0] / p), float(vals[1] / p))
            for i, r in enumerate(FARM_RATIOS)]
    return spark.createDataFrame(rows, "ratio string, pc1 double, pc2 double, eigenvalue1 double, "
                                       "eigenvalue2 double, explained1 double, explained2 double").replace(NAN, None)


def _dot(weights, cols, mean=None, scale=None):
    acc = F.lit(0.0)
    for i, c in enumerate(cols):
        x = F.col(c)
        if mean is not None:
            x = (x - F.lit(float(mean[i]))) / F.lit(float(scale[i]))
        acc = acc + F.lit(float(weights[i])) * x
    return acc


def pca_score_frame(farms: DataFrame) -> DataFrame:
    kept = complete_farms(farms)
    mean, sd, _, vecs = principal_components(kept)
    pc1 = _dot(vecs[:, 0], FARM_RATIOS, mean, sd)
    pc2 = _dot(vecs[:, 1], FARM_RATIOS, mean, sd)
    return kept.select("farm_id", "diff", pc1.alias("pc1"), pc2.alias("pc2"),
                       (pc1 > F.lit(PC1_THRESHOLD)).alias("flagged"))


def pca_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pca_score_frame(tables.farms(spark, tables_dir))


class Discriminant(NamedTuple):
    """Class means, and the weights with the within-class deviation of their scores.

    A mean is None for an empty class; weights and deviation are None when a class is
    empty or the pooled covariance is singular.
    """
    sound: np.ndarray | None
    failing: np.ndarray | None
    weights: np.ndarray | None = None
    deviation: float | None = None


def judged_farms(farms: DataFrame, ratios: Sequence[str] = FARM_RATIOS) -> DataFrame:
    """Farms with all ``ratios`` and a known outcome, as ``target`` (failing = 1, sound = 0)."""
    return (complete_farms(farms, ratios).where(F.col("diff").isin("failing", "sound"))
            .withColumn("target", F.when(F.col("diff") == "failing", 1).otherwise(0)))


def fit_discriminant(judged: DataFrame, ratios: Sequence[str] = FARM_RATIOS) -> Discriminant:
    """Fisher's discriminant: w = S^-1 (m1 - m0), with S the pooled within-class
    covariance (divisor n - 2)."""
    parts = _moments(judged, "target", ratios)
    means = [parts[k].mean if k in parts else None for k in (0, 1)]
    n = sum(m.n for m in parts.values())
    if len(parts) < 2 or n <= 2:
        return Discriminant(*means)
    S = (parts[0].cross + parts[1].cross) / (n - 2)
    if np.linalg.matrix_rank(S) < len(S):
        return Discriminant(*means)
    w = np.linalg.solve(S, means[1] - means[0])
    return Discriminant(*means, w, float(np.sqrt(w @ S @ w)))


def lda_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class means and discriminant weights of the farm ratios, for all ratios and the selected ones.

    ``coefficient`` is the weight on the scale where scores have a within-class variance
    of 1.  Positive values point to failure.
    """
    farms = tables.farms(spark, tables_dir)
    rows = []
    for model, ratios in (("all", FARM_RATIOS), ("selected", SELECTED_RATIOS)):
        d = fit_discriminant(judged_farms(farms, ratios), ratios)
        scaled = d.weights / d.deviation if d.deviation else None
        rows += [(model, ratio, *(None if v is None else float(v[i]) for v in (d.sound, d.failing, d.weights, scaled)))
                 for i, ratio in enumerate(ratios)]
    return spark.createDataFrame(rows, "model string, ratio string, mean_sound double, mean_failing double, "
                                       "weight double, coefficient double")


def lda_frame(farms: DataFrame) -> DataFrame:
    """Discriminant score of failing (1) against sound (0) farms: w . (x - (m1 + m0) / 2).

    NULL when a class is empty or the covariance is singular.
    """
    kept = judged_farms(farms)
    d = fit_discriminant(kept)
    score = F.lit(None).cast("double")
    if d.weights is not None:
        score = _dot(d.weights, FARM_RATIOS, (d.failing + d.sound) / 2, np.ones(len(FARM_RATIOS)))
    return kept.select("farm_id", F.col("target").cast("int").alias("target"), score.alias("score"))


def lda_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lda_frame(tables.farms(spark, tables_dir))


def farm_failure_rate_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of failing farms in each 0.01-wide class of every ratio.

    Each ratio is cut on its own over the farms where it is known, in exact
    decimal arithmetic (the double 0.29 falls in class 29, not 28)."""
    farms = tables.farms(spark, tables_dir).where(F.col("diff").isin("failing", "sound"))
    known = unpivot(farms, FARM_RATIOS, "ratio", "value", keep=["diff"]).where("value is not null and not isnan(value)")
    classes = known.withColumn("bin", F.expr("cast(floor(try_cast(value as decimal(34, 12)) * 100) as long)"))
    counts = classes.groupBy("ratio", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("diff") == "failing").alias("failing"))
    return counts.select("ratio", "bin", (F.col("bin").cast("decimal(38, 2)") / F.lit(100)).cast("double").alias("lower"),
                         "n", "failing", (F.col("failing") / F.col("n")).alias("failure_rate"))


def scored_farms(farms: DataFrame) -> DataFrame:
    """``score`` (pc1 or lda), ``value`` and ``target`` of farms scored by both
    (failing = 1, sound = 0)."""
    pca = pca_score_frame(farms).select("farm_id", "pc1")
    lda = lda_frame(farms).select("farm_id", "target", F.col("score").alias("lda"))
    return unpivot(lda.join(pca, "farm_id"), ["pc1", "lda"], "score", "value", keep=["target"])


def farm_roc_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curves of PC1 and of the discriminant score: a row per score and distinct value."""
    return roc_points(scored_farms(tables.farms(spark, tables_dir)).withColumnRenamed("score", "name"),
                      "value", "target", ["name"]).withColumnRenamed("name", "score")


def farm_score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC areas of PC1 and of the discriminant score."""
    long = scored_farms(tables.farms(spark, tables_dir))
    counted = long.groupBy("score").agg(F.count(F.lit(1)).alias("_all"),
                                        F.sum("target").alias("_pos"))
    auc = auc_by_group(long, ["score"], "value", "target")
    # Scores may be NULL (singular discriminant): n and positives still count all farms.
    return counted.join(auc.select("score", "auc"), "score", "left").select(
        "score", F.col("_all").cast("long").alias("n"),
        F.col("_pos").cast("long").alias("positives"), "auc")
