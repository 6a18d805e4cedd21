"""Per-group first and second moments of a feature matrix and a label.

Two aggregation passes: group means, then cross-products centred on those
means (which avoids the cancellation of raw sums of squares).  Groups
(for instance cross-validation folds) are then merged exactly with the
pairwise update of Chan, Golub and LeVeque, so any union of groups has its
moments without touching the data again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvency.session import materialize


@dataclass
class Moments:
    """n rows; mean of z = [x..., y]; centred cross-product matrix of z."""

    n: float
    mean: np.ndarray
    cross: np.ndarray

    def merge(self, other: "Moments") -> "Moments":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        cross = self.cross + other.cross + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, cross)

    @property
    def p(self) -> int:
        return len(self.mean) - 1


def group_moments(df: DataFrame, features: Sequence[str], label: str,
                  group: str | None = None) -> dict:
    """Moments of [features, label] per value of ``group`` (one key, None,
    when ``group`` is None).  Rows must have no NULLs in these columns.

    Pass 1 aggregates counts and means per group.  Pass 2 centres each row on
    its group's means and forms the cross-product matrix of every Arrow batch
    with NumPy inside the tasks (``mapInPandas``); the partial matrices leave
    each task as (group, cell, sum) rows and Spark adds them up by key, so
    the shuffle holds partitions x cells numbers whatever the row count.
    """
    cols = list(features) + [label]
    k = len(cols)
    gcol = F.col(group) if group else F.lit(0)
    # Saved once: both passes then start from the projected rows.
    data = materialize(df.select(gcol.cast("long").alias("_g"),
                                 *[F.col(c).cast("double").alias(f"_z{i}") for i, c in enumerate(cols)]))
    means = data.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"),
                                   *[F.avg(f"_z{i}").alias(f"_m{i}") for i in range(k)]).collect()
    centre = {int(r["_g"]): np.array([r[f"_m{i}"] for i in range(k)]) for r in means}
    iu = np.triu_indices(k)

    def partial_cross(batches):
        import pandas as pd
        acc = {}
        for b in batches:
            for g, part in b.groupby("_g"):
                z = part[[f"_z{i}" for i in range(k)]].to_numpy(float) - centre[int(g)]
                m = z.T @ z
                acc[g] = acc.get(g, 0) + m
        for g, m in acc.items():
            yield pd.DataFrame({"_g": np.full(len(iu[0]), g, dtype="int64"),
                                "_cell": np.arange(len(iu[0]), dtype="int64"),
                                "_s": m[iu]})

    sums = (data.mapInPandas(partial_cross, "_g long, _cell long, _s double")
            .groupBy("_g", "_cell").agg(F.sum("_s").alias("_s")).collect())
    cross = {g: np.zeros((k, k)) for g in centre}
    for r in sums:
        i, j = iu[0][r["_cell"]], iu[1][r["_cell"]]
        cross[int(r["_g"])][i, j] = cross[int(r["_g"])][j, i] = r["_s"]
    out = {}
    for r in means:
        g = int(r["_g"])
        key = r["_g"] if group else None
        out[key] = Moments(float(r["_n"]), centre[g], cross[g])
    return out


def merge_all(parts) -> Moments:
    it = iter(parts)
    acc = next(it)
    for m in it:
        acc = acc.merge(m)
    return acc
