"""L2-penalised logistic regression of a 0/1 label.

Minimises sum over rows of the log loss + sum(b^2) / (2C) over the slopes
(intercept free, features unscaled, no weights) by damped Newton steps
(iteratively reweighted least squares, the algorithm of Spark's own
generalized linear regression).  Each step is one Spark aggregation whose
result is the objective, gradient and Hessian, k + k(k+1)/2 numbers for k
coefficients, so only model-sized data reaches the driver.  It converges in
a few passes to the exact optimum even on badly scaled accounting ratios,
where quasi-Newton solvers stop early.  ``fit_logistic_groups`` fits one
model per group (for instance per split date of a backtest) with the same
passes, all groups at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvency.session import materialize


class ConvergenceError(RuntimeError):
    """A fit ended before it reached its optimum."""


def linear_predictor(features: Sequence[str], intercept, coefs) -> Column:
    z = F.lit(float(intercept))
    for c, b in zip(features, coefs):
        z = z + F.lit(float(b)) * F.col(c)
    return z


def probability(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def _softplus(z: Column) -> Column:
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def _pass(df: DataFrame, features, label, group, coef_rows: dict):
    """Objective, gradient and Hessian per group at the given coefficients.

    Coefficients travel as a tiny relation (one row per group, so bounded by
    the number of models) joined by broadcast.  Being data rather than
    literals, they leave the generated code of every pass identical, so
    Spark compiles it once.
    """
    k = len(features) + 1
    spark = df.sparkSession
    rows = [(g, *map(float, b)) for g, b in coef_rows.items()]
    schema = "_g " + _gtype(df, group) + ", " + ", ".join(f"_b{i} double" for i in range(k))
    coefs = spark.createDataFrame(rows, schema)
    gcol = F.col(group) if group else F.lit(0)
    data = df.select(gcol.alias("_g"), F.col(label).cast("double").alias("_y"),
                     *[F.col(c).cast("double").alias(f"_x{i + 1}") for i, c in enumerate(features)])
    j = data.join(F.broadcast(coefs), "_g")
    z = F.col("_b0")
    for i in range(1, k):
        z = z + F.col(f"_b{i}") * F.col(f"_x{i}")
    j = j.withColumn("_z", z).withColumn("_p", probability(F.col("_z")))
    xs = [F.lit(1.0)] + [F.col(f"_x{i}") for i in range(1, k)]
    r = F.col("_p") - F.col("_y")
    w = F.col("_p") * (F.lit(1.0) - F.col("_p"))
    aggs = [F.count(F.lit(1)).alias("_n"),
            F.sum(_softplus(F.col("_z")) - F.col("_y") * F.col("_z")).alias("_loss")]
    aggs += [F.sum(r * xs[i]).alias(f"_g{i}") for i in range(k)]
    aggs += [F.sum(w * xs[i] * xs[jj]).alias(f"_h{i}_{jj}") for i in range(k) for jj in range(i, k)]
    out = {}
    for row in j.groupBy("_g").agg(*aggs).collect():
        g = np.array([row[f"_g{i}"] for i in range(k)])
        H = np.zeros((k, k))
        for i in range(k):
            for jj in range(i, k):
                H[i, jj] = H[jj, i] = row[f"_h{i}_{jj}"]
        out[row["_g"]] = (row["_n"], row["_loss"], g, H)
    return out


def _gtype(df, group):
    if not group:
        return "int"
    return dict(df.dtypes)[group]


def _penalised(stats, b, C):
    n, loss, g, H = stats
    k = len(b)
    reg = np.eye(k) / C
    reg[0, 0] = 0.0
    return (loss + 0.5 * (b[1:] @ b[1:]) / C, g + reg @ b, H + reg, n)


def newton(df: DataFrame, features: Sequence[str], label: str, group: str | None = None,
           C: float = 1.0, start: dict | None = None, max_passes: int = 100,
           grad_tol: float = 1e-10) -> dict:
    """Damped Newton per group; returns {group: (intercept, slopes, n, converged)}."""
    k = len(features) + 1
    groups = start or {}
    if not groups:
        keys = [r["_g"] for r in df.select((F.col(group) if group else F.lit(0)).alias("_g"))
                .distinct().collect()]
        groups = {g: np.zeros(k) for g in keys}
    cur = {g: np.asarray(b, dtype=float) for g, b in groups.items()}
    stats = _pass(df, features, label, group, cur)
    state = {g: _penalised(stats[g], cur[g], C) for g in stats}
    cur = {g: cur[g] for g in stats}
    step = {g: 1.0 for g in cur}
    done = {g: False for g in cur}
    for _ in range(max_passes):
        trial = {}
        for g, b in cur.items():
            if done[g]:
                continue
            f, grad, H, n = state[g]
            try:
                d = -np.linalg.solve(H, grad)
            except np.linalg.LinAlgError:
                d = -np.linalg.lstsq(H, grad, rcond=None)[0]
            decrement = -(grad @ d)
            # Stop once the Newton decrement says the objective can fall by
            # no more than rounding, or line search can make no progress.
            if decrement <= 1e-15 * max(abs(f), 1.0) or step[g] < 1e-12 \
                    or np.max(np.abs(grad)) <= grad_tol * max(n, 1):
                done[g] = True
                continue
            trial[g] = (b + step[g] * d, d)
        if not trial:
            break
        tstats = _pass(df, features, label, group, {g: t[0] for g, t in trial.items()})
        for g, (b_new, d) in trial.items():
            f_old, grad_old, _, _ = state[g]
            f_new, grad_new, H_new, n = _penalised(tstats[g], b_new, C)
            if f_new <= f_old + 1e-4 * step[g] * (grad_old @ d):
                cur[g], state[g], step[g] = b_new, (f_new, grad_new, H_new, n), 1.0
            else:
                step[g] *= 0.5
    return {g: (float(cur[g][0]), cur[g][1:].copy(), int(state[g][3]),
                bool(np.max(np.abs(state[g][1])) <= 1e-6 * max(state[g][3], 1)))
            for g in cur}


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, C: float = 1.0):
    """Fit one model; returns (intercept, slopes as an array, n).

    Raises ``ConvergenceError`` where the steps ended before the optimum.
    """
    rows = materialize(df.select(*features, F.col(label).cast("double").alias("_label")))
    res = newton(rows, features, "_label", None, C).get(0)
    if res is None:
        raise ValueError("no training rows")
    b0, b, n_rows, converged = res
    if not converged:
        raise ConvergenceError(f"the logistic fit on {n_rows} rows stopped before its optimum")
    return b0, b, n_rows


def fit_logistic_groups(df: DataFrame, features: Sequence[str], label: str, group: str,
                        C: float = 1.0) -> dict:
    """One model per value of ``group``, fitted together."""
    rows = materialize(df.select(group, *features, label))
    fits = newton(rows, features, label, group, C)
    unfinished = [g for g, (*_, converged) in fits.items() if not converged]
    if unfinished:
        raise ConvergenceError(f"logistic fits stopped before their optimum: {unfinished}")
    return fits
