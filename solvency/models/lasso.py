"""Linear Lasso from moments: fits, cross-validation and selection.

Minimises sum((y - b0 - x.b)^2) / (2n) + alpha * sum(|b|) with a free
intercept.  With centred moments the problem is
0.5 b'Gb - c'b + alpha |b|_1 where G = Sxx / n and c = Sxy / n, solved by
cyclic coordinate descent with covariance updates.  The data is read only
to build the moments; every fit and held-out error follows from them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from solvency.models.logistic import ConvergenceError
from solvency.models.moments import Moments, merge_all

ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)


def _soft(x: float, t: float) -> float:
    if x > t:
        return x - t
    if x < -t:
        return x + t
    return 0.0


def coordinate_descent(G: np.ndarray, c: np.ndarray, alpha: float, tol: float = 1e-13,
                       max_sweeps: int = 200000) -> np.ndarray:
    """argmin 0.5 b'Gb - c'b + alpha |b|_1 (columns with G_jj = 0 stay 0)."""
    p = len(c)
    b = np.zeros(p)
    grad = c.copy()                 # c - G b
    diag = np.diag(G).copy()
    usable = diag > 0
    scale = np.sqrt(np.where(usable, diag, 1.0))

    def sweep(idx):
        biggest = 0.0
        for j in idx:
            old = b[j]
            rho = grad[j] + diag[j] * old
            new = _soft(rho, alpha) / diag[j]
            if new != old:
                np.subtract(grad, G[:, j] * (new - old), out=grad)
                b[j] = new
                biggest = max(biggest, abs(new - old) * scale[j])
        return biggest

    all_idx = np.flatnonzero(usable)
    for _ in range(max_sweeps):
        if sweep(all_idx) < tol:
            break
        active = np.flatnonzero(b != 0)
        for _ in range(max_sweeps):
            if sweep(active) < tol:
                break
    # Rounding can keep the last changes above ``tol``; the optimality conditions tell.
    if kkt_violation(G[np.ix_(usable, usable)], c[usable], b[usable], alpha) > 1e-6 * (1 + np.abs(c).max(initial=0.0)):
        raise ConvergenceError(f"the Lasso fit with penalty {alpha} stopped before its optimum")
    return b


def kkt_violation(G: np.ndarray, c: np.ndarray, b: np.ndarray, alpha: float) -> float:
    """Largest breach of the Lasso optimality conditions."""
    grad = c - G @ b
    zero = b == 0
    v_zero = np.max(np.abs(grad[zero]) - alpha, initial=0.0)
    v_nz = np.max(np.abs(grad[~zero] - alpha * np.sign(b[~zero])), initial=0.0)
    return max(v_zero, v_nz)


def fit_unscaled(m: Moments, alpha: float) -> tuple[float, np.ndarray]:
    """Lasso on the raw features; returns (intercept, slopes)."""
    p = m.p
    G = m.cross[:p, :p] / m.n
    c = m.cross[:p, p] / m.n
    b = coordinate_descent(G, c, alpha)
    return m.mean[p] - m.mean[:p] @ b, b


def fit_standardized(m: Moments, alpha: float) -> tuple[float, np.ndarray]:
    """Lasso on features standardised by mean and population deviation of
    the fitting rows (constant features give 0); returns intercept and
    slopes on the original scale."""
    p = m.p
    var = np.diag(m.cross)[:p] / m.n
    sd = np.sqrt(np.maximum(var, 0.0))
    ok = sd > 0
    inv = np.where(ok, 1.0 / np.where(ok, sd, 1.0), 0.0)
    G = m.cross[:p, :p] / m.n * np.outer(inv, inv)
    c = m.cross[:p, p] / m.n * inv
    bz = coordinate_descent(G, c, alpha)
    beta = bz * inv
    return m.mean[p] - m.mean[:p] @ beta, beta


def held_out_mse(train: Moments, test: Moments, intercept: float, beta: np.ndarray) -> float:
    """Mean squared error on ``test`` rows of the fit, from moments alone."""
    p = test.p
    Mxx, mxy, syy = test.cross[:p, :p], test.cross[:p, p], test.cross[p, p]
    shift = test.mean[p] - intercept - test.mean[:p] @ beta
    sse = syy - 2 * beta @ mxy + beta @ Mxx @ beta + test.n * shift ** 2
    return float(max(sse, 0.0) / test.n)


def cross_validate(folds: dict, alphas: Sequence[float] = ALPHAS):
    """Mean held-out MSE per alpha over contiguous folds, scaling inside
    each training part; returns [(alpha, mean_mse)] in alpha order."""
    keys = sorted(folds)
    out = []
    for a in alphas:
        errs = []
        for k in keys:
            train = merge_all(folds[j] for j in keys if j != k)
            b0, beta = fit_standardized(train, a)
            errs.append(held_out_mse(train, folds[k], b0, beta))
        out.append((float(a), float(np.mean(errs))))
    return out


def contiguous_fold(position, n: int, k: int = 5):
    """Fold number of a 0-based row position: k contiguous folds, the first
    (n mod k) one row longer.  Works on Spark columns and on integers."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    if q == 0:
        return position
    try:
        from pyspark.sql import Column
        from pyspark.sql import functions as F
        if isinstance(position, Column):
            return (F.when(position < big, F.floor(position / (q + 1)))
                    .otherwise(F.lit(r) + F.floor((position - big) / q)).cast("int"))
    except ImportError:
        pass
    return position // (q + 1) if position < big else r + (position - big) // q
