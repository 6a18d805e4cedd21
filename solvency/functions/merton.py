"""Vectorised solver of the Merton equations for arrays of firm-days.

Given equity value E, default point D, equity volatility sE, rate r and
horizon T, find asset value V and asset volatility sV with

    E      = V N(d1) - D exp(-rT) N(d2)
    sE E   = N(d1) sV V
    d1     = (ln(V / D) + (r + sV^2 / 2) T) / (sV sqrt(T)),  d2 = d1 - sV sqrt(T).

A few fixed-point sweeps give a safe start, then Newton steps on the 2 x 2
system (with step halving that keeps V and sV positive) converge
quadratically.  Works on NumPy arrays, one Arrow batch at a time.
"""

from __future__ import annotations

import math

import numpy as np

_erfc = np.frompyfunc(math.erfc, 1, 1)


def ncdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(-np.asarray(x, dtype=float) / math.sqrt(2.0)).astype(float)


def npdf(x: np.ndarray) -> np.ndarray:
    return np.exp(-0.5 * x * x) / math.sqrt(2.0 * math.pi)


def _residuals(V, s, E, D, sE, r, T):
    rt = math.sqrt(T)
    d1 = (np.log(V / D) + (r + 0.5 * s * s) * T) / (s * rt)
    d2 = d1 - s * rt
    N1, N2 = ncdf(d1), ncdf(d2)
    f1 = V * N1 - D * np.exp(-r * T) * N2 - E
    f2 = V * N1 * s - sE * E
    return f1, f2, d1, d2, N1


def solve(E, D, sE, r, T: float = 1.0, max_newton: int = 60, warm: int = 20, tol: float = 1e-10):
    """Returns (V, sV, converged) arrays; NaN where inputs are unusable."""
    E, D, sE, r = (np.asarray(a, dtype=float) for a in (E, D, sE, r))
    ok = (E > 0) & (D > 0) & (sE > 0) & np.isfinite(r) & np.isfinite(E) & np.isfinite(D) \
        & np.isfinite(sE)
    V = np.where(ok, E + D, np.nan)
    s = np.where(ok, sE * E / (E + D), np.nan)
    Ek, Dk, sEk, rk = (np.where(ok, a, 1.0) for a in (E, D, sE, r))
    V, s = np.where(ok, V, 2.0), np.where(ok, s, 0.5)
    rt = math.sqrt(T)
    for _ in range(warm):
        _, _, d1, d2, N1 = _residuals(V, s, Ek, Dk, sEk, rk, T)
        N1 = np.maximum(N1, 1e-300)
        V = (Ek + Dk * np.exp(-rk * T) * ncdf(d2)) / N1
        s = np.clip(sEk * Ek / (V * N1), 1e-8, 100.0)
    for _ in range(max_newton):
        f1, f2, d1, d2, N1 = _residuals(V, s, Ek, Dk, sEk, rk, T)
        done = (np.abs(f1) <= tol * Ek) & (np.abs(f2) <= tol * sEk * Ek)
        if np.all(done | ~ok):
            break
        n1 = npdf(d1)
        j11, j12 = N1, V * n1 * rt
        j21, j22 = s * N1 + n1 / rt, V * N1 - V * n1 * d2
        det = j11 * j22 - j12 * j21
        det = np.where(np.abs(det) > 0, det, np.nan)
        dV = -(j22 * f1 - j12 * f2) / det
        ds = -(-j21 * f1 + j11 * f2) / det
        step = np.ones_like(V)
        for _ in range(30):
            bad = ~((V + step * dV > 0) & (s + step * ds > 0))
            if not bad.any():
                break
            step = np.where(bad, step / 2, step)
        upd = ~done & np.isfinite(dV) & np.isfinite(ds)
        V = np.where(upd, V + step * dV, V)
        s = np.where(upd, s + step * ds, s)
    f1, f2, _, _, _ = _residuals(V, s, Ek, Dk, sEk, rk, T)
    conv = ok & (np.abs(f1) <= 1e-8 * Ek) & (np.abs(f2) <= 1e-8 * sEk * Ek)
    return np.where(ok, V, np.nan), np.where(ok, s, np.nan), conv
