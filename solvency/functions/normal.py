"""Standard normal distribution as JVM-side column expressions.

Spark has no built-in normal CDF.  The cumulative distribution below is the
double-precision rational approximation of Hart (1968) as published by
West (2005), "Better approximations to cumulative normal functions", with
an absolute error near 1e-14, so it stays inside whole-stage code
generation instead of calling Python per row.  From |x| = 4 outwards the
tail uses a deeper continued fraction than the published one, so that small
default probabilities keep a small relative error too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the numerator and denominator polynomials (highest degree
# first) used for |x| below 7.07106781186547, from West (2005), Figure 2.
_NUM = [3.52624965998911e-02, 0.700383064443688, 6.37396220353165,
        33.912866078383, 112.079291497871, 221.213596169931,
        220.206867912376]
_DEN = [8.83883476483184e-02, 1.75566716318264, 16.064177579207,
        86.7807322029461, 296.564248779674, 637.333633378831,
        793.826512519948, 440.413735824752]
_SPLIT = 4.0
_SQRT_2PI = math.sqrt(2.0 * math.pi)
_CF_TERMS = 40


def _horner(coeffs, x):
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_cdf(x: Column) -> Column:
    """P(Z <= x) for a standard normal Z; NULL for a NULL x."""
    ax = F.abs(x)
    expo = F.exp(-(ax * ax) / F.lit(2.0))
    near = expo * _horner(_NUM, ax) / _horner(_DEN, ax)
    # Tail: the Laplace continued fraction of the Mills ratio, 40 terms deep,
    # which keeps the relative error near 1e-15 from |x| = 4 outwards.
    cf = ax
    for k in range(_CF_TERMS, 0, -1):
        cf = ax + F.lit(float(k)) / cf
    far = expo / cf / F.lit(_SQRT_2PI)
    tail = F.when(ax > F.lit(37.0), F.lit(0.0)).when(ax < F.lit(_SPLIT), near).otherwise(far)
    return F.when(x > 0, F.lit(1.0) - tail).otherwise(tail)


def normal_pdf(x: Column) -> Column:
    return F.exp(-(x * x) / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))
