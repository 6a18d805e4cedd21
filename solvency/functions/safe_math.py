"""Arithmetic that yields NULL instead of infinities, NaN or errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """The value when it is a finite number, else NULL (NaN and ±inf go)."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(INF)), x)


def safe_div(num, den) -> Column:
    """num / den, NULL when an operand is NULL or NaN, den is 0, or the
    quotient is not finite."""
    return finite_or_null(F.try_divide(_col(num), _col(den)))


def strict_least(a, b) -> Column:
    """min(a, b) that is NULL when either argument is (``least`` skips NULLs)."""
    a, b = _col(a), _col(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def strict_greatest(a, b) -> Column:
    """max(a, b) that is NULL when either argument is."""
    a, b = _col(a), _col(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def safe_ln(c) -> Column:
    """Natural log of a positive value, else NULL."""
    x = _col(c)
    return F.when(x > 0, F.log(x))
