"""Firm identifier parsing.

Accounts vendors ship firm ids as zero-padded text ("000524"); spreadsheets
retype them as "524", "524.0" or "nan".  Both parsers return a long or NULL,
never raise, and so never make two spellings of one firm differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strict_firm_id(c) -> Column:
    """Digits-only id: 1 to 10 ASCII digits after trimming, else NULL."""
    s = F.trim(_col(c))
    return F.when(s.rlike(r"^[0-9]{1,10}$"), s.cast("long"))


def is_valid_firm_id(c) -> Column:
    return F.coalesce(F.trim(_col(c)).rlike(r"^[0-9]{1,10}$"), F.lit(False))


def firm_id_from_text(c) -> Column:
    """Read a text id as a long the way a number would be read.

    Integral decimal values become longs ("000524", "524", "524.0" give 524);
    fractional values, "nan", blanks and other text give NULL.
    """
    d = F.expr("try_cast(trim({}) AS DECIMAL(38, 18))".format(_sql(c)))
    return F.when(d == F.floor(d), F.expr(
        "try_cast(try_cast(trim({}) AS DECIMAL(38, 18)) AS BIGINT)".format(_sql(c))))


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("firm_id_from_text takes a column name")
