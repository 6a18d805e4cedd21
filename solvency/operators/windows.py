"""Per-entity ordered window operators.

Every operator takes explicit ``keys`` and a total ``order`` and adds all its
columns in one ``withColumns`` so that Spark plans them as one window over
one shuffle.  Windows are always partitioned by an entity, never global.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvency.functions.accounting import validity_raw_end, validity_start
from solvency.functions.safe_math import safe_ln


def _orders(order, descending=False):
    cols = []
    for o in order:
        c = F.col(o) if isinstance(o, str) else o
        cols.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    return cols


def lag_features(df: DataFrame, cols: Sequence[str], keys: Sequence[str],
                 order: Sequence, n: int = 1, suffix: str = "_lag") -> DataFrame:
    """Value of each column on the entity's n-th previous row, whatever the gap."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return df.withColumns({f"{c}{suffix}": F.lag(c, n).over(w) for c in cols})


def forward_fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str],
                 order: Sequence) -> DataFrame:
    """Carry the last non-NULL value forward within each entity, without limit."""
    w = (Window.partitionBy(*keys).orderBy(*_orders(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def backward_fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str],
                  order: Sequence) -> DataFrame:
    """Fill what is NULL from the next non-NULL value on a later row.

    Runs as a forward fill over the reversed order: a frame reaching to the
    end of the partition would make each row scan all later rows.
    """
    w = (Window.partitionBy(*keys).orderBy(*_orders(order, descending=True))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def stitch_validity(df: DataFrame, keys: Sequence[str], start: str, end: str,
                    order: Sequence[str]) -> DataFrame:
    """End each interval the day before the entity's next interval starts.

    Overlaps are trimmed and gaps closed; the last interval keeps its end.
    """
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    nxt = F.lead(start).over(w)
    return df.withColumn(end, F.coalesce(F.date_sub(nxt, 1), F.col(end)))


def statement_validity(df: DataFrame, keys: Sequence[str] = ("firm_id",),
                       period_end: str = "period_end", lag_months: int = 3,
                       stitch: bool = True) -> DataFrame:
    """Date range in which each statement is the entity's latest public accounts.

    Starts 3 months and a day after the period end and runs a year from the
    3-month mark; with ``stitch`` the ranges of one entity are made to abut.
    """
    out = df.withColumns({
        "start_valid": validity_start(F.col(period_end), lag_months),
        "end_valid": validity_raw_end(F.col(period_end), lag_months),
    })
    if stitch:
        out = stitch_validity(out, keys, "start_valid", "end_valid",
                              ["start_valid", period_end])
    return out


def trailing_deviation(df: DataFrame, value: str, keys: Sequence[str], order: Sequence[str], rows: int,
                       least: int, name: str) -> DataFrame:
    """Population standard deviation of ``value`` over the last ``rows`` rows up to each row.

    Counts, sums and sums of squares run over each entity once, and a window is the
    difference of two of them, so its length costs nothing.  Missing values don't
    count; with fewer than ``least`` values the result is missing.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.coalesce(F.col(value), F.lit(0.0))
    sums = {"_n": F.count(value), "_s": F.sum(x), "_q": F.sum(x * x)}
    out = df.withColumns({c: total.over(upto) for c, total in sums.items()})
    out = out.withColumns({f"{c}w": F.col(c) - F.coalesce(F.lag(c, rows).over(w), F.lit(0)) for c in sums})
    mean = F.col("_sw") / F.col("_nw")
    deviation = F.sqrt(F.greatest(F.col("_qw") / F.col("_nw") - mean * mean, F.lit(0.0)))
    return (out.withColumn(name, F.when(F.col("_nw") >= max(1, least), deviation))
            .drop(*sums, *(f"{c}w" for c in sums)))


def log_returns(df: DataFrame, keys: Sequence, order: Sequence, price: str = "price",
                name: str = "log_ret") -> DataFrame:
    """ln(price / previous price) within each group; NULL when either price is
    NULL or the quotient is not positive, and on each group's first row."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    prev = F.lag(price).over(w)
    return df.withColumn(name, safe_ln(F.try_divide(F.col(price), prev)))
