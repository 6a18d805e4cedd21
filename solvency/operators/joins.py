"""Joins over validity intervals and an as-of calendar.

Spark has no native range join.  ``interval_join`` turns one into an
equi-join with a residual: each interval is replicated into the calendar
years it touches, so a point meets only the intervals of its own key and
year, and a long history never becomes one giant key.  An optional salt,
derived from a column of the point side, splits a hot key over several
tasks; the interval side, far smaller, is replicated once per salt.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

YEAR = "_bucket_year"
SALT = "_bucket_salt"
ROWS_PER_TASK = 250_000


def deal_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Partition ``df``, of ``rows`` rows, by ``keys`` into tasks of about ROWS_PER_TASK rows.

    Adaptive execution sizes tasks by compressed bytes.  Daily prices compress so well
    that such a task would sort and group millions of rows at once; here its memory stays
    the same however long the table.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    return df.repartition(tasks, *keys)


def interval_join(points: DataFrame, intervals: DataFrame, keys: Sequence[str],
                  at: str, start: str, end: str, closed: str = "both",
                  salt_from: str | None = None, salts: int = 1,
                  how: str = "inner", rows: int | None = None) -> DataFrame:
    """Pair each point with every interval of the same ``keys`` containing it.

    ``closed`` is "both" for start <= at <= end, or "left" for
    start <= at < end.  Intervals whose end precedes their start match
    nothing.  ``salt_from`` names a point column; rows sharing its value stay
    together, so per-(key, salt column) windows can reuse the partitioning.
    ``rows``, the number of points where it is known, sets the number of tasks
    (``deal_rows``), so that a task's memory doesn't grow with the points.
    Returns the point columns, then the interval columns other than ``keys``,
    then the bucket year (the year of ``at``) and, when salting, the salt:
    windows partitioned by ``keys`` plus these columns reuse the join's
    partitioning instead of shuffling the matched rows again.
    """
    keys = list(keys)
    iv = intervals.where(F.col(end) >= F.col(start)).withColumn(
        YEAR, F.explode(F.sequence(F.year(start), F.year(end))))
    pts = points.withColumn(YEAR, F.year(at))
    on = keys + [YEAR]
    if salt_from is not None and salts > 1:
        iv = iv.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        pts = pts.withColumn(SALT, F.pmod(F.xxhash64(salt_from), F.lit(salts)).cast("int"))
        on = on + [SALT]
    if closed == "both":
        cond = (F.col(at) >= F.col(start)) & (F.col(at) <= F.col(end))
    elif closed == "left":
        cond = (F.col(at) >= F.col(start)) & (F.col(at) < F.col(end))
    else:
        raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")
    if rows is not None:
        pts, iv = deal_rows(pts, rows, *on), deal_rows(iv, rows, *on)
    # Spark judges the intervals by their size before they are replicated; broadcast, they
    # would fill every executor.
    joined = pts.join(iv.hint("merge"), on=on, how=how)
    if how == "inner":
        joined = joined.where(cond)
    out_cols = [c for c in points.columns] + [c for c in intervals.columns if c not in keys] + [YEAR]
    if SALT in joined.columns:
        out_cols.append(SALT)
    return joined.select(*out_cols)


def daily_calendar(series: DataFrame, date: str = "date") -> DataFrame:
    """Every calendar day from the least to the greatest date of ``series``.

    Its size is bounded by the date span (one row per day), not by the data.
    """
    bounds = series.agg(F.min(date).alias("lo"), F.max(date).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(date))


def as_of_fill(calendar: DataFrame, quotes: DataFrame, value: str, date: str = "date") -> DataFrame:
    """Value of the latest quote on or before each calendar day; days before
    the first quote take the first quote.  Quotes must be non-NULL.

    Only for calendars bounded by a date span: the window is global.
    """
    w_past = Window.orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.orderBy(date).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    j = calendar.join(quotes.select(date, value), date, "left")
    return j.select(date, F.coalesce(F.last(value, ignorenulls=True).over(w_past),
                                     F.first(value, ignorenulls=True).over(w_all)).alias(value))
