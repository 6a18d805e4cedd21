"""Wide-to-long reshaping that keeps plans small.

Describing 25 or 50 columns with one aggregate per column and statistic
makes plans with hundreds of expressions, which Catalyst analyses and
compiles slowly.  Unpivoting instead puts the values of a row in one array
and explodes it with positions, so the plan stays a handful of expressions
however many columns there are, and a per-name ``groupBy`` with map-side
combining does the statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot(df: DataFrame, cols: Sequence[str], name: str = "name", value: str = "value",
            keep: Sequence[str] = (), value_type: str = "double") -> DataFrame:
    """One row per (input row, column): ``keep`` columns, the column name and
    its value cast to ``value_type``."""
    names = F.array(*[F.lit(c) for c in cols])
    values = F.array(*[F.col(c).cast(value_type) for c in cols])
    return (df.select(*keep, values.alias("_vals"))
            .select(*keep, F.posexplode("_vals").alias("_pos", value))
            .select(*keep, F.element_at(names, F.col("_pos") + 1).alias(name), value))


def pairs_long(df: DataFrame, cols: Sequence[str], value_type: str = "double") -> DataFrame:
    """One row per (input row, unordered pair a <= b of ``cols``): a, b and
    their values x and y."""
    idx = {c: i for i, c in enumerate(cols)}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    a_names = F.array(*[F.lit(a) for a, _ in pairs])
    b_names = F.array(*[F.lit(b) for _, b in pairs])
    a_pos = F.array(*[F.lit(idx[a]) for a, _ in pairs])
    b_pos = F.array(*[F.lit(idx[b]) for _, b in pairs])
    values = F.array(*[F.col(c).cast(value_type) for c in cols])
    k = F.col("_k")
    return (df.select(values.alias("_v"))
            .select("_v", F.posexplode(a_pos).alias("_k", "_ia"))
            .select(F.element_at(a_names, k + 1).alias("a"), F.element_at(b_names, k + 1).alias("b"),
                    F.col("_v")[F.col("_ia")].alias("x"),
                    F.col("_v")[F.element_at(b_pos, k + 1)].alias("y")))
