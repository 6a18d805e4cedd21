"""Row-level cleaning: missing values, repeats, versions and projections."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solvency.functions.safe_math import finite_or_null


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def nan_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating columns (all of them by default).

    Spark orders NaN above every number (``NaN > 1`` is true), so NaN must
    not survive into comparisons, fills or aggregates.
    """
    cols = list(cols) if cols is not None else double_columns(df)
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in cols})


def nullify_non_finite(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN and ±infinity into NULL in floating columns."""
    cols = list(cols) if cols is not None else double_columns(df)
    return df.withColumns({c: finite_or_null(c) for c in cols})


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column count once (NULL equals NULL)."""
    return df.dropDuplicates()


def latest_version(df: DataFrame, keys: Sequence[str], version: str,
                   partition_keys: Sequence[str] | None = None,
                   prefer: Sequence[Column] = ()) -> DataFrame:
    """Keep one row per ``keys``: the one with the greatest ``version``.

    NULL versions count as oldest.  Ties go to the ``prefer`` orderings, then
    to every other column in descending order (NULLs last), so the choice is
    deterministic.  ``partition_keys`` (a prefix of ``keys``) sets the window
    partitioning: partitioning by the entity alone lets later per-entity
    windows reuse the same shuffle.
    """
    keys = list(keys)
    part = list(partition_keys) if partition_keys else keys
    rest = [k for k in keys if k not in part]
    others = [F.col(c).desc_nulls_last() for c in df.columns if c not in keys and c != version]
    order = ([F.col(k).asc() for k in rest] + [F.col(version).desc_nulls_last()]
             + list(prefer) + others)
    w = Window.partitionBy(*part).orderBy(*order)
    if not rest:
        return (df.withColumn("_rn", F.row_number().over(w))
                .where(F.col("_rn") == 1).drop("_rn"))
    # First row of each run of equal ``rest`` keys within the partition.
    prev = [F.lag(k).over(w) for k in rest]
    changed = None
    for k, p in zip(rest, prev):
        c = ~F.col(k).eqNullSafe(p)
        changed = c if changed is None else (changed | c)
    first = F.row_number().over(w) == 1
    return (df.withColumn("_keep", first | changed)
            .where(F.col("_keep")).drop("_keep"))


def select_columns(df: DataFrame, keep: Sequence[str] | None = None,
                   drop: Sequence[str] | None = None, strict: bool = True) -> DataFrame:
    """Keep or drop columns; lenient mode ignores unknown names."""
    if keep is not None:
        missing = [c for c in keep if c not in df.columns]
        if missing and strict:
            raise ValueError(f"unknown column(s): {missing}")
        df = df.select([c for c in keep if c in df.columns])
    if drop is not None:
        missing = [c for c in drop if c not in df.columns]
        if missing and strict:
            raise ValueError(f"unknown column(s): {missing}")
        df = df.drop(*drop)
    return df


def filter_cohort(df: DataFrame, equals: dict | None = None, isin: dict | None = None,
                  between: dict | None = None) -> DataFrame:
    """Restrict rows by equality, membership or an inclusive range."""
    cond: Column | None = None

    def _and(c):
        nonlocal cond
        cond = c if cond is None else (cond & c)

    for c, v in (equals or {}).items():
        _and(F.col(c) == F.lit(v))
    for c, vs in (isin or {}).items():
        _and(F.col(c).isin(list(vs)))
    for c, (lo, hi) in (between or {}).items():
        _and(F.col(c).between(F.lit(lo), F.lit(hi)))
    return df if cond is None else df.where(cond)


def complete_cases(df: DataFrame, keep: Sequence[str] | None = None,
                   required: Sequence[str] | None = None) -> DataFrame:
    """Project to ``keep`` and drop rows with a NULL in ``required``
    (all kept columns by default); NaN counts as NULL.

    Each column has a condition of its own: one condition over all of them,
    as ``dropna`` makes, doubles Spark's planning work with every column that
    is renamed later.
    """
    if keep is not None:
        df = df.select(*keep)
    floating = set(double_columns(df))
    for c in required if required is not None else df.columns:
        df = df.where(F.col(c).isNotNull() & ~F.isnan(c) if c in floating else F.col(c).isNotNull())
    return df


def binary_target(df: DataFrame, col: str, negative: str, name: str = "target") -> DataFrame:
    """0 for the ``negative`` class, 1 for any other value, NULL stays NULL.

    The source column is dropped and the target placed first.
    """
    target = F.when(F.col(col).isNull(), F.lit(None).cast("int")) \
        .when(F.col(col) == F.lit(negative), F.lit(0)).otherwise(F.lit(1))
    rest = [c for c in df.columns if c != col]
    return df.select(target.alias(name), *rest)
