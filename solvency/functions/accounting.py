"""Accounting identities, default points and statement validity dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from solvency.functions.safe_math import strict_greatest, strict_least

# Balance-sheet identities as (total, components; a leading "-" subtracts),
# applied in this order so that later totals use repaired earlier ones.
IDENTITIES = [
    ("act", ["che", "rect", "invt", "aco"]),
    ("at", ["act", "ppent", "ivaeq", "ivao", "intan", "ao"]),
    ("lct", ["ap", "txp", "dlc", "lco"]),
    ("wcap", ["act", "-lct"]),
    ("lt", ["lct", "dltt", "txditc", "lo"]),
]


def repaired_totals(cols: dict[str, Column]) -> dict[str, Column]:
    """Rebuild NULL totals from their components, in identity order.

    ``cols`` maps item names to column expressions (NaN already NULL).  A
    total is replaced only when NULL; a sum with a NULL component stays NULL;
    a total of 0 is kept.  Returns the five repaired totals.
    """
    cur = dict(cols)
    for total, parts in IDENTITIES:
        acc = None
        for p in parts:
            term = -cur[p[1:]] if p.startswith("-") else cur[p]
            acc = term if acc is None else acc + term
        cur[total] = F.coalesce(cur[total], acc)
    return {t: cur[t] for t, _ in IDENTITIES}


def default_points(dlc: Column, lct: Column, dltt: Column, lt: Column) -> dict[str, Column]:
    """Three debt thresholds below which a firm is taken to default.

    long_term = min(dltt, lt - lct) and the NULL-propagating min/max follow
    array semantics: any NULL argument makes them NULL.
    Duffie: max(dlc, lct) + half the long-term debt; KMV: max(dlc, lct) + half
    of (lt - lct); Vassalou: short-term debt (lct when dlc is missing) + half
    the long-term debt, falling back to Duffie's point when that is below 1e-6.
    """
    long_term = strict_least(dltt, lt - lct)
    short = strict_greatest(dlc, lct)
    duffie = short + F.lit(0.5) * long_term
    kmv = short + F.lit(0.5) * (lt - lct)
    v = F.coalesce(dlc, lct) + F.lit(0.5) * long_term
    vassalou = F.when(v < F.lit(1e-6), duffie).otherwise(v)
    return {"DP_vassalou": vassalou, "DP_duffie": duffie, "DP_kmv": kmv}


def validity_start(period_end: Column, lag_months: int = 3) -> Column:
    """First day a statement is public: period end + 3 months + 1 day."""
    return F.date_add(F.add_months(period_end, lag_months), 1)


def validity_raw_end(period_end: Column, lag_months: int = 3, months: int = 12) -> Column:
    """(period end + 3 months) + 12 months, each month step clamped."""
    return F.add_months(F.add_months(period_end, lag_months), months)
