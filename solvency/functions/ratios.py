"""The 25 accounting ratios of a statement.

Each ratio is a numerator over a denominator built from the statement's
items; a NULL or NaN operand, a zero denominator or a non-finite quotient
gives NULL, so infinities never enter the panel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from solvency.functions.safe_math import safe_div

# Ratio name -> (numerator, denominator), as SQL expressions over the items.
RATIO_FORMULAS = {
    "WCTA": ("wcap", "at"),
    "RETA": ("re", "at"),
    "EBTA": ("ebit", "at"),
    "TLTA": ("lt", "at"),
    "SLTA": ("sale", "at"),
    "r1": ("dltt + dlc", "at"),
    "r2": ("seq", "dltt + dlc + seq - che"),
    "r3": ("dlc", "dlc + dltt"),
    "r4": ("dlc", "at"),
    "r5": ("dltt", "at"),
    "r6": ("dltt + dlc", "revt"),
    "r7": ("dltt", "revt"),
    "r8": ("dlc", "revt"),
    "r9": ("act - lct", "revt"),
    "r10": ("dlc", "act"),
    "r11": ("xint", "dltt + dlc"),
    "r12": ("xint", "revt"),
    "r13": ("ebitda", "at"),
    "r14": ("ebitda", "revt"),
    "r15": ("ppent", "revt"),
    "r16": ("xint + dltr", "revt"),
    "r17": ("xint", "ebitda"),
    "r18": ("ni", "revt"),
    "r19": ("act - lct", "(revt - gp) - xint"),
    "r20": ("revt", "at"),
}


def ratio_column(name: str) -> Column:
    num, den = RATIO_FORMULAS[name]
    return safe_div(F.expr(_tokenize(num)), F.expr(_tokenize(den)))


def _tokenize(expr: str) -> str:
    spaced = expr.replace("(", " ( ").replace(")", " ) ")
    return " ".join(f"`{t}`" if t.isidentifier() else t for t in spaced.split())


def ratio_columns() -> dict[str, Column]:
    """All 25 ratios as named column expressions, in panel order."""
    return {name: ratio_column(name) for name in RATIO_FORMULAS}
