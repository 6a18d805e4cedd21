"""Declared schemas of the raw inputs and of the statement panel.

Readers apply these schemas and fail on a missing column instead of silently
inferring types, so a changed extract is caught at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Accounting items used by the ratios (first group) and by the balance-sheet
# identities (second group), in the column order of the accounts extract.
RATIO_ITEMS = ["at", "act", "che", "ppent", "lt", "lct", "dlc", "dltt", "dltr",
               "seq", "re", "wcap", "sale", "revt", "gp", "ebit", "ebitda",
               "xint", "ni"]
IDENTITY_ITEMS = ["rect", "invt", "aco", "ivaeq", "ivao", "intan", "ao", "ap",
                  "txp", "lco", "txditc", "lo"]
ITEMS = RATIO_ITEMS + IDENTITY_ITEMS


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FUNDAMENTALS_RAW = _struct(
    [("firm_id", T.StringType()), ("firm_name", T.StringType()),
     ("fiscal_year", T.IntegerType()), ("fiscal_month", T.IntegerType()),
     ("period_end", T.DateType()), ("reported_date", T.DateType())]
    + [(c, T.DoubleType()) for c in ITEMS])

PRICES = _struct(
    [("security_id", T.LongType()), ("issuer_id", T.LongType()),
     ("cusip", T.StringType()), ("date", T.DateType()),
     ("price", T.DoubleType()), ("volume", T.DoubleType()),
     ("shares", T.DoubleType()), ("bid", T.DoubleType()),
     ("ask", T.DoubleType()), ("ret", T.DoubleType())])

LINKS_RAW = _struct(
    [("security_id", T.LongType()), ("firm_id", T.StringType()),
     ("link_start", T.DateType()), ("link_end", T.DateType()),
     ("link_type", T.StringType()), ("link_primary", T.StringType())])

COMPANIES_RAW = _struct(
    [("firm_id", T.StringType()), ("firm_name", T.StringType()),
     ("deletion_reason", T.StringType()), ("deletion_date", T.DateType()),
     ("fiscal_month", T.IntegerType())])

FILINGS_RAW = _struct(
    [("filing_id", T.LongType()), ("firm_key", T.StringType()),
     ("debtor_name", T.StringType()), ("chapter", T.StringType()),
     ("filed_date", T.StringType())])

RATES = _struct([("date", T.DateType()), ("rate_pct", T.DoubleType())])

FARM_RATIOS = ["r1", "r2", "r3", "r4", "r5", "r6", "r7", "r8", "r11", "r12",
               "r14", "r17", "r18", "r19", "r21", "r22", "r24", "r28", "r30",
               "r32", "r36", "r37"]

FARMS = _struct(
    [("farm_id", T.LongType()), ("county", T.StringType()),
     ("diff", T.StringType()), ("status", T.StringType()),
     ("farm_type", T.StringType()), ("own_land", T.StringType()),
     ("harvest", T.StringType()), ("hectares", T.DoubleType()),
     ("farmer_age", T.DoubleType())]
    + [(c, T.DoubleType()) for c in FARM_RATIOS])

RAW_SCHEMAS = {
    "fundamentals": FUNDAMENTALS_RAW,
    "prices": PRICES,
    "links": LINKS_RAW,
    "companies": COMPANIES_RAW,
    "filings": FILINGS_RAW,
    "rates": RATES,
    "farms": FARMS,
}

# The 25 ratios: five core (Altman-style) ratios, then r1 to r20.
CORE_RATIOS = ["WCTA", "RETA", "EBTA", "TLTA", "SLTA"]
RATIOS = CORE_RATIOS + [f"r{i}" for i in range(1, 21)]
LAGS = [f"{r}_lag" for r in RATIOS]
FEATURES = RATIOS + LAGS

PANEL = _struct(
    [("firm_id", T.LongType()), ("period_end", T.DateType()),
     ("firm_name", T.StringType()), ("publication_date", T.DateType()),
     ("horizon_end", T.DateType()), ("filed_date", T.DateType()),
     ("defaulted", T.IntegerType())]
    + [(c, T.DoubleType()) for c in FEATURES])
