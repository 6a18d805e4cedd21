"""Independent SQL (DuckDB dialect) for the statement and panel jobs.

Each constant is a complete query over the raw tables registered as views
under their own names; tests run it in DuckDB and compare it with the Spark
job of the same name.  Shared steps are written once as CTE fragments.
"""

from solvency.functions.ratios import RATIO_FORMULAS
from solvency.sources.schemas import ITEMS, LAGS, RATIOS


def _q(name: str) -> str:
    return f'"{name}"'


def _expr(text: str) -> str:
    spaced = text.replace("(", " ( ").replace(")", " ) ")
    return " ".join(_q(t) if t.isidentifier() else t for t in spaced.split())


_ITEMS_CLEAN = ",\n    ".join(
    f"CASE WHEN isnan({_q(c)}) THEN NULL ELSE {_q(c)} END AS {_q(c)}" for c in ITEMS)

_PRESENT = " + ".join(f"CAST({_q(c)} IS NOT NULL AS INTEGER)" for c in ITEMS)
_OTHERS = ", ".join(f"{_q(c)} DESC NULLS LAST" for c in
                    ["firm_name", "fiscal_year", "fiscal_month", *ITEMS])

# Current statements: valid ids, NaN as NULL, repeats once, latest version;
# same-day versions: the most complete, then the greatest values.
STATEMENTS_CTE = f"""
good AS (
  SELECT CAST(trim(firm_id) AS BIGINT) AS firm_id, firm_name, fiscal_year,
    fiscal_month, period_end, reported_date,
    {_ITEMS_CLEAN}
  FROM fundamentals
  WHERE regexp_full_match(trim(firm_id), '[0-9]{{1,10}}') AND period_end IS NOT NULL
),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY firm_id, period_end
                               ORDER BY reported_date DESC NULLS LAST, {_PRESENT} DESC,
                                 {_OTHERS}) AS rn
  FROM (SELECT DISTINCT * FROM good)
),
statements AS (SELECT * EXCLUDE (rn) FROM versions WHERE rn = 1)"""

_RATIOS = ",\n    ".join(
    f"CASE WHEN isfinite(({_expr(n)}) / NULLIF({_expr(d)}, 0)) "
    f"THEN ({_expr(n)}) / NULLIF({_expr(d)}, 0) END AS {_q(r)}"
    for r, (n, d) in RATIO_FORMULAS.items())

RATIOS_CTE = f"""
published AS (
  SELECT *, CAST(coalesce(reported_date, period_end + INTERVAL 4 MONTH) AS DATE) AS publication_date
  FROM statements
),
windows AS (
  SELECT *, CAST(publication_date + INTERVAL 12 MONTH AS DATE) AS horizon_end FROM published
),
ratios AS (
  SELECT *,
    {_RATIOS}
  FROM windows
)"""

# Filings: repeats once, firm id read as an integral number, mixed dates.
FILINGS_CTE = """
filings_parsed AS (
  SELECT filing_id, firm_key, debtor_name, trim(chapter) AS chapter,
    filed_date AS filed_raw,
    CASE WHEN TRY_CAST(trim(firm_key) AS DECIMAL(38, 18))
              = floor(TRY_CAST(trim(firm_key) AS DECIMAL(38, 18)))
         THEN TRY_CAST(TRY_CAST(trim(firm_key) AS DECIMAL(38, 18)) AS BIGINT) END AS firm_id,
    CASE WHEN regexp_full_match(trim(filed_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           THEN CAST(try_strptime(trim(filed_date), '%m/%d/%Y') AS DATE)
         WHEN regexp_full_match(trim(filed_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN TRY_CAST(trim(filed_date) AS DATE)
         WHEN regexp_full_match(trim(filed_date), '[0-9]{4}')
           THEN TRY_CAST(trim(filed_date) || '-01-01' AS DATE) END AS filed_date
  FROM (SELECT DISTINCT * FROM filings)
),
first_filing AS (
  SELECT firm_id, min(filed_date) AS filed_date,
    first(chapter ORDER BY (chapter IS NULL), filed_date ASC NULLS LAST, filing_id) AS chapter,
    first(debtor_name ORDER BY (debtor_name IS NULL), filed_date ASC NULLS LAST, filing_id) AS debtor_name
  FROM filings_parsed
  WHERE chapter IN ('7', '11') AND firm_id IS NOT NULL
  GROUP BY firm_id
)"""

LABELS_CTE = """
labelled AS (
  SELECT r.*, f.filed_date,
    CAST(CASE WHEN r.publication_date <= f.filed_date AND f.filed_date < r.horizon_end
              THEN 1 ELSE 0 END AS INTEGER) AS defaulted
  FROM ratios r LEFT JOIN first_filing f USING (firm_id)
)"""

_W = "OVER (PARTITION BY firm_id ORDER BY publication_date, period_end)"
_WF = ("OVER (PARTITION BY firm_id ORDER BY publication_date, period_end "
       "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
_LAGS = ",\n    ".join(f"lag({_q(r)}) {_W} AS {_q(r + '_lag')}" for r in RATIOS)
_FILLED = ",\n  ".join(f"last_value({_q(c)} IGNORE NULLS) {_WF} AS {_q(c)}"
                       for c in RATIOS + LAGS)

PANEL_CTE = f"""
lagged AS (
  SELECT *,
    {_LAGS}
  FROM labelled
),
panel AS (
  SELECT firm_id, period_end, firm_name, publication_date, horizon_end, filed_date, defaulted,
  {_FILLED}
  FROM lagged
)"""

_COLS = ", ".join(_q(c) for c in RATIOS)

FINANCIAL_RATIOS_SQL = f"""WITH {STATEMENTS_CTE}, {RATIOS_CTE}
SELECT firm_id, period_end, {_COLS} FROM ratios"""

PUBLICATION_WINDOWS_SQL = f"""WITH {STATEMENTS_CTE}, {RATIOS_CTE}
SELECT firm_id, period_end, publication_date, horizon_end FROM windows"""

FIRST_BANKRUPTCY_FILING_SQL = f"""WITH {FILINGS_CTE}
SELECT firm_id, filed_date, chapter, debtor_name FROM first_filing"""

DEFAULT_LABELS_SQL = f"""WITH {STATEMENTS_CTE}, {RATIOS_CTE}, {FILINGS_CTE}, {LABELS_CTE}
SELECT firm_id, period_end, publication_date, horizon_end, filed_date, defaulted FROM labelled"""

LAGGED_RATIOS_SQL = f"""WITH {STATEMENTS_CTE}, {RATIOS_CTE}
SELECT firm_id, period_end, publication_date,
  {", ".join(f"lag({_q(r)}) {_W} AS {_q(r + '_lag')}" for r in RATIOS)}
FROM ratios"""

FILL_RATIO_GAPS_SQL = f"""WITH {STATEMENTS_CTE}, {RATIOS_CTE}
SELECT firm_id, period_end, publication_date,
  {", ".join(f"last_value({_q(r)} IGNORE NULLS) {_WF} AS {_q(r)}" for r in RATIOS)}
FROM ratios"""

PANEL_SQL = f"""WITH {STATEMENTS_CTE}, {RATIOS_CTE}, {FILINGS_CTE}, {LABELS_CTE}, {PANEL_CTE}
SELECT * FROM panel"""

LOAD_FUNDAMENTALS_SQL = f"""WITH {STATEMENTS_CTE}
SELECT * FROM statements"""

LOAD_FILINGS_SQL = f"""WITH {FILINGS_CTE}
SELECT filing_id, firm_id, debtor_name, chapter, filed_date FROM filings_parsed"""
