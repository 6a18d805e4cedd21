"""Independent SQL (DuckDB dialect) for the data-quality reports."""

from solvency.plans.panel_sql import FILINGS_CTE

_ID = "CASE WHEN regexp_full_match(trim(firm_id), '[0-9]{1,10}') THEN CAST(trim(firm_id) AS BIGINT) END"

PRICE_QUALITY_REPORT_SQL = """WITH rows AS (SELECT *, count(*) AS copies FROM prices GROUP BY ALL),
days AS (
  SELECT security_id, date, count(*) AS nd, sum(copies) AS nr,
    count(*) FILTER (WHERE price < 0) AS no_trade, count(*) FILTER (WHERE price = 0) AS zero,
    count(*) FILTER (WHERE price IS NULL) AS nul
  FROM rows GROUP BY security_id, date
),
issuers AS (SELECT security_id, count(DISTINCT issuer_id) AS n_issuers FROM rows GROUP BY 1)
SELECT d.security_id, CAST(sum(nr) AS BIGINT) AS n_rows, CAST(sum(nd) AS BIGINT) AS n_distinct,
  count(*) FILTER (WHERE nd >= 2) AS n_conflict_days, CAST(sum(no_trade) AS BIGINT) AS n_no_trade,
  CAST(sum(zero) AS BIGINT) AS n_zero, CAST(sum(nul) AS BIGINT) AS n_null_price,
  min(date) AS first_date, max(date) AS last_date, any_value(i.n_issuers) AS n_issuers
FROM days d JOIN issuers i USING (security_id) GROUP BY d.security_id"""

DUPLICATE_STATEMENTS_SQL = f"""WITH raw AS (SELECT * REPLACE ({_ID} AS firm_id) FROM fundamentals),
versions AS (SELECT *, count(*) AS copies FROM raw GROUP BY ALL)
SELECT firm_id, period_end, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions,
  min(reported_date) AS first_reported, max(reported_date) AS last_reported
FROM versions GROUP BY firm_id, period_end HAVING sum(copies) > 1"""

FILINGS_WITHOUT_ACCOUNTS_SQL = f"""WITH {FILINGS_CTE}
SELECT filing_id, firm_key, debtor_name, chapter, filed_raw AS filed_date,
  CASE WHEN firm_id IS NULL THEN 'unreadable' ELSE 'unknown_firm' END AS reason
FROM filings_parsed
WHERE firm_id IS NULL OR firm_id NOT IN (SELECT {_ID} FROM fundamentals WHERE {_ID} IS NOT NULL)"""

FIRM_NAME_HISTORY_SQL = f"""WITH names AS (
  SELECT {_ID} AS firm_id, regexp_replace(firm_name, '^\\s+|\\s+$', '', 'g') AS firm_name, period_end
  FROM fundamentals
),
g AS (
  SELECT firm_id, firm_name, count(*) AS n_rows, min(period_end) AS first_period_end,
    max(period_end) AS last_period_end
  FROM names GROUP BY firm_id, firm_name
)
SELECT *, count(*) OVER (PARTITION BY firm_id) AS n_names FROM g"""
