"""Independent SQL (DuckDB dialect) for the linking and market-input jobs."""

from solvency.plans.panel_sql import RATIOS_CTE, STATEMENTS_CTE

_ID = "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{1,10}}') THEN CAST(trim({c}) AS BIGINT) END"

LINKS_CTE = f"""
lk AS (
  SELECT security_id, {_ID.format(c='firm_id')} AS firm_id, link_start, link_end,
         link_type, link_primary
  FROM links
),
kept_links AS (
  SELECT lk.*, n.firm_name
  FROM lk LEFT JOIN (SELECT {_ID.format(c='firm_id')} AS firm_id, firm_name FROM companies) n
    USING (firm_id)
  WHERE lk.firm_id IN (SELECT {_ID.format(c='firm_id')} FROM fundamentals)
)"""

LINKED_CTE = """
linked AS (
  SELECT p.security_id, p.date, p.price, p.shares, p.ret, lk.firm_id, lk.link_start, lk.link_end
  FROM (SELECT DISTINCT * FROM prices) p
  JOIN lk ON p.security_id = lk.security_id AND p.date >= lk.link_start AND p.date <= lk.link_end
)"""

VALIDITY_CTE = """
raw_validity AS (
  SELECT *, CAST(CAST(period_end + INTERVAL 3 MONTH AS DATE) + 1 AS DATE) AS start_valid,
         CAST(CAST(period_end + INTERVAL 3 MONTH AS DATE) + INTERVAL 12 MONTH AS DATE) AS raw_end
  FROM repaired
),
validity AS (
  SELECT *, coalesce(CAST(lead(start_valid) OVER (PARTITION BY firm_id ORDER BY start_valid, period_end) - 1 AS DATE),
                     raw_end) AS end_valid
  FROM raw_validity
)"""

REPAIRED_CTE = """
rep1 AS (SELECT * REPLACE (coalesce(act, che + rect + invt + aco) AS act) FROM statements),
rep2 AS (SELECT * REPLACE (coalesce("at", act + ppent + ivaeq + ivao + intan + ao) AS "at") FROM rep1),
rep3 AS (SELECT * REPLACE (coalesce(lct, ap + txp + dlc + lco) AS lct) FROM rep2),
rep4 AS (SELECT * REPLACE (coalesce(wcap, act - lct) AS wcap) FROM rep3),
rep5 AS (SELECT * REPLACE (coalesce(lt, lct + dltt + txditc + lo) AS lt) FROM rep4),
repaired AS (
  SELECT *,
    CASE WHEN dlc IS NOT NULL AND lct IS NOT NULL THEN greatest(dlc, lct) END
      + 0.5 * CASE WHEN dltt IS NOT NULL AND lt - lct IS NOT NULL THEN least(dltt, lt - lct) END AS DP_duffie,
    CASE WHEN dlc IS NOT NULL AND lct IS NOT NULL THEN greatest(dlc, lct) END + 0.5 * (lt - lct) AS DP_kmv,
    coalesce(dlc, lct)
      + 0.5 * CASE WHEN dltt IS NOT NULL AND lt - lct IS NOT NULL THEN least(dltt, lt - lct) END AS v_point
  FROM rep5
)"""

MATCH_CTE = """
matched AS (
  SELECT l.firm_id, l.security_id, l.date, l.price, l.shares, l.ret, v.period_end,
         v.start_valid, v.end_valid, v.DP_duffie, v.DP_kmv,
         CASE WHEN v.v_point < 1e-6 THEN v.DP_duffie ELSE v.v_point END AS DP_vassalou
  FROM linked l JOIN validity v
    ON l.firm_id = v.firm_id AND l.date >= v.start_valid AND l.date <= v.end_valid
),
vol_rows AS (
  SELECT *, year(date) AS year,
    CASE WHEN price / NULLIF(lag(price) OVER w, 0) > 0 THEN ln(price / lag(price) OVER w) END AS log_ret
  FROM matched
  WINDOW w AS (PARTITION BY firm_id, security_id, year(date) ORDER BY date, price NULLS LAST)
),
vol AS (
  SELECT *, count(price) OVER g AS n_prices,
         stddev_pop(log_ret) OVER g * sqrt(252) AS sig_E_l,
         stddev_pop(ret) OVER g * sqrt(252) AS sig_E
  FROM vol_rows
  WINDOW g AS (PARTITION BY firm_id, security_id, year)
)"""

RATES_CTE = """
quotes AS (SELECT date, rate_pct / 100.0 AS r FROM rates WHERE rate_pct IS NOT NULL),
calendar AS (
  SELECT CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS date
  FROM rates
),
daily_rate AS (
  SELECT c.date,
    coalesce(last_value(q.r IGNORE NULLS) OVER (ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             (SELECT r FROM quotes ORDER BY date LIMIT 1)) AS r
  FROM calendar c LEFT JOIN quotes q USING (date)
)"""

_BASE = f"WITH {STATEMENTS_CTE}, {LINKS_CTE}, {LINKED_CTE}, {REPAIRED_CTE}, {VALIDITY_CTE}"

FIRM_LINK_MAP_SQL = f"""WITH {LINKS_CTE}
SELECT security_id, firm_id, link_start, link_end, link_type, link_primary, firm_name FROM kept_links"""

LINK_PRICES_TO_FIRMS_SQL = f"""WITH {LINKS_CTE}
SELECT p.security_id, p.cusip, p.date, p.price, p.volume, p.shares, p.bid, p.ask,
       k.firm_id, k.firm_name, k.link_start, k.link_end
FROM prices p JOIN kept_links k ON p.security_id = k.security_id"""

LINK_PRICES_VALID_DATES_SQL = f"""WITH {LINKS_CTE}, {LINKED_CTE}
SELECT * FROM linked"""

LINK_PRICES_OPEN_ENDED_SQL = f"""WITH {LINKS_CTE}
SELECT p.security_id, p.date, p.price, p.shares, p.ret, lk.firm_id, lk.link_start, lk.link_end
FROM (SELECT DISTINCT * FROM prices) p
JOIN lk ON p.security_id = lk.security_id AND p.date >= lk.link_start
       AND (lk.link_end IS NULL OR p.date <= lk.link_end)"""

IMPUTE_BALANCE_IDENTITIES_SQL = f"""WITH {STATEMENTS_CTE}, {REPAIRED_CTE}
SELECT firm_id, period_end, act, "at", lct, wcap, lt FROM repaired"""

DEFAULT_POINTS_SQL = f"""WITH {STATEMENTS_CTE}, {REPAIRED_CTE}
SELECT firm_id, period_end,
  CASE WHEN v_point < 1e-6 THEN DP_duffie ELSE v_point END AS DP_vassalou, DP_duffie, DP_kmv
FROM repaired"""

STATEMENT_VALIDITY_INTERVALS_SQL = f"""WITH {STATEMENTS_CTE}, {REPAIRED_CTE}, {VALIDITY_CTE}
SELECT firm_id, period_end, start_valid, end_valid FROM validity"""

DAILY_STATEMENT_MATCH_SQL = f"""{_BASE}, {MATCH_CTE}
SELECT firm_id, security_id, date, price, shares, ret, period_end, start_valid, end_valid FROM matched"""

EQUITY_VOLATILITY_SQL = f"""{_BASE}, {MATCH_CTE}
SELECT firm_id, security_id, year, count(price) AS n_prices,
       stddev_pop(log_ret) * sqrt(252) AS sig_E_l, stddev_pop(ret) * sqrt(252) AS sig_E
FROM vol_rows GROUP BY firm_id, security_id, year HAVING count(price) >= 60"""

DAILY_RISK_FREE_RATE_SQL = f"""WITH {RATES_CTE}
SELECT date, r FROM daily_rate"""

DEFAULT_DISTANCE_INPUTS_SQL = f"""{_BASE}, {MATCH_CTE}, {RATES_CTE}
SELECT v.firm_id, v.security_id, v.date, v.period_end, v.price * v.shares / 1000.0 AS E,
       v.DP_vassalou, v.DP_duffie, v.DP_kmv, v.sig_E_l, v.sig_E, d.r
FROM vol v LEFT JOIN daily_rate d USING (date)
WHERE v.n_prices >= 60"""

DAILY_MARKET_VALUE_SQL = """SELECT security_id, date, price, shares,
  price * shares * 1000.0 AS market_cap, price * shares / 1000.0 AS E FROM prices"""

DAILY_LOG_RETURNS_SQL = """SELECT security_id, date, price,
  CASE WHEN price / NULLIF(lag(price) OVER w, 0) > 0 THEN ln(price / lag(price) OVER w) END AS log_ret
FROM (SELECT DISTINCT * FROM prices)
WINDOW w AS (PARTITION BY security_id, year(date) ORDER BY date, price NULLS LAST)"""

MARKET_CAP_SERIES_SQL = f"""WITH {LINKS_CTE}
SELECT k.firm_id, k.firm_name, p.date, avg(p.price * p.shares * 1000.0) AS market_cap,
       count(*) AS n_rows
FROM prices p JOIN kept_links k ON p.security_id = k.security_id
GROUP BY k.firm_id, k.firm_name, p.date"""

TRAILING_MARKET_FEATURES_SQL = f"""WITH {STATEMENTS_CTE}, {RATIOS_CTE}, {LINKS_CTE}, {LINKED_CTE},
win AS (
  SELECT firm_id, period_end, publication_date,
         CAST(publication_date - INTERVAL 12 MONTH AS DATE) AS win_start
  FROM windows
),
agg AS (
  SELECT w.firm_id, w.period_end, count(*) AS n_days,
    first(l.price ORDER BY l.date, l.security_id, l.price) AS first_price,
    first(l.price ORDER BY l.date DESC, l.security_id DESC, l.price DESC) AS last_price,
    var_samp(l.price) AS var_price, avg(l.price) AS mean_price
  FROM win w JOIN linked l
    ON l.firm_id = w.firm_id AND l.date >= w.win_start AND l.date < w.publication_date
  WHERE l.price IS NOT NULL
  GROUP BY w.firm_id, w.period_end
)
SELECT w.firm_id, w.period_end, w.publication_date, coalesce(a.n_days, 0) AS n_days,
  CASE WHEN a.first_price != 0 THEN 100.0 * (a.last_price - a.first_price) / abs(a.first_price) END
    AS price_change,
  CASE WHEN a.n_days >= 2 AND a.mean_price != 0 THEN a.var_price / a.mean_price END AS price_dispersion
FROM win w LEFT JOIN agg a USING (firm_id, period_end)"""

LINK_COVERAGE_BY_YEAR_SQL = f"""WITH {STATEMENTS_CTE}, {RATIOS_CTE}, {LINKS_CTE},
flags AS (
  SELECT w.firm_id, w.period_end, w.publication_date,
    EXISTS (SELECT 1 FROM lk WHERE lk.firm_id = w.firm_id AND lk.link_start <= w.publication_date
            AND (lk.link_end IS NULL OR lk.link_end >= w.publication_date)) AS covered
  FROM windows w
)
SELECT CAST(year(publication_date) AS INTEGER) AS year, count(*) AS n_statements,
  count(*) FILTER (WHERE covered) AS n_covered,
  count(*) FILTER (WHERE covered) / count(*) AS share
FROM flags GROUP BY 1"""
