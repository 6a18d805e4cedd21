"""Independent SQL (DuckDB dialect) for the split, scaling and ROC jobs."""

from solvency.plans.market_sql import LINKED_CTE, LINKS_CTE
from solvency.plans.panel_sql import FILINGS_CTE, LABELS_CTE, PANEL_CTE, RATIOS_CTE, STATEMENTS_CTE
from solvency.sources.schemas import CORE_RATIOS, FEATURES

_PANEL = f"WITH {STATEMENTS_CTE}, {RATIOS_CTE}, {FILINGS_CTE}, {LABELS_CTE}, {PANEL_CTE}"

_SPLIT = """CASE
    WHEN horizon_end >= DATE '2015-12-31' AND horizon_end <= DATE '2020-12-31' THEN 'train'
    WHEN publication_date <= DATE '2020-12-31' AND DATE '2020-12-31' < horizon_end THEN 'test' END"""

_CORE = ", ".join(f'"{c}"' for c in CORE_RATIOS)
_CORE_NOT_NULL = " AND ".join(f'"{c}" IS NOT NULL' for c in CORE_RATIOS)

SPLIT_POINT_IN_TIME_SQL = f"""{_PANEL}
SELECT firm_id, period_end, split FROM (SELECT *, {_SPLIT} AS split FROM panel) WHERE split IS NOT NULL"""

SPLIT_LIVE_SQL = f"""{_PANEL}
SELECT firm_id, period_end, split FROM (SELECT *, {_SPLIT} AS split FROM panel)
WHERE split IS NOT NULL
  AND NOT (split = 'test' AND filed_date IS NOT NULL AND filed_date < DATE '2020-12-31')"""

SPLIT_BY_YEAR_SQL = f"""{_PANEL}
SELECT firm_id, period_end, CAST(year(publication_date) AS INTEGER) AS year,
  CASE WHEN year(publication_date) BETWEEN 2000 AND 2010 THEN 'train' ELSE 'test' END AS split
FROM panel WHERE year(publication_date) BETWEEN 2000 AND 2013"""

MODELLING_SETS_SQL = f"""{_PANEL}
SELECT firm_id, period_end, split, publication_date, horizon_end, filed_date, defaulted, {_CORE}
FROM (SELECT *, {_SPLIT} AS split FROM panel
      WHERE publication_date IS NOT NULL AND horizon_end IS NOT NULL AND {_CORE_NOT_NULL})
WHERE split IS NOT NULL"""

_STATS = ", ".join(f'avg("{c}") FILTER (WHERE split = \'train\') AS "m_{c}", '
                   f'stddev_pop("{c}") FILTER (WHERE split = \'train\') AS "s_{c}"'
                   for c in CORE_RATIOS)
_Z = ", ".join(f'CASE WHEN "s_{c}" = 0 THEN 0.0 ELSE ("{c}" - "m_{c}") / "s_{c}" END AS "z_{c}"'
               for c in CORE_RATIOS)

STANDARDIZE_FEATURES_SQL = f"""WITH rows AS ({MODELLING_SETS_SQL}),
stats AS (SELECT {_STATS} FROM rows)
SELECT firm_id, period_end, split, {_Z} FROM rows, stats"""

ROC_CURVE_SQL = f"""{_PANEL},
counts AS (
  SELECT "TLTA" AS t, count(*) FILTER (WHERE defaulted = 1) AS pos,
         count(*) FILTER (WHERE defaulted != 1) AS neg
  FROM panel WHERE "TLTA" IS NOT NULL GROUP BY 1
),
cum AS (
  SELECT t, sum(pos) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER () AS P, sum(neg) OVER () AS N
  FROM counts
)
SELECT t AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CASE WHEN P > 0 AND N > 0 THEN tp / P END AS tpr,
  CASE WHEN P > 0 AND N > 0 THEN fp / N END AS fpr
FROM cum"""

_UNPIVOT = " UNION ALL ".join(
    f"SELECT '{f}' AS score, CAST(\"{f}\" AS DOUBLE) AS value, defaulted FROM panel" for f in FEATURES)

ROC_AUC_SQL = f"""{_PANEL},
long AS ({_UNPIVOT}),
counts AS (
  SELECT score, value, count(*) FILTER (WHERE defaulted = 1) AS pos,
         count(*) FILTER (WHERE defaulted != 1) AS neg
  FROM long WHERE value IS NOT NULL GROUP BY score, value
),
cum AS (
  SELECT *, sum(neg) OVER (PARTITION BY score ORDER BY value
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cneg
  FROM counts
)
SELECT score, CAST(sum(pos) + sum(neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS positives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN sum(pos * (cneg - 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY score"""

_FEATS = ", ".join(f'p."{f}"' for f in FEATURES)

PANEL_WITH_MARKET_FEATURES_SQL = f"""{_PANEL}, {LINKS_CTE}, {LINKED_CTE},
win AS (
  SELECT firm_id, period_end, publication_date,
         CAST(publication_date - INTERVAL 12 MONTH AS DATE) AS win_start
  FROM panel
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
SELECT p.firm_id, p.period_end, p.defaulted, {_FEATS}, coalesce(a.n_days, 0) AS n_days,
  CASE WHEN a.first_price != 0 THEN 100.0 * (a.last_price - a.first_price) / abs(a.first_price) END
    AS price_change,
  CASE WHEN a.n_days >= 2 AND a.mean_price != 0 THEN a.var_price / a.mean_price END AS price_dispersion
FROM panel p LEFT JOIN agg a USING (firm_id, period_end)"""
