"""Independent SQL (DuckDB dialect) for the panel descriptions and reports."""

from solvency.plans.panel_sql import FILINGS_CTE
from solvency.plans.modelling_sql import _PANEL
from solvency.sources.schemas import FEATURES, PANEL, RATIOS


def _q(c):
    return f'"{c}"'


COLUMN_PROFILE_SQL = _PANEL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS \"column\", {i + 1} AS position, '{f.dataType.simpleString()}' AS data_type, "
    f"count({_q(f.name)}) AS non_null, count(*) AS rows FROM panel"
    for i, f in enumerate(PANEL.fields))

PANEL_PREVIEW_SQL = f"""{_PANEL}
SELECT firm_id, period_end, publication_date, horizon_end, defaulted, "TLTA", "TLTA_lag"
FROM panel ORDER BY firm_id, publication_date NULLS LAST, period_end LIMIT 5"""

DEFAULT_RATE_BY_YEAR_SQL = f"""{_PANEL}
SELECT CAST(year(publication_date) AS INTEGER) AS year, count(*) AS n_statements,
  count(*) FILTER (WHERE defaulted = 1) AS n_defaulted,
  count(*) FILTER (WHERE defaulted = 1) / count(*) AS default_rate,
  count(DISTINCT firm_id) AS n_firms
FROM panel GROUP BY 1"""

DEFAULT_RATE_BY_BIN_SQL = f"""{_PANEL}
SELECT bin, CAST(CAST(bin AS DECIMAL(38, 2)) / 100 AS DOUBLE) AS lower, count(*) AS n,
  count(*) FILTER (WHERE defaulted = 1) AS defaults,
  count(*) FILTER (WHERE defaulted = 1) / count(*) AS default_rate
FROM (SELECT CAST(floor(CAST("TLTA" AS DECIMAL(38, 12)) * 100) AS BIGINT) AS bin, defaulted
      FROM panel WHERE "TLTA" IS NOT NULL)
GROUP BY bin"""

RATIO_SUMMARY_STATISTICS_SQL = _PANEL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({_q(c)}) AS count, avg({_q(c)}) AS mean, "
    f"stddev_samp({_q(c)}) AS std, min({_q(c)}) AS min, "
    f"quantile_cont({_q(c)}, 0.25) AS q25, quantile_cont({_q(c)}, 0.5) AS q50, "
    f"quantile_cont({_q(c)}, 0.75) AS q75, max({_q(c)}) AS max FROM panel"
    for c in FEATURES)

_PAIRS = [(a, b) for i, a in enumerate(RATIOS) for b in RATIOS[i:]]

RATIO_CORRELATION_MATRIX_SQL = _PANEL + ",\npairs AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL) AS n, "
    f"corr({_q(a)}, {_q(b)}) AS c FROM panel" for a, b in _PAIRS) + """
)
SELECT ratio_a, ratio_b, n,
  CASE WHEN n >= 2 AND isfinite(c) THEN (CASE WHEN ratio_a = ratio_b THEN 1.0 ELSE c END) END AS corr
FROM (
  SELECT a AS ratio_a, b AS ratio_b, n, c FROM pairs
  UNION
  SELECT b AS ratio_a, a AS ratio_b, n, c FROM pairs
)"""

FILINGS_PER_YEAR_SQL = f"""WITH {FILINGS_CTE}
SELECT CAST(year(filed_date) AS INTEGER) AS year, count(*) AS n_firms
FROM first_filing WHERE filed_date IS NOT NULL GROUP BY 1"""
