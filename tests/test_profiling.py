"""Panel descriptions and data-quality reports against independent SQL, and
approximate results against their error bounds."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from solvency.plans import market
from solvency.plans import profiling as P
from solvency.plans import profiling_sql as PS
from solvency.plans import quality as Q
from solvency.plans import quality_sql as QS
from solvency.plans.panel import financial_ratios, panel, publication_windows
from solvency.sources.schemas import CORE_RATIOS, RATIOS

from conftest import assert_same_rows, duckdb_rows

JOBS = [
    (P.column_profile, PS.COLUMN_PROFILE_SQL),
    (P.panel_preview, PS.PANEL_PREVIEW_SQL),
    (P.default_rate_by_year, PS.DEFAULT_RATE_BY_YEAR_SQL),
    (P.default_rate_by_bin, PS.DEFAULT_RATE_BY_BIN_SQL),
    (P.ratio_summary_statistics, PS.RATIO_SUMMARY_STATISTICS_SQL),
    (P.ratio_correlation_matrix, PS.RATIO_CORRELATION_MATRIX_SQL),
    (P.filings_per_year, PS.FILINGS_PER_YEAR_SQL),
    (Q.price_quality_report, QS.PRICE_QUALITY_REPORT_SQL),
    (Q.duplicate_statements, QS.DUPLICATE_STATEMENTS_SQL),
    (Q.filings_without_accounts, QS.FILINGS_WITHOUT_ACCOUNTS_SQL),
    (Q.firm_name_history, QS.FIRM_NAME_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, rel=1e-9, abs_tol=1e-9)


def test_bin_of_point_29(spark):
    df = spark.createDataFrame([(0.29,), (-0.001,), (0.3,)], "TLTA double")
    from pyspark.sql import functions as F
    got = [r.b for r in df.select(F.floor(F.expr("try_cast(TLTA AS DECIMAL(38, 12))") * 100)
                                  .cast("long").alias("b")).collect()]
    assert got == [29, -1, 30]


def test_approx_quantiles_within_rank_bound(spark, mid_dir):
    pdf = panel(spark, mid_dir).select(*RATIOS).toPandas()
    for r in P.approx_ratio_quantiles(spark, mid_dir).collect():
        vals = np.sort(pdf[r.ratio].dropna().to_numpy())
        n = len(vals)
        assert r.n == n
        for q in P.QUANTILES:
            v = r[f"q{q:02d}"]
            lo = np.searchsorted(vals, v, "left") + 1
            hi = np.searchsorted(vals, v, "right")
            assert lo <= hi, "quantile must be one of the values"
            target = q / 100 * n
            assert min(abs(k - target) for k in range(lo, hi + 1)) <= 0.001 * n + 1


def test_approx_distinct_within_five_percent(spark, mid_dir):
    _, exact = duckdb_rows("SELECT year(date), count(*), count(DISTINCT security_id), "
                           "count(DISTINCT issuer_id) FROM prices GROUP BY 1", mid_dir)
    exact = {r[0]: r[1:] for r in exact}
    for r in P.approx_distinct_per_year(spark, mid_dir).collect():
        n, s, i = exact[r.year]
        assert r.n_rows == n
        assert abs(r.distinct_securities - s) <= 0.05 * s
        assert abs(r.distinct_issuers - i) <= 0.05 * i


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_training_set_summary_matches_pandas(spark, request, which):
    d = request.getfixturevalue(which)
    pdf = panel(spark, d).select("publication_date", "defaulted", *CORE_RATIOS).toPandas().dropna(subset=CORE_RATIOS)
    year = pd.to_datetime(pdf.pop("publication_date")).dt.year
    got = {(r.split, r.column): r for r in P.training_set_summary(spark, d).collect()}
    assert len(got) == 12
    for split, first, last in (("train", 2000, 2010), ("test", 2011, 2013)):
        wanted = pdf[year.between(first, last)].astype(float).describe()
        for column in wanted:
            values = [np.nan if v is None else v for v in got[split, column][2:]]
            assert np.allclose(values, wanted[column], rtol=1e-9, atol=1e-9, equal_nan=True)


def test_training_set_summary_without_statements(spark, small_dir, monkeypatch):
    empty = panel(spark, small_dir).limit(0)
    monkeypatch.setattr(P, "panel", lambda *_: empty)
    rows = P.training_set_summary(spark, small_dir).collect()
    assert len(rows) == 12 and all(r["count"] == 0 and r.mean is None and r.q50 is None for r in rows)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_default_points_by_year_match_pandas(spark, request, which):
    d = request.getfixturevalue(which)
    keys = ["firm_id", "period_end"]
    parts = [market.default_points(spark, d), financial_ratios(spark, d).select(*keys, "TLTA"),
             publication_windows(spark, d).select(*keys, "publication_date")]
    pdf = parts[0].join(parts[1], keys).join(parts[2], keys).toPandas()
    by_year = pdf.groupby(pd.to_datetime(pdf.publication_date).dt.year)
    got = P.default_points_by_year(spark, d).toPandas().set_index("year").sort_index()
    assert (got.n_statements == by_year.size()).all() and len(got) == len(by_year)
    for column in ("DP_vassalou", "DP_duffie", "DP_kmv", "TLTA"):
        assert np.allclose(got[f"median_{column}"].astype(float), by_year[column].median(), equal_nan=True)
