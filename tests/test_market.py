"""Linking, matching and market-input jobs against independent SQL and
hand-worked cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from solvency.plans import market as M
from solvency.plans import market_sql as S

from conftest import assert_same_rows

JOBS = [
    (M.firm_link_map, S.FIRM_LINK_MAP_SQL),
    (M.link_prices_to_firms, S.LINK_PRICES_TO_FIRMS_SQL),
    (M.link_prices_valid_dates, S.LINK_PRICES_VALID_DATES_SQL),
    (M.link_prices_open_ended, S.LINK_PRICES_OPEN_ENDED_SQL),
    (M.impute_balance_identities, S.IMPUTE_BALANCE_IDENTITIES_SQL),
    (M.default_points, S.DEFAULT_POINTS_SQL),
    (M.statement_validity_intervals, S.STATEMENT_VALIDITY_INTERVALS_SQL),
    (M.daily_statement_match, S.DAILY_STATEMENT_MATCH_SQL),
    (M.equity_volatility, S.EQUITY_VOLATILITY_SQL),
    (M.daily_risk_free_rate, S.DAILY_RISK_FREE_RATE_SQL),
    (M.default_distance_inputs, S.DEFAULT_DISTANCE_INPUTS_SQL),
    (M.daily_market_value, S.DAILY_MARKET_VALUE_SQL),
    (M.daily_log_returns, S.DAILY_LOG_RETURNS_SQL),
    (M.market_cap_series, S.MARKET_CAP_SERIES_SQL),
    (M.trailing_market_features, S.TRAILING_MARKET_FEATURES_SQL),
    (M.link_coverage_by_year, S.LINK_COVERAGE_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, rel=1e-9, abs_tol=1e-9)


def _d(s):
    return dt.date.fromisoformat(s)


def test_default_points_hand_worked(spark):
    rows = [(1, 10.0, 30.0, 40.0, 100.0), (2, 0.0, 30.0, 0.0, 100.0),
            (3, None, 30.0, 40.0, 100.0), (4, 10.0, 30.0, None, 100.0)]
    df = spark.createDataFrame(rows, "k int, dlc double, lct double, dltt double, lt double")
    from solvency.functions.accounting import default_points
    out = df.select("k", *[c.alias(n) for n, c in default_points(
        F.col("dlc"), F.col("lct"), F.col("dltt"), F.col("lt")).items()])
    got = {r.k: (r.DP_vassalou, r.DP_duffie, r.DP_kmv) for r in out.collect()}
    assert got == {1: (30.0, 50.0, 65.0), 2: (30.0, 30.0, 65.0),
                   3: (50.0, None, None), 4: (None, None, 65.0)}


def test_identities_hand_worked(spark):
    from solvency.functions.accounting import repaired_totals
    from solvency.sources.schemas import ITEMS
    rec = {c: None for c in ITEMS}
    rec.update(che=1.0, rect=2.0, invt=3.0, aco=4.0, lct=4.0)
    df = spark.createDataFrame([rec], ", ".join(f"`{c}` double" for c in ITEMS))
    r = df.select(*[c.alias(n) for n, c in repaired_totals({c: F.col(c) for c in ITEMS}).items()]).first()
    assert r.act == 10.0 and r.wcap == 6.0 and r["at"] is None


def test_validity_stitching(spark):
    df = spark.createDataFrame([(1, _d("2009-09-30")), (1, _d("2010-06-30")), (2, _d("2018-11-30"))],
                               "firm_id long, period_end date")
    got = {(r.firm_id, str(r.period_end)): (str(r.start_valid), str(r.end_valid))
           for r in M.validity_frame(df).collect()}
    assert got[(1, "2009-09-30")] == ("2009-12-31", "2010-09-30")
    assert got[(2, "2018-11-30")] == ("2019-03-01", "2020-02-28")


def test_rate_calendar_carries_quotes(spark):
    rates = spark.createDataFrame([(_d("2024-01-02"), None), (_d("2024-01-03"), 2.0),
                                   (_d("2024-01-06"), 3.0)], "date date, rate_pct double")
    got = {str(r.date): r.r for r in M.daily_rate_frame(rates).collect()}
    assert got == {"2024-01-02": 0.02, "2024-01-03": 0.02, "2024-01-04": 0.02,
                   "2024-01-05": 0.02, "2024-01-06": 0.03}


def test_volatility_hand_worked(spark):
    rows = [(1, 7, _d("2020-01-02"), 100.0, None), (1, 7, _d("2020-01-03"), 110.0, 0.1),
            (1, 7, _d("2020-01-06"), 99.0, -0.1)]
    df = spark.createDataFrame(rows, "firm_id long, security_id long, date date, price double, ret double")
    r = M.with_group_volatility(df).first()
    assert math.isclose(r.sig_E_l, 1.592774, abs_tol=1e-6)
    assert math.isclose(r.sig_E, 1.587451, abs_tol=1e-6)
    assert r.n_prices == 3


def test_trailing_features_hand_worked(spark):
    stm = spark.createDataFrame([(1, _d("2019-12-31"), _d("2020-06-30"))],
                                "firm_id long, period_end date, publication_date date")
    px = spark.createDataFrame(
        [(1, 5, _d("2019-07-01"), 100.0), (1, 5, _d("2019-08-01"), 110.0),
         (1, 5, _d("2020-06-29"), 99.0), (1, 5, _d("2020-06-30"), 500.0),
         (1, 5, _d("2019-06-29"), 1.0)],
        "firm_id long, security_id long, date date, price double")
    r = M.trailing_features_frame(stm, px).first()
    assert r.n_days == 3
    assert math.isclose(r.price_change, -1.0)
    assert math.isclose(r.price_dispersion, 37 / 103)


def test_normal_cdf_matches_erfc(spark):
    from solvency.functions.normal import normal_cdf
    xs = [-40.0, -9.0, -7.5, -7.0, -3.3, -1.0, -0.1, 0.0, 0.5, 1.96, 6.9, 7.2, 12.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for r in df.select("x", normal_cdf(F.col("x")).alias("p")).collect():
        exact = 0.5 * math.erfc(-r.x / math.sqrt(2))
        assert math.isclose(r.p, exact, rel_tol=1e-9, abs_tol=1e-300), (r.x, r.p, exact)


def test_distance_to_default_formula(spark):
    df = spark.createDataFrame([(1, 2, _d("2020-01-02"), 100.0, 50.0, 0.3, 0.02)],
                               "firm_id long, security_id long, date date, E double, "
                               "DP_duffie double, sig_E double, r double")
    r = M.distance_frame(df).first()
    E, D, sE, rate = 100.0, 50.0, 0.3, 0.02
    sV = E / (E + D) * sE + D / (E + D) * (0.05 + 0.25 * sE)
    dd = (math.log((E + D) / D) + rate - sV ** 2 / 2) / sV
    assert math.isclose(r.sV, sV) and math.isclose(r.DD, dd)
    assert math.isclose(r.pd, 0.5 * math.erfc(dd / math.sqrt(2)), rel_tol=1e-9)


def test_merton_solution_satisfies_equations(spark):
    df = spark.createDataFrame([(1, 2, _d("2020-01-02"), 100.0, 80.0, 0.45, 0.03),
                                (1, 3, _d("2020-01-02"), 10.0, 500.0, 0.9, 0.01)],
                               "firm_id long, security_id long, date date, E double, "
                               "DP_duffie double, sig_E double, r double")
    for r in M.merton_solve_frame(df).collect():
        V, s, D, E, rate = r.V, r.sigma_V, r.D, r.E, r.r
        d1 = (math.log(V / D) + (rate + s * s / 2)) / s
        d2 = d1 - s
        N = lambda x: 0.5 * math.erfc(-x / math.sqrt(2))
        assert math.isclose(V * N(d1) - D * math.exp(-rate) * N(d2), E, rel_tol=1e-7)
        assert math.isclose(N(d1) * s * V, r.sig_E * E, rel_tol=1e-7)
        assert r.converged


def test_range_join_plan_has_no_cartesian_product(spark, small_dir):
    plan = M.daily_statement_match(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_snapshot_equals_filtered_full_series(spark, mid_dir):
    full = M.distance_to_default(spark, mid_dir).where(F.col("date") == F.lit("2011-12-30").cast("date"))
    snap = M.default_distance_snapshot(spark, mid_dir)
    a, b = sorted(full.collect()), sorted(snap.collect())
    assert len(a) == len(b) > 0
    from conftest import values_close
    assert all(values_close(tuple(x), tuple(y), rel=1e-12) for x, y in zip(a, b))
    plan = snap._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date" in plan


def test_more_rows_are_dealt_to_more_tasks(spark):
    from solvency.operators import joins
    df = spark.range(10)
    few, many = (joins.deal_rows(df, n * joins.ROWS_PER_TASK, "id").rdd.getNumPartitions() for n in (1, 50))
    assert (few, many) == (spark.sparkContext.defaultParallelism, 50)


def test_market_cap_series_deals_its_prices_by_rows(spark, small_dir, monkeypatch):
    from solvency.operators import joins
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    tasks = math.ceil(M.tables.prices(spark, small_dir).count() / 100)
    plan = M.market_cap_series(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert tasks > 4 and f", {tasks}), REPARTITION_BY_NUM" in plan
