"""Splits, scaling, fits and metrics: hand-worked cases and optimality checks."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from solvency.models import lasso
from solvency.models.logistic import fit_logistic, fit_logistic_groups
from solvency.models.moments import group_moments, merge_all
from solvency.plans import modelling as M
from solvency.plans import modelling_sql as S

from conftest import assert_same_rows


def _d(s):
    return dt.date.fromisoformat(s)


def _rows(spark, horizons, pubs=None, filed=None):
    pubs = pubs or [dt.date(h.year - 1, h.month, min(h.day, 28)) for h in horizons]
    filed = filed or [None] * len(horizons)
    return spark.createDataFrame(
        [(i, pubs[i], horizons[i], filed[i]) for i in range(len(horizons))],
        "firm_id long, publication_date date, horizon_end date, filed_date date")


def test_point_in_time_split_boundaries(spark):
    h = [_d("2015-12-30"), _d("2015-12-31"), _d("2020-12-31"), _d("2021-12-31"), _d("2022-01-01")]
    pubs = [_d("2014-12-30"), _d("2014-12-31"), _d("2019-12-31"), _d("2020-12-31"), _d("2021-01-01")]
    got = {r.firm_id: r.split for r in M.split_frame(_rows(spark, h, pubs), "2020-12-31").collect()}
    assert got == {1: "train", 2: "train", 3: "test"}


def test_live_split_drops_firms_already_bankrupt(spark):
    h = [_d("2021-06-30")] * 3
    pubs = [_d("2020-06-30")] * 3
    filed = [_d("2020-12-30"), _d("2020-12-31"), None]
    got = {r.firm_id for r in M.split_frame(_rows(spark, h, pubs, filed), "2020-12-31", live=True).collect()}
    assert got == {1, 2}


def test_leap_day_split_clamps(spark):
    h = [_d("2019-02-28"), _d("2019-02-27")]
    got = {r.firm_id for r in M.split_frame(_rows(spark, h), "2024-02-29").collect()
           if r.split == "train"}
    assert got == {0}


def test_standardize_uses_train_rows_only(spark):
    rows = spark.createDataFrame(
        [(1, _d("2000-01-01"), "train", 1.0), (2, _d("2000-01-01"), "train", 3.0),
         (3, _d("2000-01-01"), "test", 5.0)], "firm_id long, period_end date, split string, WCTA double")
    got = {r.firm_id: r.z_WCTA for r in M.standardize_frame(rows, ["WCTA"]).collect()}
    assert got == {1: -1.0, 2: 1.0, 3: 3.0}


SCORED = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)]


def _scored(spark):
    return spark.createDataFrame([(i, _d("2020-01-01"), y, p) for i, (y, p) in enumerate(SCORED)],
                                 "firm_id long, period_end date, defaulted int, p double")


def test_log_loss_and_metrics_hand_worked(spark):
    r = M.log_loss_frame(_scored(spark)).first()
    assert r.n == 4 and math.isclose(r.log_loss, 0.438905, abs_tol=1e-6)
    m = M.classification_metrics_frame(_scored(spark)).first()
    assert (m.tp, m.fp, m.tn, m.fn) == (1, 0, 2, 1)
    assert m.accuracy == 0.75 and m.precision == 1.0 and m.recall == 0.5
    assert math.isclose(m.f1, 2 / 3)


def test_log_loss_clips_certain_mistakes(spark):
    df = spark.createDataFrame([(1, _d("2020-01-01"), 1, 0.0)],
                               "firm_id long, period_end date, defaulted int, p double")
    assert math.isclose(M.log_loss_frame(df).first().log_loss, -math.log(1e-15))


def test_fold_sizes():
    assert [sum(1 for p in range(12) if lasso.contiguous_fold(p, 12) == f) for f in range(5)] == \
        [3, 3, 2, 2, 2]


def test_logistic_fit_zeroes_the_gradient(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3)) * np.array([1.0, 50.0, 0.01])
    z = -1.0 + x @ np.array([0.8, 0.02, 30.0])
    y = (rng.random(300) < 1 / (1 + np.exp(-z))).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y double")
    b0, b, n = fit_logistic(df, ["a", "b", "c"], "y")
    X = np.column_stack([np.ones(300), x])
    beta = np.concatenate([[b0], b])
    p = 1 / (1 + np.exp(-X @ beta))
    grad = X.T @ (p - y) + np.concatenate([[0.0], b])
    assert n == 300 and np.max(np.abs(grad)) < 1e-6 * n


def test_grouped_logistic_equals_separate_fits(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g in (1, 2):
        for _ in range(120):
            a = float(rng.normal())
            rows.append((g, a, float(rng.random() < 1 / (1 + math.exp(-(g - 1.5) * 2 - a)))))
    df = spark.createDataFrame(rows, "g int, a double, y double")
    both = fit_logistic_groups(df, ["a"], "y", "g")
    one = fit_logistic(df.where("g = 2"), ["a"], "y")
    assert math.isclose(both[2][0], one[0], rel_tol=1e-6)
    assert math.isclose(both[2][1][0], one[1][0], rel_tol=1e-6)


def _lasso_data(spark, n=400, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4)) * np.array([1.0, 3.0, 0.5, 2.0])
    y = (rng.random(n) < 1 / (1 + np.exp(-(x[:, 0] - 0.5 * x[:, 1])))).astype(float)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, d double, y double")
    return df, x, y


def test_lasso_meets_optimality_conditions(spark):
    df, x, y = _lasso_data(spark)
    m = group_moments(df, ["a", "b", "c", "d"], "y")[None]
    b0, b = lasso.fit_unscaled(m, 0.05)
    resid = y - b0 - x @ b
    corr = x.T @ (resid - resid.mean()) / len(y)
    for j in range(4):
        if b[j] == 0:
            assert abs(corr[j]) <= 0.05 + 1e-8
        else:
            assert math.isclose(corr[j], 0.05 * np.sign(b[j]), abs_tol=1e-8)
    assert b[0] != 0


def test_moments_merge_equals_direct(spark):
    df, x, y = _lasso_data(spark)
    folded = df.withColumn("f", (F.monotonically_increasing_id() % 3).cast("int"))
    parts = group_moments(folded, ["a", "b", "c", "d"], "y", group="f")
    whole = group_moments(df, ["a", "b", "c", "d"], "y")[None]
    merged = merge_all(parts.values())
    assert np.allclose(merged.cross, whole.cross, rtol=1e-10, atol=1e-8)
    assert np.allclose(merged.mean, whole.mean, rtol=1e-12)


def test_held_out_mse_from_moments(spark):
    df, x, y = _lasso_data(spark)
    half = df.withColumn("f", F.when(F.col("a") > 0, 1).otherwise(0))
    parts = group_moments(half, ["a", "b", "c", "d"], "y", group="f")
    b0, beta = lasso.fit_standardized(parts[0], 0.01)
    mse = lasso.held_out_mse(parts[0], parts[1], b0, beta)
    mask = x[:, 0] > 0
    direct = np.mean((y[mask] - b0 - x[mask] @ beta) ** 2)
    assert math.isclose(mse, direct, rel_tol=1e-9)


def test_backtest_one_row_per_year(spark, small_dir):
    out = M.rolling_backtest(spark, small_dir).collect()
    assert [r.split_date.year for r in out] == list(range(2005, 2021))


@pytest.mark.parametrize("job", [M.lasso_cv_select, M.select_variables_lasso, M.fit_logistic_default])
def test_model_jobs_run_on_odd_tables(spark, odd_dir, job):
    assert job(spark, odd_dir).count() > 0


SQL_JOBS = [
    (M.split_point_in_time, S.SPLIT_POINT_IN_TIME_SQL),
    (M.split_live, S.SPLIT_LIVE_SQL),
    (M.split_by_year, S.SPLIT_BY_YEAR_SQL),
    (M.modelling_sets, S.MODELLING_SETS_SQL),
    (M.standardize_features, S.STANDARDIZE_FEATURES_SQL),
    (M.roc_curve, S.ROC_CURVE_SQL),
    (M.roc_auc, S.ROC_AUC_SQL),
    (M.panel_with_market_features, S.PANEL_WITH_MARKET_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, rel=1e-9, abs_tol=1e-9)


def test_selection_options_restrict_rows(spark, small_dir):
    from solvency.plans.panel import panel
    p = panel(spark, small_dir)
    full = M.selection_rows(p).count()
    window = M.selection_rows(p, full_sample=False).count()
    forward_only = M.selection_rows(p, backfill=False).count()
    assert window <= full and forward_only <= full


def test_lasso_path_empty_for_large_penalties(spark, mid_dir):
    rows = M.lasso_path(spark, mid_dir).collect()
    selected = {}
    for r in rows:
        selected[r.alpha] = selected.get(r.alpha, 0) + int(r.selected)
    assert len(rows) == 50 * len(selected)
    # With standardised features and a 0/1 label, |cov(z, y)| <= 0.5, so a
    # penalty of 0.5 or more keeps no feature.
    assert all(n == 0 for a, n in selected.items() if a >= 0.5)
    assert selected[min(selected)] > 0
