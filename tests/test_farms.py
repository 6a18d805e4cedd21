"""Farm scoring jobs against NumPy computations on the same rows."""

from __future__ import annotations

import collections
import itertools
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from solvency.plans import farms as FM
from solvency.plans.farms_sql import FARM_BINARY_TARGET_SQL
from solvency.sources import tables
from solvency.sources.schemas import FARM_RATIOS

from conftest import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_binary_target_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(FM.farm_binary_target(spark, d), FARM_BINARY_TARGET_SQL, d)


def _complete(spark, d):
    pdf = tables.farms(spark, d).toPandas()
    return pdf.dropna(subset=FARM_RATIOS).sort_values("farm_id").reset_index(drop=True)


def test_pca_matches_numpy(spark, mid_dir):
    pdf = _complete(spark, mid_dir)
    X = pdf[FARM_RATIOS].to_numpy()
    Z = (X - X.mean(0)) / X.std(0)
    vals, vecs = np.linalg.eigh(np.corrcoef(X, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(2):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] *= -1
    load = {r.ratio: r for r in FM.pca_loadings(spark, mid_dir).collect()}
    for i, name in enumerate(FARM_RATIOS):
        assert math.isclose(load[name].pc1, vecs[i, 0] * math.sqrt(vals[0]), abs_tol=1e-9)
        assert math.isclose(load[name].pc2, vecs[i, 1] * math.sqrt(vals[1]), abs_tol=1e-9)
        assert math.isclose(load[name].explained1, vals[0] / 22, rel_tol=1e-9)
    scores = {r.farm_id: r for r in FM.pca_score(spark, mid_dir).collect()}
    pc = Z @ vecs[:, :2]
    for i, fid in enumerate(pdf["farm_id"]):
        assert math.isclose(scores[fid].pc1, pc[i, 0], abs_tol=1e-9)
        assert math.isclose(scores[fid].pc2, pc[i, 1], abs_tol=1e-9)
        assert scores[fid].flagged == (pc[i, 0] > 0.02)


def test_lda_matches_numpy(spark, mid_dir):
    pdf = _complete(spark, mid_dir)
    pdf = pdf[pdf["diff"].isin(["failing", "sound"])]
    X = pdf[FARM_RATIOS].to_numpy()
    y = (pdf["diff"] == "failing").to_numpy()
    m1, m0 = X[y].mean(0), X[~y].mean(0)
    S = ((X[y] - m1).T @ (X[y] - m1) + (X[~y] - m0).T @ (X[~y] - m0)) / (len(X) - 2)
    w = np.linalg.solve(S, m1 - m0)
    expected = (X - (m1 + m0) / 2) @ w
    got = {r.farm_id: r.score for r in FM.lda_score(spark, mid_dir).collect()}
    for fid, e in zip(pdf["farm_id"], expected):
        assert math.isclose(got[fid], e, rel_tol=1e-8, abs_tol=1e-9)


def test_farm_auc_matches_pair_count(spark, mid_dir):
    pca = {r.farm_id: r.pc1 for r in FM.pca_score(spark, mid_dir).collect()}
    lda = {r.farm_id: (r.target, r.score) for r in FM.lda_score(spark, mid_dir).collect()}
    ids = [i for i in lda if i in pca]
    got = {r.score: r for r in FM.farm_score_auc(spark, mid_dir).collect()}
    for name, score in (("pc1", lambda i: pca[i]), ("lda", lambda i: lda[i][1])):
        pos = [score(i) for i in ids if lda[i][0] == 1]
        neg = [score(i) for i in ids if lda[i][0] == 0]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
        assert got[name].n == len(ids) and got[name].positives == len(pos)
        assert math.isclose(got[name].auc, wins / (len(pos) * len(neg)), rel_tol=1e-12)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_failure_rates_match_a_plain_count(spark, request, which):
    d = request.getfixturevalue(which)
    expected = collections.defaultdict(list)
    for farm in tables.farms(spark, d).where("diff in ('failing', 'sound')").collect():
        for ratio in FARM_RATIOS:
            if farm[ratio] is not None and not math.isnan(farm[ratio]):
                expected[ratio, math.floor(Decimal(repr(farm[ratio])) * 100)].append(farm["diff"] == "failing")
    got = {(r.ratio, r.bin): r for r in FM.farm_failure_rate_by_class(spark, d).collect()}
    assert got.keys() == expected.keys()
    for key, failing in expected.items():
        r = got[key]
        assert (r.lower, r.n, r.failing, r.failure_rate) == (
            key[1] / 100, len(failing), sum(failing), sum(failing) / len(failing))


def test_roc_curves_end_at_all_farms_and_enclose_the_area(spark, mid_dir):
    areas = {r.score: r for r in FM.farm_score_auc(spark, mid_dir).collect()}
    curves = collections.defaultdict(list)
    for r in FM.farm_roc_curves(spark, mid_dir).orderBy(F.desc("threshold")).collect():
        curves[r.score].append(r)
    assert curves.keys() == areas.keys() == {"pc1", "lda"}
    for name, points in curves.items():
        whole = areas[name]
        assert (points[-1].tp, points[-1].fp) == (whole.positives, whole.n - whole.positives)
        x, y = ([0.0, *(r[c] for r in points)] for c in ("fpr", "tpr"))
        assert math.isclose(np.trapezoid(y, x), whole.auc, rel_tol=1e-9)


def test_discriminant_coefficients_match_numpy(spark, mid_dir):
    pdf = tables.farms(spark, mid_dir).toPandas()
    got = {(r.model, r.ratio): r for r in FM.lda_coefficients(spark, mid_dir).collect()}
    assert len(got) == 31
    for model, ratios in (("all", FARM_RATIOS), ("selected", FM.SELECTED_RATIOS)):
        rows = pdf.dropna(subset=ratios)
        sound, failing = (rows[rows["diff"] == name][ratios].to_numpy() for name in ("sound", "failing"))
        within = (np.cov(sound.T) * (len(sound) - 1) + np.cov(failing.T) * (len(failing) - 1)) / (len(sound) + len(failing) - 2)
        w = np.linalg.solve(within, failing.mean(0) - sound.mean(0))
        wanted = np.column_stack([sound.mean(0), failing.mean(0), w, w / np.sqrt(w @ within @ w)])
        assert np.allclose([got[model, r][2:] for r in ratios], wanted, rtol=1e-6, atol=1e-9)


def test_scores_of_few_or_no_farms(spark, mid_dir, monkeypatch):
    farms = tables.farms(spark, mid_dir)
    monkeypatch.setattr(FM.tables, "farms", lambda *_: farms.where("diff = 'sound'"))
    assert all(r.mean_failing is None and r.weight is None and r.mean_sound is not None
               for r in FM.lda_coefficients(spark, mid_dir).collect())
    monkeypatch.setattr(FM.tables, "farms", lambda *_: farms.limit(0))
    assert FM.pca_score(spark, mid_dir).count() == 0
    assert all(r.pc1 is None for r in FM.pca_loadings(spark, mid_dir).collect())
