"""Compared, refitted and ranked default models, against plain Python over the same panel."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from solvency.models.logistic import ConvergenceError, fit_logistic
from solvency.operators.ranking import shared_ranks
from solvency.plans import evaluation as E
from solvency.plans import modelling as M
from solvency.plans import panel as P
from solvency.plans import profiling
from solvency.session import materialize
from solvency.sources.schemas import CORE_RATIOS, FEATURES

SPLIT = dt.date(2020, 12, 31)


@pytest.fixture(scope="module")
def panel(spark, mid_dir):
    return materialize(P.panel(spark, mid_dir))


def log_loss(rows):
    return -sum(math.log(max(1e-15, r.p if r.defaulted else 1 - r.p)) for r in rows) / len(rows)


def area(rows):
    pairs = [(a.p > b.p) + 0.5 * (a.p == b.p) for a in rows for b in rows if a.defaulted and not b.defaulted]
    return sum(pairs) / len(pairs)


def test_trees_score_statements_with_gaps(spark, mid_dir, panel):
    split = M.split_frame(panel)
    assert split.where("split = 'test'").where(" or ".join(f"{f} is null" for f in FEATURES)).count() > 0
    scored = M.score_with_trees(split).collect()
    assert len(scored) == split.count() and all(0 <= r.p <= 1 for r in scored)
    train = [r for r in scored if r.split == "train"]
    share = sum(r.defaulted for r in train) / len(train)
    assert log_loss(train) <= -(share * math.log(share) + (1 - share) * math.log(1 - share))
    fitted = {(r.firm_id, r.period_end) for r in M.fit_boosted_trees(spark, mid_dir).collect()}
    assert fitted == {(r.firm_id, r.period_end) for r in scored if r.split == "test"}


def test_trees_never_see_test_labels(panel):
    split = M.split_frame(panel)
    turned = split.withColumn("defaulted", F.when(F.col("split") == "test", 1 - F.col("defaulted")).otherwise(F.col("defaulted")))
    first, second = ({(r.firm_id, r.period_end): r.p for r in M.score_with_trees(x).collect()} for x in (split, turned))
    assert first.keys() == second.keys() and all(math.isclose(first[k], second[k], rel_tol=1e-9) for k in first)


def test_models_are_compared_on_the_same_rows(spark, mid_dir):
    found = {r.model: r for r in E.boosted_trees_evaluation(spark, mid_dir).collect()}
    scored = M.score_default_probability(spark, mid_dir).collect()
    logistic, trees = found["logistic"], found["boosted_trees"]
    assert logistic[1:4] == trees[1:4] and logistic.n_test == len(scored)
    assert math.isclose(logistic.log_loss, log_loss(scored), rel_tol=1e-6)
    assert math.isclose(logistic.auc, area(scored))
    assert logistic.accuracy == sum((r.p > 0.5) == (r.defaulted == 1) for r in scored) / len(scored)
    assert trees.log_loss is not None and trees.auc is not None


def test_one_class_gives_no_metrics(panel):
    rows = M.split_frame(panel.dropna(subset=CORE_RATIOS)).withColumn("defaulted", F.lit(0))
    for r in E.compare_models(rows).collect():
        assert r.n_train > 0 and r.n_test > 0 and r.test_defaults == 0
        assert r[4:] == (None,) * 7


def test_later_statements_change_no_selection(panel):
    """Every value published after the split date is replaced by a made-up one."""
    later = F.col("publication_date") > F.lit(SPLIT)
    changed = panel.withColumns({f: F.when(later, F.rand(3) * 100).otherwise(F.col(f)) for f in FEATURES})
    first, second = (sorted(E.selected_variables_frame(p).collect()) for p in (panel, changed))
    assert len(first) == len(FEATURES) and first[0].n_selection > 0
    for a, b in zip(first, second):
        assert a.feature == b.feature and a.selected == b.selected
        for x, y in zip(a[1:], b[1:]):
            assert x == y or math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)


def test_the_model_uses_the_selected_variables(panel):
    rows = E.selected_variables_frame(panel).collect()
    chosen = [r.feature for r in rows if r.selected]
    assert all((r.lasso_coefficient != 0) == r.selected == (r.logit_coefficient is not None) for r in rows)
    sets = M.modelling_frame(panel, predictors=chosen)
    _, slopes, n = fit_logistic(sets.where("split = 'train'"), chosen, "defaulted")
    assert n == rows[0].n_train
    by_name = {r.feature: r.logit_coefficient for r in rows}
    assert all(math.isclose(by_name[f], b, rel_tol=1e-6, abs_tol=1e-9) for f, b in zip(chosen, slopes))


def test_watchlist_ranks_like_a_plain_sort(panel):
    listed = E.watchlist_frame(panel).collect()
    complete = [r for r in panel.dropna(subset=CORE_RATIOS).collect() if r.publication_date <= SPLIT < r.horizon_end
                and not (r.filed_date and r.filed_date < SPLIT)]
    latest = {r.firm_id: r for r in sorted(complete, key=lambda r: (r.publication_date, r.period_end))}
    assert {r.firm_id: (r.firm_name, r.period_end) for r in listed} == {k: (r.firm_name, r.period_end) for k, r in latest.items()}
    assert len(listed) == len(latest) > 0
    assert all(r["rank"] == 1 + sum(o.p > r.p for o in listed) for r in listed)


def test_filings_after_the_split_change_no_list(panel):
    later = panel.withColumn("filed_date", F.when(F.col("filed_date") <= F.lit(SPLIT), F.col("filed_date")))
    assert sorted(E.watchlist_frame(panel).collect()) == sorted(E.watchlist_frame(later).collect())


def test_shared_ranks(spark):
    scores = [0.5, 0.5, 0.9, 0.1, None, 0.5, 0.9, -1.0] + [i % 7 / 10 for i in range(500)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "id int, score double")
    got = {r.id: r["rank"] for r in shared_ranks(df, "score").collect()}
    assert got == {i: None if s is None else 1 + sum(o is not None and o > s for o in scores) for i, s in enumerate(scores)}
    assert shared_ranks(df.limit(0), "score").count() == 0


def test_an_unfinished_fit_is_an_error(spark, monkeypatch):
    from solvency.models import logistic
    rows = spark.createDataFrame([(float(i), i % 3 == 0) for i in range(30)], "x double, y boolean")
    newton = logistic.newton
    monkeypatch.setattr(logistic, "newton", lambda *a, **k: newton(*a, max_passes=0, **k))
    with pytest.raises(ConvergenceError):
        fit_logistic(rows, ["x"], "y")


@pytest.fixture(scope="module")
def backtest(panel):
    return materialize(M.score_backtest(materialize(M.backtest_frame(panel))))


def test_backtest_rows_lie_around_their_split(panel):
    complete = [r for r in panel.collect() if r.publication_date and r.horizon_end and None not in [r[c] for c in CORE_RATIOS]]
    expected = set()
    for year in range(2005, 2021):
        end, start = dt.date(year, 12, 31), dt.date(year - 5, 12, 31)
        expected |= {(r.firm_id, r.period_end, end, "train") for r in complete if start <= r.horizon_end <= end}
        expected |= {(r.firm_id, r.period_end, end, "test") for r in complete if r.publication_date <= end < r.horizon_end}
    rows = M.backtest_frame(panel).select("firm_id", "period_end", "split_date", "split").collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_calibration_matches_a_plain_sort(spark, backtest):
    rows = [(r.p, r.defaulted) for r in backtest.where("split = 'test'").collect()]
    rows += rows[:7] * 3  # Ties.
    expected = {}
    for p, defaulted in rows:
        expected.setdefault(1 + 10 * sum(q < p for q, _ in rows) // len(rows), []).append((p, defaulted))
    found = {r.risk_group: r for r in E.calibration_frame(spark.createDataFrame(rows, "p double, defaulted int")).collect()}
    assert found.keys() == expected.keys()
    for group, own in expected.items():
        r = found[group]
        assert (r.n, r.defaults) == (len(own), sum(d for _, d in own))
        assert math.isclose(r.mean_p, sum(p for p, _ in own) / len(own)) and math.isclose(r.default_rate, r.defaults / r.n)


def test_cutoffs_catch_the_target_share(backtest):
    rows = backtest.collect()
    found = {r.target_pct: r for r in E.recall_cutoffs_frame(backtest).collect()}
    assert sorted(found) == list(E.RECALL_TARGETS)
    for target, r in found.items():
        tp = fp = 0
        for split in {x.split_date for x in rows}:
            own = [x for x in rows if x.split_date == split]
            known = sorted((x.p for x in own if x.split == "train" and x.defaulted), reverse=True)
            cutoff = known[-(-target * len(known) // 100) - 1]
            flagged = [x.defaulted for x in own if x.split == "test" and x.p >= cutoff]
            tp, fp = tp + sum(flagged), fp + len(flagged) - sum(flagged)
        test = [x.defaulted for x in rows if x.split == "test"]
        assert (r.tp, r.fp, r.n_test, r.test_defaults) == (tp, fp, len(test), sum(test))
        assert r.tn + r.fn + tp + fp == len(test)


def test_no_cutoffs_without_models(backtest):
    found = E.recall_cutoffs_frame(backtest.where("false")).collect()
    assert [(r.n_test, r.recall, r.f1) for r in found] == [(0, None, None)] * 6
    assert E.calibration_frame(backtest.where("false")).count() == 0


def test_cost_of_missing_values(panel):
    found = {(r.feature_set, r.feature): tuple(r)[2:] for r in profiling.missing_value_frame(panel).collect()}
    assert len(found) == 55
    for name, features, rows in (("model", CORE_RATIOS, panel.collect()), ("selection", FEATURES, P.fill_both_ways(panel).collect())):
        gaps = [({f for f in features if r[f] is None}, r.defaulted) for r in rows]
        for f in features:
            expected = []
            for some in (gaps, [g for g in gaps if g[1] == 1]):
                expected += [len(some), sum(not g for g, _ in some), sum(f in g for g, _ in some), sum(g == {f} for g, _ in some)]
            assert found[name, f] == tuple(expected), (name, f)
