"""Plan checks: no Cartesian products, nested-loop joins or row-at-a-time
Python UDFs anywhere, and no single-partition window except over the rate
calendar, whose size is bounded by its date span."""

from __future__ import annotations

import math
import re

import pytest

from solvency.operators import joins
from solvency.plans import market, modelling, panel, profiling, quality, signals, statements

JOBS = [
    statements.load_fundamentals, statements.load_filings, statements.first_bankruptcy_filing,
    panel.financial_ratios, panel.publication_windows, panel.default_labels, panel.lagged_ratios,
    panel.fill_ratio_gaps, panel.panel, panel.fill_selection_features,
    market.firm_link_map, market.link_prices_to_firms, market.link_prices_valid_dates,
    market.link_prices_open_ended, market.impute_balance_identities, market.default_points,
    market.statement_validity_intervals, market.daily_statement_match, market.equity_volatility,
    market.daily_risk_free_rate, market.default_distance_inputs, market.distance_to_default,
    market.daily_market_value, market.daily_log_returns, market.market_cap_series,
    market.trailing_market_features, market.link_coverage_by_year,
    modelling.modelling_sets, modelling.split_point_in_time, modelling.split_live,
    modelling.split_by_year, modelling.roc_curve, modelling.roc_auc,
    modelling.panel_with_market_features,
    profiling.column_profile, profiling.panel_preview, profiling.default_rate_by_year,
    profiling.default_rate_by_bin, profiling.approx_ratio_quantiles,
    profiling.ratio_correlation_matrix, profiling.filings_per_year,
    profiling.approx_distinct_per_year,
    quality.price_quality_report, quality.duplicate_statements,
    quality.filings_without_accounts, quality.firm_name_history,
    signals.distance_at_publication,
]
USES_RATE_CALENDAR = {"daily_risk_free_rate", "default_distance_inputs", "distance_to_default",
                      "distance_at_publication"}


def _single_partition_windows(plan: str) -> int:
    lines = plan.split("\n")
    count = 0
    for i, line in enumerate(lines):
        if re.search(r"\bWindow\b", line):
            below = "\n".join(lines[i + 1:i + 4])
            if "Exchange SinglePartition" in below:
                count += 1
    return count


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_scalable(spark, small_dir, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad
    if job.__name__ not in USES_RATE_CALENDAR:
        assert _single_partition_windows(plan) == 0


def test_panel_needs_one_shuffle_of_statements(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = panel.panel(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = re.findall(r"Exchange hashpartitioning\(([^,]+)", plan)
    by_firm = [e for e in exchanges if e.startswith("firm_id")]
    # One exchange by firm for statements and one for filings (version
    # window, label join, lags and fills share them), plus the two map-side
    # combined de-duplications of the raw rows.
    assert len(by_firm) <= 2 and len(exchanges) <= 4, exchanges


def test_scans_are_pruned_and_filtered(spark, small_dir):
    plan = market.default_distance_snapshot(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "GreaterThanOrEqual(date" in plan and "LessThanOrEqual(date" in plan
    values = market.daily_market_value(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<security_id:bigint,date:date,price:double,shares:double>" in values


MATCHING_JOBS = [
    market.default_distance_inputs,
    modelling.panel_with_market_features,
    market.trailing_market_features,
    market.daily_statement_match,
    market.distance_to_default,
    market.merton_iterative_solver,
    market.equity_volatility,
    market.default_distance_snapshot,
]


@pytest.mark.parametrize("job", MATCHING_JOBS, ids=[j.__name__ for j in MATCHING_JOBS])
def test_replicated_intervals_are_not_broadcast(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.split("\n") if re.search(r"Join \[firm_id.*_bucket_year", line)]
    assert joins and all("SortMergeJoin" in line for line in joins)


DEALT_JOBS = [
    market.trailing_market_features,
    modelling.panel_with_market_features,
    market.merton_iterative_solver,
    market.daily_statement_match,
    market.equity_volatility,
]


@pytest.mark.parametrize("job", DEALT_JOBS, ids=[j.__name__ for j in DEALT_JOBS])
def test_tasks_grow_with_the_prices(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    tasks = math.ceil(market.tables.prices(spark, small_dir).count() / 100)
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(rf"hashpartitioning\((\w+)#.*, {tasks}\), REPARTITION_BY_NUM", plan)
    # Repeats are removed by security; then prices and date ranges meet by firm.
    assert tasks > 4 and sorted(dealt) == ["firm_id", "firm_id", "security_id"]
