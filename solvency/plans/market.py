"""Market inputs of a distance-to-default model, and trailing price features.

Prices are linked to firms through the link table, each trading day is
matched to the statement current that day, and per firm-security-year the
equity volatility is estimated.  Joins between the daily prices and the
firm-level tables are bucketed by year and salted by security
(``interval_join``), because one firm can own a large share of all prices.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvency.functions.accounting import default_points as dp_columns
from solvency.functions.accounting import repaired_totals
from solvency.functions import merton
from solvency.functions.keys import strict_firm_id
from solvency.functions.normal import normal_cdf
from solvency.functions.safe_math import safe_ln
from solvency.operators.joins import SALT, YEAR, as_of_fill, daily_calendar, deal_rows, interval_join
from solvency.operators.windows import log_returns, statement_validity
from solvency.plans import statements as st
from solvency.plans.panel import with_publication
from solvency.sources import schemas, tables

TRADING_DAYS = 252
MIN_PRICES = 60
SALTS = 16


# ---------------------------------------------------------------- links

def links_frame(raw_links: DataFrame) -> DataFrame:
    return raw_links.withColumn("firm_id", strict_firm_id("firm_id"))


def firm_link_map_frame(links: DataFrame, statements_raw: DataFrame,
                        companies_raw: DataFrame) -> DataFrame:
    """Links of firms that have accounts, with the company name attached."""
    firms = statements_raw.select(strict_firm_id("firm_id").alias("firm_id"))
    names = companies_raw.select(strict_firm_id("firm_id").alias("firm_id"), "firm_name")
    kept = links.join(firms, "firm_id", "left_semi")
    return kept.join(names, "firm_id", "left").select(
        "security_id", "firm_id", "link_start", "link_end", "link_type",
        "link_primary", "firm_name")


def firm_link_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return firm_link_map_frame(links_frame(tables.links_raw(spark, tables_dir)),
                               tables.fundamentals_raw(spark, tables_dir),
                               tables.companies_raw(spark, tables_dir))


def link_prices_to_firms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price row (repeats kept) with each kept link of its security,
    whatever the link dates; unlinked rows drop out."""
    links = firm_link_map(spark, tables_dir).select(
        "security_id", "firm_id", "firm_name", "link_start", "link_end")
    p = tables.prices(spark, tables_dir).select(
        "security_id", "cusip", "date", "price", "volume", "shares", "bid", "ask")
    return deal_rows(p, p.count(), "security_id").join(links, "security_id", "inner").select(
        "security_id", "cusip", "date", "price", "volume", "shares", "bid", "ask",
        "firm_id", "firm_name", "link_start", "link_end")


def link_prices_valid_frame(prices: DataFrame, links: DataFrame,
                            open_ended: bool = False, rows: int | None = None) -> DataFrame:
    """Distinct price rows paired with every link of their security valid on
    that day (both ends included).  A NULL link end matches nothing unless
    ``open_ended``, when it means the link is still valid.  ``rows``, the number
    of prices, is counted unless given."""
    # De-duplicate first, in tasks that hold few rows however long the table.  A row
    # delivered a great many times meets in one task, which keeps it once.
    p = deal_rows(prices, prices.count() if rows is None else rows, "security_id").dropDuplicates()
    lk = links.select("security_id", "firm_id", "link_start", "link_end")
    end_ok = F.col("date") <= F.col("link_end")
    if open_ended:
        end_ok = F.col("link_end").isNull() | end_ok
    j = p.join(lk, "security_id", "inner").where((F.col("date") >= F.col("link_start")) & end_ok)
    return j.select("security_id", "date", "price", "shares", "ret", "firm_id",
                    "link_start", "link_end")


def counted_links(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """``link_prices_valid_dates`` and the number of prices it reads."""
    prices = tables.prices(spark, tables_dir)
    rows = prices.count()
    return link_prices_valid_frame(prices, links_frame(tables.links_raw(spark, tables_dir)), rows=rows), rows


def link_prices_valid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counted_links(spark, tables_dir)[0]


def link_prices_open_ended(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_prices_valid_frame(tables.prices(spark, tables_dir),
                                   links_frame(tables.links_raw(spark, tables_dir)),
                                   open_ended=True)


# ---------------------------------------------------------------- statements

def repaired_frame(stm: DataFrame) -> DataFrame:
    """Statements with the five totals rebuilt from balance identities."""
    cols = {c: F.col(c) for c in schemas.ITEMS}
    return stm.withColumns(repaired_totals(cols))


def impute_balance_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (repaired_frame(st.statements(spark, tables_dir))
            .select("firm_id", "period_end", "act", "at", "lct", "wcap", "lt"))


def with_default_points(stm: DataFrame) -> DataFrame:
    r = repaired_frame(stm)
    return r.withColumns(dp_columns(F.col("dlc"), F.col("lct"), F.col("dltt"), F.col("lt")))


def default_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (with_default_points(st.statements(spark, tables_dir))
            .select("firm_id", "period_end", "DP_vassalou", "DP_duffie", "DP_kmv"))


def validity_frame(stm: DataFrame) -> DataFrame:
    return statement_validity(stm, ["firm_id"], "period_end")


def statement_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (validity_frame(st.statements(spark, tables_dir))
            .select("firm_id", "period_end", "start_valid", "end_valid"))


# ---------------------------------------------------------------- daily matching

def match_frame(linked: DataFrame, intervals: DataFrame, salts: int = SALTS,
                rows: int | None = None) -> DataFrame:
    """Pair linked price rows with the firm's statement valid that day.

    Keeps the salt column, so windows per (firm, security, year) that add it
    to their keys reuse the join's partitioning.
    """
    return interval_join(linked, intervals, ["firm_id"], "date", "start_valid", "end_valid",
                         closed="both", salt_from="security_id", salts=salts, rows=rows)


def _match_inputs(spark, tables_dir, years: tuple[int, int] | None = None):
    """Statements, linked prices and the number of prices; ``years`` (first, last)
    restricts the price scan to whole calendar years, pushed down to the Parquet reader."""
    stm = st.statements(spark, tables_dir)
    prices = tables.prices(spark, tables_dir)
    if years is not None:
        prices = prices.where(F.col("date").between(F.lit(f"{years[0]}-01-01").cast("date"),
                                                    F.lit(f"{years[1]}-12-31").cast("date")))
    rows = prices.count()
    linked = link_prices_valid_frame(prices, links_frame(tables.links_raw(spark, tables_dir)), rows=rows).select(
        "firm_id", "security_id", "date", "price", "shares", "ret")
    return stm, linked, rows


def daily_statement_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    stm, linked, rows = _match_inputs(spark, tables_dir)
    iv = validity_frame(stm).select("firm_id", "period_end", "start_valid", "end_valid")
    return match_frame(linked, iv, rows=rows).select(
        "firm_id", "security_id", "date", "price", "shares", "ret", "period_end",
        "start_valid", "end_valid")


def with_group_volatility(matched: DataFrame, periods: int = TRADING_DAYS) -> DataFrame:
    """Add year, log_ret, n_prices, sig_E_l and sig_E per (firm, security, year).

    Groups are one security-year (a few hundred rows), so the windows are
    bounded; the salt column, a function of the security, only keeps the
    partitioning of the join.
    """
    if YEAR in matched.columns:
        m = matched.withColumn("year", F.col(YEAR))
        keys = ["firm_id", "security_id", YEAR] + ([SALT] if SALT in matched.columns else [])
    else:
        m = matched.withColumn("year", F.year("date"))
        keys = ["firm_id", "security_id", "year"]
    m = log_returns(m, keys, ["date", "price"])
    w = Window.partitionBy(*keys)
    scale = F.lit(math.sqrt(periods))
    return m.withColumns({
        "n_prices": F.count("price").over(w),
        "sig_E_l": F.stddev_pop("log_ret").over(w) * scale,
        "sig_E": F.stddev_pop("ret").over(w) * scale,
    })


def equity_volatility(spark: SparkSession, tables_dir: str, min_obs: int = MIN_PRICES) -> DataFrame:
    """Annualised volatility of log returns and of reported returns per firm,
    security and calendar year, for years with at least 60 known prices.

    Aggregated directly (log returns need one bounded window per group)."""
    stm, linked, rows = _match_inputs(spark, tables_dir)
    iv = validity_frame(stm).select("firm_id", "period_end", "start_valid", "end_valid")
    m = match_frame(linked, iv, rows=rows).withColumn("year", F.col(YEAR))
    keys = ["firm_id", "security_id", YEAR, SALT]
    m = log_returns(m, keys, ["date", "price"])
    scale = F.lit(math.sqrt(TRADING_DAYS))
    g = m.groupBy(*keys).agg(
        F.count("price").alias("n_prices"),
        (F.stddev_pop("log_ret") * scale).alias("sig_E_l"),
        (F.stddev_pop("ret") * scale).alias("sig_E"))
    return (g.where(F.col("n_prices") >= min_obs)
            .select("firm_id", "security_id", F.col(YEAR).alias("year"), "n_prices", "sig_E_l", "sig_E"))


# ---------------------------------------------------------------- rates

def daily_rate_frame(rates_df: DataFrame) -> DataFrame:
    """Daily calendar of decimal rates carrying the last quote forward."""
    quotes = rates_df.where(F.col("rate_pct").isNotNull()).select(
        "date", (F.col("rate_pct") / F.lit(100.0)).alias("r"))
    return as_of_fill(daily_calendar(rates_df), quotes, "r")


def daily_risk_free_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_rate_frame(tables.rates(spark, tables_dir))


# ---------------------------------------------------------------- model inputs

def distance_inputs_frame(stm: DataFrame, linked: DataFrame, rates_df: DataFrame,
                          min_obs: int = MIN_PRICES, rows: int | None = None) -> DataFrame:
    """Daily E, default points, volatilities and r for every matched day.

    Default points ride along with the validity intervals into the range
    join, so no second join against the statements is needed; the rate
    calendar, bounded by its date span, is broadcast.
    """
    iv = (validity_frame(with_default_points(stm))
          .select("firm_id", "period_end", "start_valid", "end_valid",
                  "DP_vassalou", "DP_duffie", "DP_kmv"))
    m = with_group_volatility(match_frame(linked, iv, rows=rows)).where(F.col("n_prices") >= min_obs)
    cal = daily_rate_frame(rates_df)
    out = m.join(F.broadcast(cal), "date", "left")
    return out.select(
        "firm_id", "security_id", "date", "period_end",
        (F.col("price") * F.col("shares") / F.lit(1000.0)).alias("E"),
        "DP_vassalou", "DP_duffie", "DP_kmv", "sig_E_l", "sig_E", "r")


def default_distance_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    stm, linked, rows = _match_inputs(spark, tables_dir)
    return distance_inputs_frame(stm, linked, tables.rates(spark, tables_dir), rows=rows)


def with_distance(inputs: DataFrame, dp: str = "DP_duffie", sigma: str = "sig_E",
                  mu: str = "r") -> DataFrame:
    """Add the closed-form (naive) Merton distance to default over one year:
    D, sV, DD and pd.

    sV = E/(E+D) sE + D/(E+D) (0.05 + 0.25 sE);
    DD = (ln((E+D)/D) + mu - sV^2/2) / sV;  pd = N(-DD).
    """
    E, D, sE, mu_c = F.col("E"), F.col(dp), F.col(sigma), F.col(mu)
    ok = (D > 0) & ((E + D) > 0)
    total = E + D
    sv_raw = E / total * sE + D / total * (F.lit(0.05) + F.lit(0.25) * sE)
    sV = F.when(ok & (sv_raw != 0), sv_raw)
    dd = (safe_ln(total / D) + mu_c - sV * sV / F.lit(2.0)) / sV
    dd = F.when(ok, dd)
    # DD first, then its probability from the column: the normal CDF refers
    # to its argument many times, so it should not inline the DD formula.
    out = inputs.withColumns({"D": D, "sV": sV, "DD": dd})
    return out.withColumn("pd", normal_cdf(-F.col("DD")))


def distance_frame(inputs: DataFrame, dp: str = "DP_duffie", sigma: str = "sig_E",
                   mu: str = "r") -> DataFrame:
    return with_distance(inputs, dp, sigma, mu).select(
        "firm_id", "security_id", "date", "E", "D", "sV", "DD", "pd")


def distance_to_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_frame(default_distance_inputs(spark, tables_dir))


def default_distance_snapshot(spark: SparkSession, tables_dir: str,
                              on: str = "2011-12-30") -> DataFrame:
    """Distance to default of every linked firm on one trading date.

    Volatilities are per calendar year, so only that year's prices are read;
    the result equals filtering the full daily series."""
    year = int(on[:4])
    stm, linked, rows = _match_inputs(spark, tables_dir, years=(year, year))
    inputs = distance_inputs_frame(stm, linked, tables.rates(spark, tables_dir), rows=rows)
    return distance_frame(inputs).where(F.col("date") == F.lit(on).cast("date"))


# ---------------------------------------------------------------- iterative Merton

def _merton_udf(horizon: float):
    @F.pandas_udf("V double, sigma_V double, converged boolean")
    def solve(E: pd.Series, D: pd.Series, sE: pd.Series, r: pd.Series) -> pd.DataFrame:
        V, s, ok = merton.solve(E.to_numpy(float, na_value=np.nan), D.to_numpy(float, na_value=np.nan),
                                sE.to_numpy(float, na_value=np.nan), r.to_numpy(float, na_value=np.nan),
                                T=horizon)
        return pd.DataFrame({"V": V, "sigma_V": s, "converged": ok})

    return solve


def merton_solve_frame(inputs: DataFrame, dp: str = "DP_duffie", sigma: str = "sig_E",
                       horizon: float = 1.0) -> DataFrame:
    """Solve asset value V and asset volatility sigma_V per firm-day from the
    Merton equations E = V N(d1) - D e^{-rT} N(d2) and sE E = N(d1) sV V,
    then the distance to default ln(V/D) + (r - sV^2/2) T over sV sqrt(T).

    The per-row numerical solve is the one step Spark's built-ins cannot
    express compactly: it runs as a vectorised Newton solver over Arrow
    batches (a pandas UDF), in the executors, partitioned like the inputs.
    Rows with a non-positive E or D, or a missing input, get NULLs.
    """
    E, D, sE, r = F.col("E"), F.col(dp), F.col(sigma), F.col("r")
    solved = inputs.withColumn("_sol", _merton_udf(horizon)(E, D, sE, r))
    V, sV = F.col("_sol.V"), F.col("_sol.sigma_V")
    usable = V.isNotNull() & ~F.isnan(V)
    V, sV = F.when(usable, V), F.when(usable, sV)
    dd = (F.log(V / D) + (r - sV * sV / F.lit(2.0)) * F.lit(horizon)) / (sV * F.lit(math.sqrt(horizon)))
    return solved.select(
        "firm_id", "security_id", "date", "E", D.alias("D"), sE.alias("sig_E"), "r",
        V.alias("V"), sV.alias("sigma_V"), dd.alias("DD"), normal_cdf(-dd).alias("pd"),
        F.coalesce(F.col("_sol.converged"), F.lit(False)).alias("converged"))


def merton_iterative_solver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merton_solve_frame(default_distance_inputs(spark, tables_dir))


# ---------------------------------------------------------------- simple daily series

def daily_market_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = tables.prices(spark, tables_dir)
    return p.select("security_id", "date", "price", "shares",
                    (F.col("price") * F.col("shares") * F.lit(1000.0)).alias("market_cap"),
                    (F.col("price") * F.col("shares") / F.lit(1000.0)).alias("E"))


def daily_log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = tables.prices(spark, tables_dir).dropDuplicates().withColumn("year", F.year("date"))
    return (log_returns(p, ["security_id", "year"], ["date", "price"])
            .select("security_id", "date", "price", "log_ret"))


def market_cap_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily market cap per firm over all its linked rows and securities.

    Grouped with map-side combining, so a firm with many securities on one
    day is pre-aggregated in every task before the shuffle."""
    rows = link_prices_to_firms(spark, tables_dir).withColumn(
        "market_cap", F.col("price") * F.col("shares") * F.lit(1000.0))
    return (rows.groupBy("firm_id", "firm_name", "date")
            .agg(F.avg("market_cap").alias("market_cap"), F.count(F.lit(1)).alias("n_rows"))
            .select("firm_id", "firm_name", "date", "market_cap", "n_rows"))


# ---------------------------------------------------------------- trailing features

def trailing_features_frame(stm_pub: DataFrame, linked: DataFrame, months: int = 12,
                            salts: int = SALTS, rows: int | None = None) -> DataFrame:
    """Per statement, the firm's linked non-NULL prices in
    [publication - 12 months, publication): row count, percentage change from
    first to last (order date, security, price) and variance / mean.

    Range join bucketed by year and salted by security, then partial
    aggregates per statement; statements without prices get n_days 0.
    """
    windows = stm_pub.select(
        "firm_id", "period_end", "publication_date",
        F.add_months("publication_date", -months).alias("win_start"))
    pts = linked.where(F.col("price").isNotNull()).select("firm_id", "security_id", "date", "price")
    j = interval_join(pts, windows, ["firm_id"], "date", "win_start", "publication_date",
                      closed="left", salt_from="security_id", salts=salts, rows=rows)
    order = F.struct("date", "security_id", "price")
    agg = j.groupBy("firm_id", "period_end").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min_by("price", order).alias("first"),
        F.max_by("price", order).alias("last"),
        F.var_samp("price").alias("var"),
        F.avg("price").alias("mean"))
    out = windows.join(agg, ["firm_id", "period_end"], "left")
    change = F.when(F.col("first") != 0,
                    F.lit(100.0) * (F.col("last") - F.col("first")) / F.abs(F.col("first")))
    disp = F.when((F.col("n_days") >= 2) & (F.col("mean") != 0), F.col("var") / F.col("mean"))
    return out.select("firm_id", "period_end", "publication_date",
                      F.coalesce(F.col("n_days"), F.lit(0)).cast("long").alias("n_days"),
                      change.alias("price_change"), disp.alias("price_dispersion"))


def trailing_market_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    stm_pub = with_publication(st.statements(spark, tables_dir))
    linked, rows = counted_links(spark, tables_dir)
    return trailing_features_frame(stm_pub, linked, rows=rows)


# ---------------------------------------------------------------- coverage

def link_coverage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of statements per publication year whose firm has a link valid
    on the publication date (NULL link end = still valid)."""
    stm = (with_publication(st.statements(spark, tables_dir))
           .select("firm_id", "period_end", "publication_date"))
    lk = links_frame(tables.links_raw(spark, tables_dir)).select(
        "firm_id", "link_start", "link_end")
    cond = ((stm.firm_id == lk.firm_id) & (lk.link_start <= stm.publication_date)
            & (lk.link_end.isNull() | (lk.link_end >= stm.publication_date)))
    covered = stm.join(lk, cond, "left_semi").select(
        "firm_id", "period_end", F.lit(1).alias("covered"))
    flagged = stm.join(covered, ["firm_id", "period_end"], "left")
    return (flagged.groupBy(F.year("publication_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_statements"),
                 F.count("covered").alias("n_covered"))
            .withColumn("share", F.col("n_covered") / F.col("n_statements")))
