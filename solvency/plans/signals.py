"""Market signals attached to statements: the firm's distance to default as
of each statement's publication, and how well it ranks later defaults."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.operators.joins import interval_join
from solvency.operators.ranking import auc_by_group
from solvency.operators.reshape import unpivot
from solvency.operators.windows import trailing_deviation
from solvency.plans import market as mk
from solvency.plans import statements as st
from solvency.plans.panel import panel, with_publication
from solvency.sources import tables

LOOKBACK_DAYS = 31


def daily_market(prices: DataFrame, links: DataFrame) -> DataFrame:
    """Equity value ``E`` in millions and volatility ``sig_E`` of each linked security on each day that it traded.

    The volatility is that of the returns of the 252 trading days up to the day, if at
    least 60 are known.  Of several versions of a day, the one with the highest
    return counts, then the highest price.
    """
    day = prices.where("price > 0").groupBy("security_id", "date").agg(F.max(F.struct("ret", "price", "shares")).alias("day"))
    day = trailing_deviation(day.select("security_id", "date", "day.*"), "ret", ["security_id"], ["date"],
                             mk.TRADING_DAYS, mk.MIN_PRICES, "sig_E")
    linked = day.join(links.select("security_id", "firm_id", "link_start", "link_end"), "security_id").where(
        "date >= link_start and (link_end is null or date <= link_end)")
    return linked.select("firm_id", "security_id", "date", (F.col("price") * F.col("shares") / 1000.0).alias("E"),
                         (F.col("sig_E") * math.sqrt(mk.TRADING_DAYS)).alias("sig_E"))


def market_at_publication(stm_pub: DataFrame, daily: DataFrame,
                          lookback_days: int = LOOKBACK_DAYS, rows: int | None = None) -> DataFrame:
    """As-of join: all columns of the statements, with those of ``daily`` on the
    firm's last trading day in [publication - lookback, publication], named
    ``dd_date``; on that day the security with the largest equity value
    counts.  Statements with no such day keep NULLs.  Bucketed by year and
    salted by security like the other daily joins, then reduced per
    statement with partial aggregates.
    """
    windows = stm_pub.select("firm_id", "period_end", "publication_date",
                             F.date_sub("publication_date", lookback_days).alias("_from"))
    j = interval_join(daily, windows, ["firm_id"], "date", "_from", "publication_date",
                      closed="both", salt_from="security_id", salts=mk.SALTS, rows=rows)
    pick = F.struct("date", F.coalesce("E", F.lit(float("-inf"))), F.col("security_id"))
    values = [F.col(c).alias("dd_date" if c == "date" else c) for c in daily.columns if c != "firm_id"]
    best = j.groupBy("firm_id", "period_end").agg(F.max_by(F.struct(*values), pick).alias("_b"))
    return stm_pub.join(best, ["firm_id", "period_end"], "left").select(*stm_pub.columns, "_b.*")


def distance_at_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each statement's Merton distance to default as the market saw it when it was published.

    Nothing later counts: the day is picked first, the volatility looks back from it, and
    the debt is the statement's own.
    """
    stm = with_publication(mk.with_default_points(st.statements(spark, tables_dir)))
    prices = tables.prices(spark, tables_dir)
    daily = daily_market(prices, mk.links_frame(tables.links_raw(spark, tables_dir)))
    seen = market_at_publication(stm.select("firm_id", "period_end", "publication_date", "DP_duffie"), daily,
                                 rows=prices.count())
    rates = mk.daily_rate_frame(tables.rates(spark, tables_dir)).withColumnRenamed("date", "dd_date")
    # One rate for each calendar day of the rates' span.
    return mk.with_distance(seen.join(F.broadcast(rates), "dd_date", "left")).select(
        "firm_id", "period_end", "publication_date", "dd_date", "security_id", "E", "DD", "pd")


def distance_default_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC areas against the 12-month default label of the Merton default
    probability at publication and, for comparison, of leverage (TLTA),
    over statements that have both."""
    p = panel(spark, tables_dir).select("firm_id", "period_end", "defaulted", "TLTA")
    dd = distance_at_publication(spark, tables_dir)
    both = (p.join(dd.select("firm_id", "period_end", "pd"), ["firm_id", "period_end"])
            .where(F.col("pd").isNotNull() & F.col("TLTA").isNotNull()))
    long = unpivot(both, ["pd", "TLTA"], "score", "value", keep=["defaulted"])
    return auc_by_group(long, ["score"], "value", "defaulted").select("score", "n", "positives", "auc")
