"""Data-quality reports on the raw extracts: price feed health, repeated and
restated statements, unmatched filings and firm name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvency.functions.keys import strict_firm_id
from solvency.plans.statements import parse_filings
from solvency.sources import tables


def price_quality_frame(prices: DataFrame) -> DataFrame:
    """Per security: rows, distinct rows, days with conflicting rows, no-trade,
    zero and missing prices among distinct rows, date range, issuers.

    Three partial aggregations (row, day, security), each combining map-side
    before its shuffle, so even a row repeated a great many times collapses
    inside the tasks that read it and no security's history is gathered in
    one task.
    """
    rows = prices.groupBy(*prices.columns).agg(F.count(F.lit(1)).alias("_copies"))
    days = rows.groupBy("security_id", "date").agg(
        F.count(F.lit(1)).alias("_distinct"), F.sum("_copies").alias("_rows"),
        F.count_if(F.col("price") < 0).alias("_no_trade"),
        F.count_if(F.col("price") == 0).alias("_zero"),
        F.count_if(F.col("price").isNull()).alias("_null"))
    per_sec = days.groupBy("security_id").agg(
        F.sum("_rows").cast("long").alias("n_rows"), F.sum("_distinct").cast("long").alias("n_distinct"),
        F.count_if(F.col("_distinct") >= 2).alias("n_conflict_days"),
        F.sum("_no_trade").cast("long").alias("n_no_trade"), F.sum("_zero").cast("long").alias("n_zero"),
        F.sum("_null").cast("long").alias("n_null_price"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    issuers = (rows.select("security_id", "issuer_id").distinct()
               .groupBy("security_id").agg(F.count("issuer_id").alias("n_issuers")))
    return per_sec.join(issuers, "security_id", "left").select(
        "security_id", "n_rows", "n_distinct", "n_conflict_days", "n_no_trade", "n_zero",
        "n_null_price", "first_date", "last_date", F.coalesce("n_issuers", F.lit(0)).alias("n_issuers"))


def price_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_quality_frame(tables.prices(spark, tables_dir))


def duplicate_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firm periods delivered more than once, with their version counts.

    Rows equal in every column (NULL = NULL, NaN = NaN) are one version."""
    raw = tables.fundamentals_raw(spark, tables_dir).withColumn("firm_id", strict_firm_id("firm_id"))
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    g = versions.groupBy("firm_id", "period_end").agg(
        F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("reported_date").alias("first_reported"), F.max("reported_date").alias("last_reported"))
    return g.where(F.col("n_rows") > 1)


def filings_without_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings whose firm cannot be found in the accounts, with the reason."""
    f = parse_filings(tables.filings_raw(spark, tables_dir))
    firms = tables.fundamentals_raw(spark, tables_dir).select(
        strict_firm_id("firm_id").alias("firm_id")).where(F.col("firm_id").isNotNull())
    unmatched = f.join(firms, "firm_id", "left_anti")
    return unmatched.select(
        "filing_id", "firm_key", "debtor_name", "chapter", F.col("filed_raw").alias("filed_date"),
        F.when(F.col("firm_id").isNull(), F.lit("unreadable")).otherwise(F.lit("unknown_firm"))
        .alias("reason"))


def firm_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name each firm reported under (trimmed; case, inner spaces and
    accents kept), with the periods it covers and the firm's name count."""
    raw = tables.fundamentals_raw(spark, tables_dir)
    names = raw.select(strict_firm_id("firm_id").alias("firm_id"),
                       F.regexp_replace("firm_name", r"^\s+|\s+$", "").alias("firm_name"),
                       "period_end")
    g = names.groupBy("firm_id", "firm_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("period_end").alias("first_period_end"),
        F.max("period_end").alias("last_period_end"))
    return g.withColumn("n_names", F.count(F.lit(1)).over(Window.partitionBy("firm_id")))
