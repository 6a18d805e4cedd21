"""What is known of failed firms: their ratios before the filing, and whether two sources agree on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.functions.keys import strict_firm_id
from solvency.functions.safe_math import finite_or_null
from solvency.operators.cleaning import filter_cohort, select_columns
from solvency.operators.ranking import exact_quantiles
from solvency.operators.reshape import unpivot
from solvency.plans import market as mk
from solvency.plans import statements as st
from solvency.plans.panel import with_labels, with_publication, with_ratios
from solvency.session import materialize
from solvency.sources import tables
from solvency.sources.schemas import RATIOS

#: Codes of company headers for firms that ended in bankruptcy or liquidation.
FAILURE_CODES = ("02", "03")


def years_before(published: str = "publication_date", filed: str = "filed_date"):
    """Whole years from publication to filing; missing if the filing came first.

    Year k ends 12 (k + 1) months after publication, where a month step keeps the day
    or takes the month's last.  ``months_between`` counts the last days of two months as
    whole months apart, so its year is checked against the neighbouring one.
    """
    k = F.floor(F.months_between(filed, published) / 12)
    k = F.when(F.add_months(published, (12 * k).cast("int")) > F.col(filed), k - 1).when(
        F.add_months(published, (12 * (k + 1)).cast("int")) <= F.col(filed), k + 1).otherwise(k).cast("int")
    return F.when(F.col(filed) >= F.col(published), k)


def ratio_profile_frame(statements: DataFrame, first_filing: DataFrame) -> DataFrame:
    """Number and exact median of each ratio, by years before the firm's filing.

    ``n_sound`` and ``median_sound`` are those of all firms that never filed.
    Statements published after the filing are left out, and those of firms whose filing has
    no date.
    """
    filed = first_filing.select("firm_id", "filed_date", F.lit(True).alias("filed"))
    rows = with_ratios(with_publication(statements)).join(filed, "firm_id", "left")
    # -1 stands for firms that never filed.
    rows = rows.withColumn("years_before", F.when(F.col("filed").isNull(), -1).otherwise(years_before())).where("years_before is not null")
    long = materialize(unpivot(rows, RATIOS, "ratio", "value", keep=["years_before"])
                       .withColumn("cell", F.concat_ws(" ", "years_before", "ratio")))
    medians = exact_quantiles(long, "cell", "value", [0.5]).select("cell", F.col("q0").alias("median"))
    cells = long.groupBy("cell", "years_before", "ratio").agg(F.count("value").alias("n")).join(medians, "cell", "left")
    cells = materialize(cells.select("years_before", "ratio", "n", "median"))
    sound = cells.where("years_before = -1").select("ratio", F.col("n").alias("n_sound"), F.col("median").alias("median_sound"))
    return cells.where("years_before >= 0").join(sound, "ratio", "left").select(
        "years_before", "ratio", "n", "median", F.coalesce("n_sound", F.lit(0)).alias("n_sound"), "median_sound")


def ratio_profile_before_filing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How do ratios develop in the years before a bankruptcy filing?"""
    return ratio_profile_frame(st.statements(spark, tables_dir), st.first_bankruptcy_filing(spark, tables_dir))


def source_check_frame(first_filing: DataFrame, companies: DataFrame, labelled: DataFrame) -> DataFrame:
    """Firms that failed by court filings, by company headers, or by both.

    ``labelled`` has a row for each statement with its ``defaulted`` label.
    """
    headers = filter_cohort(select_columns(companies, keep=["firm_id", "deletion_reason", "deletion_date"]),
                            isin={"deletion_reason": FAILURE_CODES})
    headers = headers.withColumn("firm_id", strict_firm_id("firm_id")).where("firm_id is not null")
    # Several headers may read as one firm: the earliest known date counts, then the smaller code.
    first = F.struct(F.col("deletion_date").isNull(), "deletion_date", "deletion_reason")
    headers = headers.groupBy("firm_id").agg(F.min_by(F.struct("deletion_reason", "deletion_date"), first).alias("header"))
    counts = labelled.groupBy("firm_id").agg(F.count(F.lit(1)).alias("n_statements"), F.sum("defaulted").alias("n_defaulted"))
    filed = first_filing.select("firm_id", "filed_date", F.lit(True).alias("filed"))
    source = F.when(F.col("filed") & F.col("header").isNotNull(), "both").when(F.col("filed"), "filings").otherwise("companies")
    return filed.join(headers, "firm_id", "full").join(counts, "firm_id", "left").select(
        "firm_id", source.alias("source"), "filed_date", "header.deletion_reason", "header.deletion_date",
        F.datediff("header.deletion_date", "filed_date").alias("days_apart"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_statements", "n_defaulted")))


def bankruptcy_source_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which failures do the court filings miss that the company headers know of?"""
    first = st.first_bankruptcy_filing(spark, tables_dir)
    labelled = with_labels(with_publication(st.statements(spark, tables_dir)), first)
    return source_check_frame(first, tables.companies_raw(spark, tables_dir), labelled)


def months_before(date: str = "date", filed: str = "filed_date"):
    """Whole months from a date to the filing; below zero from the filing on.

    A month step keeps the day or takes the month's last, so month k ends where the filing
    date, k months earlier, lies.
    """
    apart = 12 * (F.year(filed) - F.year(date)) + F.month(filed) - F.month(date)
    return F.when(F.col(date) < F.add_months(filed, -apart), apart).otherwise(apart - 1)


def returns_before_filing_frame(prices: DataFrame, links: DataFrame, first_filing: DataFrame) -> DataFrame:
    """Returns of failed firms above the market's, summed by month before the filing.

    The market's return on a day is the mean over all shares, a firm's that over its own.
    Returns that are missing or not finite are ignored.
    """
    prices = prices.withColumn("ret", finite_or_null("ret"))
    market = prices.dropDuplicates().groupBy("date").agg(F.avg("ret").alias("market"))
    filed = first_filing.where("filed_date is not null").select("firm_id", "filed_date")
    # Only links of failed firms, so that few prices take part in the join.
    linked = mk.link_prices_valid_frame(prices, links.join(filed, "firm_id", "left_semi"), open_ended=True)
    daily = linked.groupBy("firm_id", "date").agg(F.avg("ret").alias("own")).join(filed, "firm_id")
    daily = daily.withColumn("months_before", months_before()).where("months_before >= 0").join(market, "date")
    monthly = materialize(daily.groupBy("months_before", "firm_id").agg(F.sum(F.col("own") - F.col("market")).alias("excess")))
    medians = exact_quantiles(monthly, "months_before", "excess", [0.5]).select("months_before", F.col("q0").alias("median_excess"))
    means = monthly.groupBy("months_before").agg(F.count("excess").alias("n_firms"), F.avg("excess").alias("mean_excess"))
    return means.join(medians, "months_before", "left").select("months_before", "n_firms", "mean_excess", "median_excess")


def returns_before_filing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How early does the market warn of a bankruptcy?"""
    return returns_before_filing_frame(tables.prices(spark, tables_dir), mk.links_frame(tables.links_raw(spark, tables_dir)),
                                       st.first_bankruptcy_filing(spark, tables_dir))
