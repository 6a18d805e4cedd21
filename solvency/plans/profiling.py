"""Descriptions of the panel and of the price history: summary statistics,
column profile, default rates, quantiles, correlations and distinct counts.

Wide statistics are single-pass aggregates over the panel, reshaped into one
row per column inside Spark; exact quartiles use the distributed rank
operators, so no column is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.functions.safe_math import finite_or_null
from solvency.operators.cleaning import complete_cases
from solvency.operators.ranking import exact_quantiles
from solvency.operators.reshape import pairs_long, unpivot
from solvency.plans.market import with_default_points
from solvency.plans.modelling import split_by_year_frame
from solvency.plans.panel import fill_both_ways, panel, with_publication, with_ratios
from solvency.plans.statements import first_bankruptcy_filing, statements
from solvency.session import materialize
from solvency.sources import tables
from solvency.sources.schemas import CORE_RATIOS, FEATURES, RATIOS


def summary_frame(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    The projected columns are saved once, since the exact quartiles take
    several passes over them."""
    return summary_of_values(unpivot(materialize(df.select(*cols)), cols, "_name", "_v"))


def summary_of_values(long: DataFrame) -> DataFrame:
    """The statistics of ``summary_frame`` for the values ``_v`` of each ``_name``."""
    basic = long.groupBy("_name").agg(
        F.count("_v").alias("count"), F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"), F.min("_v").alias("min"), F.max("_v").alias("max"))
    q = exact_quantiles(long, "_name", "_v", [0.25, 0.5, 0.75])
    out = basic.join(q.select("_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"),
                              F.col("q2").alias("q75")), "_name", "left")
    return out.select(F.col("_name").alias("column"), F.col("count").cast("long").alias("count"),
                      "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "q25", "q50", "q75", "max")


def ratio_summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary_frame(panel(spark, tables_dir))


def training_set_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the core ratios and the default label in the training years and the test years.

    Covers the statements that the year-split model uses.  The label's mean is the
    default rate.  Columns of an empty split have a count of 0.
    """
    cols = [*CORE_RATIOS, "defaulted"]
    rows = split_by_year_frame(complete_cases(panel(spark, tables_dir), required=CORE_RATIOS))
    rows = materialize(rows.select("split", *CORE_RATIOS, F.col("defaulted").cast("double").alias("defaulted")))
    values = unpivot(rows, cols, "column", "_v", keep=["split"]).select(
        F.concat_ws(" ", "split", "column").alias("_name"), "_v")
    # A missing value for each name makes a row for it, and counts for nothing.
    names = spark.createDataFrame([(f"{s} {c}", None) for s in ("train", "test") for c in cols], "_name string, _v double")
    out = summary_of_values(values.unionByName(names))
    name = F.split("column", " ")
    return out.withColumns({"split": name[0], "column": name[1]}).select("split", *out.columns)


def default_points_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact medians of the three default points and of leverage per publication year.

    Each median runs over the known values of its own column; ``n_statements`` counts all.
    """
    cols = ["DP_vassalou", "DP_duffie", "DP_kmv", "TLTA"]
    # Ratios come first: they take liabilities as reported, default points repair them.
    rows = with_default_points(with_ratios(with_publication(statements(spark, tables_dir))))
    rows = materialize(rows.select(F.year("publication_date").alias("year"), *cols))
    values = unpivot(rows, cols, "column", "_v", keep=["year"]).select(F.concat_ws(" ", "year", "column").alias("_name"), "_v")
    name = F.split("_name", " ")
    medians = (exact_quantiles(values, "_name", "_v", [0.5]).select(name[0].cast("int").alias("year"), name[1].alias("column"), "q0")
               .groupBy("year").pivot("column", cols).agg(F.first("q0")))
    counts = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n_statements"))
    return counts.join(medians, "year", "left").select("year", "n_statements", *[F.col(c).alias(f"median_{c}") for c in cols])


def column_profile_frame(df: DataFrame) -> DataFrame:
    """Each column's position, SQL type name and number of present values."""
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count(F.col(f"`{c}`")).alias(f"{c}__nn") for c in df.columns])
    structs = [F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                        F.lit(t).alias("data_type"), F.col(f"{c}__nn").alias("non_null"),
                        F.col("__rows").alias("rows"))
               for i, (c, t) in enumerate(df.dtypes)]
    return wide.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile_frame(panel(spark, tables_dir))


def panel_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first rows by firm, publication date (unknown last) and period end."""
    return (panel(spark, tables_dir)
            .orderBy(F.col("firm_id").asc(), F.col("publication_date").asc_nulls_last(),
                     F.col("period_end").asc())
            .limit(n)
            .select("firm_id", "period_end", "publication_date", "horizon_end", "defaulted",
                    "TLTA", "TLTA_lag"))


def default_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = panel(spark, tables_dir)
    g = p.groupBy(F.year("publication_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.count_if(F.col("defaulted") == 1).alias("n_defaulted"),
        F.countDistinct("firm_id").alias("n_firms"))
    return g.select("year", "n_statements", "n_defaulted",
                    (F.col("n_defaulted") / F.col("n_statements")).alias("default_rate"), "n_firms")


def default_rate_by_bin(spark: SparkSession, tables_dir: str, score: str = "TLTA") -> DataFrame:
    """Default share per 0.01-wide class of a ratio, binned in exact decimal
    arithmetic (the double 0.29 falls in bin 29, not 28)."""
    p = panel(spark, tables_dir).where(F.col(score).isNotNull())
    dec = F.expr(f"try_cast(`{score}` AS DECIMAL(34, 12))")
    b = F.floor(dec * F.lit(100)).cast("long")
    g = p.withColumn("bin", b).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("defaulted") == 1).alias("defaults"))
    return g.select("bin", (F.col("bin").cast("decimal(38, 2)") / F.lit(100)).cast("double").alias("lower"),
                    "n", "defaults", (F.col("defaults") / F.col("n")).alias("default_rate"))


QUANTILES = [1, 5, 25, 50, 75, 95, 99]


def approx_quantiles_frame(df: DataFrame, cols: Sequence[str] = RATIOS,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of every column in one pass (rank error at
    most n / accuracy), with exact counts."""
    probs = [q / 100 for q in QUANTILES]
    long = unpivot(df, cols, "ratio", "_v")
    g = long.groupBy("ratio").agg(F.count("_v").alias("n"),
                                  F.percentile_approx("_v", probs, accuracy).alias("qs"))
    return g.select("ratio", F.col("n").cast("long").alias("n"),
                    *[F.col("qs")[i].alias(f"q{q:02d}") for i, q in enumerate(QUANTILES)])


def approx_ratio_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_quantiles_frame(panel(spark, tables_dir))


def correlation_frame(df: DataFrame, cols: Sequence[str] = RATIOS) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are
    present; NULL with fewer than 2 rows or a constant column there.

    Each row is exploded into its column pairs and aggregated per pair with
    Spark's streaming co-moment updates and map-side combining."""
    long = pairs_long(df, cols)
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    g = long.groupBy("a", "b").agg(F.count_if(both).alias("n"), F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop(F.when(both, F.col("x"))) * F.stddev_pop(F.when(both, F.col("y")))).alias("c"))
    corr = F.when(F.col("n") >= 2, finite_or_null(F.col("c")))
    mirrored = g.where(F.col("a") != F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"), "n", "c")
    return g.unionByName(mirrored).select(F.col("a").alias("ratio_a"), F.col("b").alias("ratio_b"),
                                          F.col("n").cast("long").alias("n"), corr.alias("corr"))


def ratio_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation_frame(panel(spark, tables_dir))


def filings_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    ff = first_bankruptcy_filing(spark, tables_dir).where(F.col("filed_date").isNotNull())
    return ff.groupBy(F.year("filed_date").alias("year")).agg(F.count(F.lit(1)).alias("n_firms"))


def approx_distinct_per_year(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct securities and issuers per year
    (relative standard error 1%)."""
    p = tables.prices(spark, tables_dir)
    return p.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("security_id", rsd).alias("distinct_securities"),
        F.approx_count_distinct("issuer_id", rsd).alias("distinct_issuers"))


def _gaps(cols: Sequence[str]):
    """Names of the columns without a value in a row."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda c: c.isNotNull())


def missing_value_frame(panel_df: DataFrame) -> DataFrame:
    """Statements and defaults lost to missing values, by set of features and feature.

    The set ``model`` has the core ratios as they are in the panel, ``selection`` all features
    after filling them both ways.  ``n_regained`` counts the statements that leaving out a
    feature would complete.
    """
    rows = fill_both_ways(panel_df.withColumn("model", _gaps(CORE_RATIOS))).select(
        "defaulted", F.explode(F.create_map(F.lit("model"), "model", F.lit("selection"), _gaps(FEATURES))).alias("feature_set", "gaps"))
    # Only missing values become rows, and the statement itself, under the empty name.
    each = rows.select("feature_set", "defaulted", F.size("gaps").alias("n_gaps"),
                       F.explode(F.concat("gaps", F.array(F.lit("")))).alias("feature"))
    alone = F.col("n_gaps") == F.when(F.col("feature") == "", 0).otherwise(1)
    failed = F.col("defaulted") == 1
    counts = each.groupBy("feature_set", "feature").agg(
        F.count(F.lit(1)).alias("n_missing"), F.count_if(alone).alias("n_regained"),
        F.count_if(failed).alias("defaults_missing"), F.count_if(failed & alone).alias("defaults_regained"))
    counts = materialize(counts)
    totals = counts.where("feature = ''").select(
        "feature_set", F.col("n_missing").alias("n_statements"), F.col("n_regained").alias("n_complete"),
        F.col("defaults_missing").alias("defaults"), F.col("defaults_regained").alias("defaults_complete"))
    names = [("model", c) for c in CORE_RATIOS] + [("selection", c) for c in FEATURES]
    listed = panel_df.sparkSession.createDataFrame(names, "feature_set string, feature string")
    return (listed.join(totals, "feature_set", "left").join(counts, ["feature_set", "feature"], "left").fillna(0)
            .select("feature_set", "feature", "n_statements", "n_complete", "n_missing", "n_regained",
                    "defaults", "defaults_complete", "defaults_missing", "defaults_regained"))


def missing_value_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features cost the most statements before modelling and before variable selection?"""
    return missing_value_frame(panel(spark, tables_dir))
