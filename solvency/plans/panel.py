"""The labelled statement panel and its building blocks.

For each published statement: 25 ratios, the same ratios one statement
earlier, the publication date and twelve-month horizon, and whether the
firm first filed for bankruptcy inside that horizon.  The whole panel is
one lazy plan with one shuffle by firm: de-duplication, the label join and
the lag and fill windows all run on the same firm partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.functions.ratios import ratio_columns
from solvency.operators.windows import backward_fill, forward_fill, lag_features
from solvency.plans import statements as st
from solvency.session import table_path
from solvency.sources import schemas, tables
from solvency.sources.schemas import FEATURES, LAGS, RATIOS
from solvency.sources.versions import replace_table

PANEL_ORDER = ["publication_date", "period_end"]


def with_publication(df: DataFrame, lag_months: int = 4, horizon_months: int = 12) -> DataFrame:
    """publication_date = reported date, else period end + 4 months;
    horizon_end = publication date + 12 months (month steps clamp to month end)."""
    pub = F.coalesce(F.col("reported_date"), F.add_months("period_end", lag_months))
    return (df.withColumn("publication_date", pub)
            .withColumn("horizon_end", F.add_months("publication_date", horizon_months)))


def with_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns(ratio_columns())


def with_labels(df: DataFrame, first_filing: DataFrame) -> DataFrame:
    """Attach the firm's first filing date and the 12-month default label.

    defaulted = 1 when publication_date <= filed_date < horizon_end.  Only the
    first filing counts, so later statements of a failed firm are 0 and
    overlapping horizons can both be 1.
    """
    ff = first_filing.select("firm_id", "filed_date")
    out = df.join(ff, "firm_id", "left")
    hit = ((F.col("publication_date") <= F.col("filed_date"))
           & (F.col("filed_date") < F.col("horizon_end")))
    return out.withColumn("defaulted", F.when(hit, 1).otherwise(0).cast("int"))


def panel_frame(fund_raw: DataFrame, filings_raw: DataFrame) -> DataFrame:
    """The labelled, lagged and forward-filled panel from raw extracts."""
    stm = with_ratios(with_publication(st.statements_frame(fund_raw)))
    labelled = with_labels(stm, st.first_filing_frame(st.filings_frame(filings_raw)))
    lagged = lag_features(labelled, RATIOS, ["firm_id"], PANEL_ORDER)
    filled = forward_fill(lagged, FEATURES, ["firm_id"], PANEL_ORDER)
    return filled.select([f.name for f in schemas.PANEL.fields])


def panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel as a lazy plan over the raw tables."""
    return panel_frame(tables.fundamentals_raw(spark, tables_dir),
                       tables.filings_raw(spark, tables_dir))


def build_panel(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Build the panel and save it as a table (replacing any earlier one) in
    the folder of tables, or at ``output``; returns the saved table."""
    return replace_table(panel(spark, tables_dir), output or table_path(spark, "panel"))


def financial_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_ratios(st.statements(spark, tables_dir)).select("firm_id", "period_end", *RATIOS)


def publication_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (with_publication(st.statements(spark, tables_dir))
            .select("firm_id", "period_end", "publication_date", "horizon_end"))


def default_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    stm = with_publication(st.statements(spark, tables_dir))
    ff = st.first_bankruptcy_filing(spark, tables_dir)
    return (with_labels(stm, ff)
            .select("firm_id", "period_end", "publication_date", "horizon_end",
                    "filed_date", "defaulted"))


def lagged_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    stm = with_ratios(with_publication(st.statements(spark, tables_dir)))
    return (lag_features(stm, RATIOS, ["firm_id"], PANEL_ORDER)
            .select("firm_id", "period_end", "publication_date", *LAGS))


def fill_ratio_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    stm = with_ratios(with_publication(st.statements(spark, tables_dir)))
    return (forward_fill(stm, RATIOS, ["firm_id"], PANEL_ORDER)
            .select("firm_id", "period_end", "publication_date", *RATIOS))


def fill_both_ways(panel_df: DataFrame, cols=FEATURES) -> DataFrame:
    """Forward, then backward fill within firm.  The backward step looks
    ahead in time on purpose (variable selection on the full sample)."""
    f = forward_fill(panel_df, cols, ["firm_id"], PANEL_ORDER)
    return backward_fill(f, cols, ["firm_id"], PANEL_ORDER)


def fill_selection_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_both_ways(panel(spark, tables_dir)).select("firm_id", "period_end", *FEATURES)
