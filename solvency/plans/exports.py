"""Jobs that write the panel out and keep saved panels current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.functions.dates import parse_mixed_date
from solvency.functions.keys import firm_id_from_text, strict_firm_id
from solvency.plans.panel import panel, panel_frame
from solvency.session import materialize, table_path
from solvency.sources import schemas, tables
from solvency.sources.staging import read_panel_csv, write_panel_csv
from solvency.sources.versions import merge_rows, read_table_version, replace_table

PANEL_COLUMNS = [f.name for f in schemas.PANEL.fields]
FIRM_BUCKETS = 32


def panel_csv_round_trip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export the panel as a headed CSV folder and read it back typed."""
    path = folder or table_path(spark, "panel_csv")
    write_panel_csv(panel(spark, tables_dir), path)
    return read_panel_csv(spark, path)


def firm_bucket(col: str = "firm_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(FIRM_BUCKETS)).cast("int")


def _statement_publication():
    return F.coalesce(F.col("reported_date"), F.add_months("period_end", 4))


def save_panel(panel_df: DataFrame, path: str) -> None:
    """Save a panel as a table partitioned by firm bucket, replacing it."""
    replace_table(panel_df.withColumn("bucket", firm_bucket()), path, "bucket")


def refresh_panel(spark: SparkSession, path: str, fund_raw: DataFrame, filings_raw: DataFrame,
                  new_fund: DataFrame, new_filings: DataFrame) -> None:
    """Recompute every firm that gained a statement or filing, from all of
    that firm's inputs, and replace exactly those firms' rows in the saved
    panel.  A firm's panel rows depend only on its own statements and
    filings, so the result equals a full rebuild."""
    affected = (new_fund.select(strict_firm_id("firm_id").alias("firm_id"))
                .unionByName(new_filings.select(firm_id_from_text("firm_key").alias("firm_id")))
                .where(F.col("firm_id").isNotNull()).distinct())
    fund_aff = fund_raw.withColumn("_fid", strict_firm_id("firm_id")).join(
        affected.withColumnRenamed("firm_id", "_fid"), "_fid", "left_semi").drop("_fid")
    fil_aff = filings_raw.withColumn("_fid", firm_id_from_text("firm_key")).join(
        affected.withColumnRenamed("firm_id", "_fid"), "_fid", "left_semi").drop("_fid")
    # Saved once, since the merge reads it more than once.  All rows of the affected
    # firms go, not only matching keys, so a firm whose periods changed loses its stale rows.
    rebuilt = materialize(panel_frame(fund_aff, fil_aff).withColumn("bucket", firm_bucket()))
    merge_rows(rebuilt, affected, ["firm_id"], path, "bucket")


def panel_incremental_refresh(spark: SparkSession, tables_dir: str, cutoff: str = "2015-12-31",
                              folder: str | None = None) -> DataFrame:
    """Save a panel built from inputs known at ``cutoff``, then refresh it with
    everything later (statements published after the cutoff; filings dated
    after it or undated) and return the saved panel."""
    path = folder or table_path(spark, "panel_incremental")
    fund = tables.fundamentals_raw(spark, tables_dir)
    fil = tables.filings_raw(spark, tables_dir)
    cut = F.lit(cutoff).cast("date")
    pub = _statement_publication()
    early_fund = fund.where(pub <= cut)
    filed = parse_mixed_date("filed_date")
    early_fil = fil.where(filed <= cut)
    save_panel(panel_frame(early_fund, early_fil), path)
    new_fund = fund.where(~(pub <= cut) | pub.isNull())
    new_fil = fil.where(~(filed <= cut) | filed.isNull())
    refresh_panel(spark, path, fund, fil, new_fund, new_fil)
    return read_table_version(spark, path).select(*PANEL_COLUMNS)
