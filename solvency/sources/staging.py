"""Staging raw extracts into fast formats, and the panel's CSV hand-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.operators.cleaning import nullify_non_finite
from solvency.operators.windows import forward_fill
from solvency.session import table_path
from solvency.sources import schemas, tables
from solvency.sources.versions import replace_table

PRICE_COLUMNS = [f.name for f in schemas.PRICES.fields]


def stage_prices(spark: SparkSession, tables_dir: str, output: str | None = None,
                 source_format: str = "parquet") -> DataFrame:
    """Write the price file as a Parquet table partitioned by calendar year
    and return the re-read table, so later scans prune by year.

    Read with the declared schema; exact repeats are written once; a rerun
    replaces the table.  Rows are dealt to tasks by ranges of year, security and
    date, so each year has few files, and no task holds a whole large year.
    """
    path = output or table_path(spark, "prices_by_year")
    src = tables.read_table(spark, tables.raw_path(tables_dir, "prices")
                            if source_format == "parquet" else tables_dir,
                            schemas.PRICES, source_format)
    staged = src.dropDuplicates().withColumn("year", F.year("date"))
    return replace_table(staged.repartitionByRange("year", "security_id", "date"), path, "year")


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def write_panel_csv(panel_df: DataFrame, path: str, sep: str = ",") -> None:
    """Headed CSV folder with no row-index field; text is quoted as needed and
    keeps its surrounding spaces; a rerun replaces the folder."""
    panel_df.write.mode("overwrite").options(**CSV_OPTIONS, sep=sep).csv(path)


def read_panel_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Re-read a panel CSV folder with the panel's declared types, turning NaN
    and infinities into NULL and forward-filling the features again."""
    df = (spark.read.options(**CSV_OPTIONS, sep=sep, multiLine="true", enforceSchema="false")
          .schema(schemas.PANEL).csv(path))
    # Spark's CSV reader cannot tell an empty text field from a missing one.
    # Panel firm names are never missing, so an empty field is an empty name.
    df = df.withColumn("firm_name", F.coalesce(F.col("firm_name"), F.lit("")))
    clean = nullify_non_finite(df, schemas.FEATURES)
    return forward_fill(clean, schemas.FEATURES, ["firm_id"], ["publication_date", "period_end"]) \
        .select([f.name for f in schemas.PANEL.fields])
