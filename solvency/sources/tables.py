"""Readers of the raw tables with declared schemas.

Each reader looks up the stored column names (a metadata-only read of the
Parquet footers), fails when a declared column is missing, and selects the
declared columns with their declared types.  Because the projection is
explicit, Spark prunes every other column at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solvency.sources import schemas


class MissingColumnError(ValueError):
    """A declared column is absent from the stored table."""


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the declared columns with their declared types.

    Raises ``MissingColumnError`` naming every missing column.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks declared column(s): {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", **options) -> DataFrame:
    """Read one table stored at ``path`` under a declared schema."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        options.setdefault("header", "true")
        # CSV carries no types: apply the declared ones to the named columns.
        header = spark.read.options(**options).csv(path).columns
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise MissingColumnError(f"{path} lacks declared column(s): {', '.join(missing)}")
        string_schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        df = reader.options(**options).schema(string_schema).load(path)
        return conform(df, schema, path)
    df = reader.options(**options).load(path)
    return conform(df, schema, path)


def raw_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the raw input tables kept as ``<tables_dir>/<name>.parquet``."""
    return read_table(spark, raw_path(tables_dir, name), schemas.RAW_SCHEMAS[name])


def fundamentals_raw(spark, tables_dir):
    return read_raw(spark, tables_dir, "fundamentals")


def prices(spark, tables_dir):
    return read_raw(spark, tables_dir, "prices")


def links_raw(spark, tables_dir):
    return read_raw(spark, tables_dir, "links")


def companies_raw(spark, tables_dir):
    return read_raw(spark, tables_dir, "companies")


def filings_raw(spark, tables_dir):
    return read_raw(spark, tables_dir, "filings")


def rates(spark, tables_dir):
    return read_raw(spark, tables_dir, "rates")


def farms(spark, tables_dir):
    return read_raw(spark, tables_dir, "farms")
