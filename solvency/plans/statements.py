"""Clean annual statements and bankruptcy filings from the raw extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.functions.dates import parse_mixed_date
from solvency.functions.keys import firm_id_from_text, is_valid_firm_id, strict_firm_id
from solvency.operators.cleaning import latest_version, nan_to_null
from solvency.session import table_path
from solvency.sources import schemas, tables
from solvency.sources.versions import read_table_version, replace_table


def readable_fundamentals(raw: DataFrame) -> DataFrame:
    """Rows with 1 to 10 digits as firm id and a period end.

    The firm id becomes a long, and NaN items become NULL.
    """
    good = raw.where(is_valid_firm_id("firm_id") & F.col("period_end").isNotNull())
    return nan_to_null(good.withColumn("firm_id", strict_firm_id("firm_id")), schemas.ITEMS)


def statements_frame(raw: DataFrame) -> DataFrame:
    """One current version per (firm_id, period_end).

    Exact repeats count once (collapsed map-side before any shuffle); among
    versions of a period the one with the latest reported date stays (a
    missing date counts as oldest).  The version window is partitioned by
    firm alone so that the per-firm windows that follow reuse its shuffle.
    """
    return current_versions(readable_fundamentals(raw).dropDuplicates())


def items_present() -> Column:
    """Number of known accounting items on a row."""
    total = F.lit(0)
    for c in schemas.ITEMS:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def current_versions(good: DataFrame) -> DataFrame:
    """Latest reported version per (firm_id, period_end); among versions
    reported the same day, the most complete one, then the greatest values."""
    return latest_version(good, ["firm_id", "period_end"], "reported_date",
                          partition_keys=["firm_id"], prefer=[items_present().desc()])


def statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements_frame(tables.fundamentals_raw(spark, tables_dir))


def read_and_sort(raw: DataFrame, readable: Column, path: str) -> tuple[DataFrame, DataFrame]:
    """Writes every row of an extract once, apart by whether it is ``readable``.

    Returns the readable and the rejected rows, both with the values as delivered.
    A rerun replaces both.
    """
    rejected = ~F.coalesce(readable, F.lit(False))
    saved = replace_table(raw.withColumn("rejected", rejected.cast("int")), path, "rejected")
    return tuple(saved.where(F.col("rejected") == n).drop("rejected") for n in (0, 1))


def load_fundamentals(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Typed, de-duplicated current statements.

    Rows without a readable firm id or a period end are left out, and kept as they
    came in the table that ``rejected_rows(spark, "fundamentals")`` reads.
    """
    readable = is_valid_firm_id("firm_id") & F.col("period_end").isNotNull()
    good, _ = read_and_sort(tables.fundamentals_raw(spark, tables_dir), readable,
                            output or table_path(spark, "fundamentals_as_delivered"))
    return statements_frame(good)


def rejected_rows(spark: SparkSession, name: str, output: str | None = None) -> DataFrame:
    """The rows, with their raw values, that the last load of ``fundamentals`` or ``filings`` rejected."""
    saved = read_table_version(spark, output or table_path(spark, f"{name}_as_delivered"))
    return saved.where("rejected = 1").drop("rejected")


def parse_filings(raw: DataFrame) -> DataFrame:
    """Distinct filings with parsed firm id, chapter and date, raw text kept.

    Columns: filing_id, firm_key, debtor_name, chapter (trimmed), filed_raw,
    firm_id (long or NULL), filed_date (date or NULL).
    """
    return (raw.dropDuplicates()
            .select("filing_id", "firm_key", "debtor_name",
                    F.trim("chapter").alias("chapter"),
                    F.col("filed_date").alias("filed_raw"),
                    firm_id_from_text("firm_key").alias("firm_id"),
                    parse_mixed_date("filed_date").alias("filed_date")))


def filings_frame(raw: DataFrame) -> DataFrame:
    """Filings as firm_id, debtor_name, chapter, filed_date (one per case)."""
    return parse_filings(raw).select("filing_id", "firm_id", "debtor_name",
                                     "chapter", "filed_date")


def filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filings_frame(tables.filings_raw(spark, tables_dir))


def load_filings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parsed filings, one for each distinct row.

    Cases without a readable firm or date are listed here with NULLs.  They are also
    kept as they came in the table that ``rejected_rows(spark, "filings")`` reads.
    """
    readable = firm_id_from_text("firm_key").isNotNull() & parse_mixed_date("filed_date").isNotNull()
    good, rejected = read_and_sort(tables.filings_raw(spark, tables_dir), readable,
                                   output or table_path(spark, "filings_as_delivered"))
    return filings_frame(good.union(rejected))


def first_filing_frame(filings: DataFrame, chapters=("7", "11")) -> DataFrame:
    """Each firm's first chapter 7 or 11 filing.

    filed_date is the earliest known date; chapter and debtor_name are each
    the first non-NULL value in order of date (unknown dates last), then
    filing id.  Plain aggregates with map-side combining, so a firm with
    very many filings never gathers in one task.
    """
    f = filings.where(F.col("chapter").isin(list(chapters)) & F.col("firm_id").isNotNull())

    def first_known(c):
        order = F.struct(F.col(c).isNull(), F.col("filed_date").isNull(),
                         F.col("filed_date"), F.col("filing_id"))
        return F.min_by(F.col(c), order).alias(c)

    return f.groupBy("firm_id").agg(F.min("filed_date").alias("filed_date"),
                                    first_known("chapter"), first_known("debtor_name"))


def first_bankruptcy_filing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_filing_frame(filings(spark, tables_dir))
